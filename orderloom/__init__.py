"""Order analytics for online marketplaces, on Apache Spark."""

from orderloom.errors import OrderloomError
from orderloom.session import build_session
from orderloom.sources.inputs import Inputs

__version__ = "0.1.0"
__all__ = ["Inputs", "OrderloomError", "build_session"]
