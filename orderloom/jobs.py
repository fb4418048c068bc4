"""Registry of jobs by name. Each takes a session and a raw input source and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom import (
    analytics,
    incremental,
    models,
    quality,
    reports,
    streaming,
    warehouse,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        warehouse,
        reports,
        quality,
        analytics,
        incremental,
        streaming,
        models,
    )
    for name in package.__all__
}
