"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

The queries document the expected results and let the tests verify them independently. Each is in
the `sql` directory of its job's package and reads views named after the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return a job's full reference query, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_path = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all reference queries."""
    ctes_path = files("orderloom.plans") / "sql" / "typed_inputs.sql"
    return f"{ctes_path.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
