"""Input fingerprinting to ensure that a job resumes only with the data it started on."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from orderloom import filesystem
from orderloom.errors import ConfigurationError
from orderloom.filesystem import join_path
from orderloom.schemas import Input
from orderloom.scratch import create_scratch_folder
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Inputs


def resolve_resumable_folder(
    inputs: Inputs, output: str | None, job: str, *tables: Input
) -> str:
    """Return the output folder, or a scratch folder, for a job that ingests `tables` only once.

    The first run records a fingerprint of each table's rows. A later run with different data
    raises `ConfigurationError`, since it would otherwise return the first run's results.
    """
    spark = inputs.spark
    if not output:
        return create_scratch_folder(spark)

    def compute_fingerprint(table: Input) -> str:
        row_hash = xxhash64(*table.columns, *map(isnull, table.columns)).cast(
            "decimal(38)"
        )
        row_count, hash_sum = inputs.raw(table).agg(count("*"), F.sum(row_hash)).first()
        return f"{row_count}_{hash_sum}"

    markers = {}
    for table, fingerprint in map_concurrently(
        spark, compute_fingerprint, tables
    ).items():
        folder = join_path(output, "_inputs", job, table.name)
        if filesystem.glob_paths(spark, folder, "*") not in ([], [fingerprint]):
            raise ConfigurationError(
                f"{output} holds what {job} made of another {table.name}; choose a new folder"
            )
        markers[table] = join_path(folder, fingerprint)
    for marker in markers.values():
        filesystem.touch(spark, marker)
    return str(output)
