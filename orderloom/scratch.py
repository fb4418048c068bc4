"""Working storage that outlives any executor: the folder named in spark.checkpoint.dir."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from orderloom.errors import ConfigurationError
from orderloom.filesystem import (
    join_path,
    escape_glob,
    make_temporary_folder,
    temporary_folder,
)
from orderloom.session import is_local

# A thread-local Spark property, inherited by child threads.
_SCRATCH_PARENT_KEY = "orderloom.scratch.parent"

# Spark's default, Snappy, only compresses repeated sequences, so it does not shrink unique IDs.
PARQUET_CODEC = "zstd"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="orderloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def get_scratch_parent(spark: SparkSession) -> str | None:
    """Return the temporary parent of the current thread's scratch folders, if set."""
    return spark.sparkContext.getLocalProperty(_SCRATCH_PARENT_KEY)


def _new_scratch_path(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    return join_path(
        get_scratch_parent(spark) or checkpoint_dir, f"orderloom-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = _new_scratch_path(spark)
    make_temporary_folder(spark, folder)
    return folder


@contextmanager
def scratch_under(spark: SparkSession, parent: str | None) -> Iterator[None]:
    """Create this block's scratch folders in `parent`, or in the checkpoint directory if None."""
    sc = spark.sparkContext
    previous_parent = get_scratch_parent(spark)
    sc.setLocalProperty(_SCRATCH_PARENT_KEY, parent)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PARENT_KEY, previous_parent)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch folders on exit. Do not use its DataFrames afterwards."""
    with temporary_folder(spark, _new_scratch_path(spark)) as folder, scratch_under(
        spark, folder
    ):
        yield


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new scratch folder."""
    return str(output) if output else create_scratch_folder(spark)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Parquet also enables column pruning
    downstream and gives the optimiser accurate size statistics.
    """
    spark = frame.sparkSession
    path = join_path(create_scratch_folder(spark), "rows")
    frame.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(frame, rows=count("*"))
    return materialized_df, metrics["rows"]
