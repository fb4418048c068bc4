"""Utilities for running vectorized code on size-bounded batches in Spark's Python workers."""

from __future__ import annotations

import ctypes
import io
import math
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rand,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.filesystem import join_path, write_bytes
from orderloom.scratch import materialize, create_scratch_folder, scratch_under
from orderloom.session import get_shuffle_partitions

# Text chunk size. Vectorized code needs tens of bytes of memory per byte of input text.
TEXT_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64

# Rows sampled per shard to detect skew. A row sampled at least twice this many times is a hot key.
_SAMPLES_PER_SHARD = 4

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * TEXT_BYTES

_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None

_initialized_contexts = WeakSet()

Result = TypeVar("Result")


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and lower the Arrow batch size if it is not set.

    Each running task holds several copies of its batch outside the JVM heap. At Spark's default
    batch size, these use hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the Python workers so it does not have to be installed there."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context in _initialized_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    with scratch_under(spark, None):
        path = join_path(
            create_scratch_folder(spark), f"{package.name}-{uuid.uuid4().hex}.zip"
        )
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _initialized_contexts.add(context)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def chunk_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about `limit`. Rows are never split."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def _release_memory() -> None:
    """Return unused memory to the OS, since workers outlive tasks and would hold it while idle."""
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)


def release_memory_and_return(result: Result) -> Result:
    """Release the unused memory left over from computing `result`, then return it."""
    _release_memory()
    return result


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = TEXT_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It receives complete, non-null texts."""

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts), chunk_bytes)
        return release_memory_and_return(
            pa.concat_arrays([func(texts[chunk]) for chunk in chunks])
        )

    prepare_workers(spark)
    # Mark as nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    return arrow_udf(process_texts, return_type).asNondeterministic()(sanitized_text())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct's fields into columns, replacing existing columns with the same names."""
    temp_name = "record"
    while temp_name in map(str.lower, df.columns):
        temp_name += "_"
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = TEXT_BYTES,
) -> DataFrame:
    """Flat-map `func` over Arrow batches. Batches with a `text` column are first chunked by size."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            if "text" in batch.column_names:
                for chunk in chunk_by_size(
                    pc.binary_length(batch["text"]), chunk_bytes
                ):
                    yield from func(batch[chunk])
            else:
                yield from func(batch)

    return map_partitions(df, process_batches, schema)


def assign_shards(
    documents: DataFrame, shard_bytes: int, *extra_cols: Column
) -> tuple[DataFrame, int]:
    """Assign documents to shards of about `shard_bytes` and return them with the shard count.

    The result has the columns `doc_id`, `text`, `extra_cols` and `shard`. The shard is a hash of
    the id and text, so it is stable across task retries and duplicate texts are spread like any
    other documents. Hashing cannot separate duplicates that also share an id. If those would
    overfill a shard, rows are assigned by position and materialized to keep the assignment stable.
    """
    total_bytes, is_skewed = _estimate_size_and_skew(documents, shard_bytes)
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        get_shuffle_partitions(documents.sparkSession),
    )
    df = documents.select(col("doc_id").cast("long"), sanitized_text(), *extra_cols)

    def shard_by(*keys: str | Column) -> DataFrame:
        return df.withColumn(
            "shard", pmod(xxhash64(*keys), lit(num_shards)).cast("int")
        )

    if is_skewed:
        return materialize(shard_by(monotonically_increasing_id())), num_shards
    return shard_by("doc_id", "text"), num_shards


def _estimate_size_and_skew(documents: DataFrame, shard_bytes: int) -> tuple[int, bool]:
    """Estimate the total size in bytes and whether duplicates of one row fill two or more shards."""
    row_bytes = (
        zeroifnull(octet_length(col("text").cast("string"))) + _ROW_OVERHEAD_BYTES
    )
    is_sampled = rand(0) < row_bytes / shard_bytes * _SAMPLES_PER_SHARD
    digest = when(is_sampled, xxhash64("doc_id", "text"))
    total_bytes, max_sample_count = (
        documents.select(row_bytes.alias("size"), digest.alias("digest"))
        .groupBy("digest")
        .agg(F.sum("size").alias("size"), count("digest").alias("draws"))
        .agg(zeroifnull(F.sum("size")), zeroifnull(F.max("draws")))
        .first()
    )
    return total_bytes, max_sample_count >= 2 * _SAMPLES_PER_SHARD
