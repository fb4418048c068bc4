"""File stream sources, input replay and trigger configuration for streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.filesystem import join_path, escape_glob
from orderloom.operators.skew import estimate_size_bytes
from orderloom.schemas import Input
from orderloom.session import get_shuffle_partitions
from orderloom.sources.inputs import Inputs
from orderloom.sources.versions import VersionedDataset

REPLAY_BATCHES = 3

_BYTES_PER_FILE = 2 * 2**20


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads one input's raw Parquet files from a landing folder."""

    spark: SparkSession
    table: Input
    folder: str
    files_per_batch: int = 1_000

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.schema(self.table.raw_ddl).parquet(escape_glob(self.folder))


def replay(
    inputs: Inputs, table: Input, folder: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Split an input into files so a stream can be backfilled in `num_batches` micro-batches.

    The files are written only once, so a restarted stream reads the same files.
    """
    raw_df = inputs.raw(table)
    files_per_batch = max(
        math.ceil(estimate_size_bytes(raw_df) / num_batches / _BYTES_PER_FILE), 1
    )
    files_per_batch = min(files_per_batch, get_shuffle_partitions(inputs.spark))
    dataset = VersionedDataset(
        inputs.spark, join_path(folder, "feeds", table.keyword), table.raw_ddl
    )
    dataset.write(raw_df.repartition(num_batches * files_per_batch), 0)
    return Feed(inputs.spark, table, dataset.path(0), files_per_batch)


@dataclass(frozen=True)
class Schedule:
    """Trigger configuration for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available data and stops.
    """

    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query checkpointed under `folder`, resuming from the checkpoint if it exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", join_path(folder, "progress")
        )
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
