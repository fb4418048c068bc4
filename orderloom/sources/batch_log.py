"""A log of streaming micro-batches, compacted so that reads touch only a few folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.versions import VersionedDataset

_COMPACTION_FACTOR = 8


class BatchLog:
    """A log with one version per batch, sorted by `key` for data skipping.

    Every 8th version also compacts the previous 7, every 64th the previous 63, and so on. The
    batch ID therefore determines which versions make up the log as of that batch, so a retried
    batch reads the same state. `combine` may reduce the rows during compaction and on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.key = key
        self._fold = combine
        self._versions = VersionedDataset(spark, folder, ddl)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, skipping the write if it is already committed."""
        if _count_batches_in_version(batch_id) > 1:
            prior_df = self._between(
                batch_id - _count_batches_in_version(batch_id), batch_id - 1
            )
            df = self._fold(prior_df.unionByName(df)).repartitionByRange(
                self.key, *df.columns
            )
        self._versions.write(df.sortWithinPartitions(self.key), batch_id)

    def last_batch(self) -> int:
        return self._versions.next_number() - 1

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches up to and including `batch_id`, which defaults to the latest."""
        return self._fold(
            self._between(-1, self.last_batch() if batch_id is None else batch_id)
        )

    def _between(self, after_batch_id: int, last_batch_id: int) -> DataFrame:
        return self._versions.read(
            _iter_covering_versions(after_batch_id, last_batch_id)
        ).drop("version")


def _count_batches_in_version(version: int) -> int:
    """Return the number of batches that the given version contains."""
    num_batches = 1
    while (version + 1) % (num_batches * _COMPACTION_FACTOR) == 0:
        num_batches *= _COMPACTION_FACTOR
    return num_batches


def _iter_covering_versions(after_batch_id: int, last_batch_id: int) -> Iterator[int]:
    while last_batch_id > after_batch_id:
        yield last_batch_id
        last_batch_id -= _count_batches_in_version(last_batch_id)
