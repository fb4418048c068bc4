"""Versioned Parquet datasets with atomic commits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.filesystem import join_path, escape_glob
from orderloom.operators.frames import literal_frame

_COMMIT_MARKER = "_COMMITTED"


class VersionedDataset:
    """A folder of `version=N` datasets, used as an append-only log or a series of snapshots.

    A version is visible and immutable once its commit marker exists. An interrupted write leaves
    no marker, so readers ignore it and the next write overwrites it. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self.spark = spark
        self.folder = folder
        self.ddl = ddl
        self._next = 0

    def path(self, version: int) -> str:
        return join_path(self.folder, f"version={version}")

    def numbers(self) -> list[int]:
        markers = filesystem.glob_paths(
            self.spark, self.folder, f"version=*/{_COMMIT_MARKER}"
        )
        return sorted(
            int(marker.split("/")[0].removeprefix("version=")) for marker in markers
        )

    def next_number(self) -> int:
        """Return the next version, listing the folder once and then probing only for newer ones."""
        self._next = self._next or max(self.numbers(), default=-1) + 1
        while self.has(self._next):
            self._next += 1
        return self._next

    def has(self, version: int) -> bool:
        return filesystem.exists(
            self.spark, join_path(self.path(version), _COMMIT_MARKER)
        )

    def write(
        self, df: DataFrame, version: int, partition_by: Iterable[str] = ()
    ) -> None:
        """Commit a version idempotently, skipping the write if it is already committed."""
        if not self.has(version):
            df.write.option("partitionOverwriteMode", "static").parquet(
                self.path(version), mode="overwrite", partitionBy=list(partition_by)
            )
            filesystem.touch(self.spark, join_path(self.path(version), _COMMIT_MARKER))

    def append(self, df: DataFrame, partition_by: Iterable[str] = ()) -> None:
        self.write(df, self.next_number(), partition_by)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions (by default, all committed ones) with a `version` column."""
        selected_versions = self.numbers() if versions is None else versions
        paths = [escape_glob(self.path(version)) for version in selected_versions]
        ddl = f"{self.ddl}, version bigint"
        if not paths:
            return literal_frame(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl).option("basePath", self.folder).parquet(*paths)
        )

    def latest(self) -> DataFrame:
        return self.read(range(self.next_number())[-1:]).drop("version")
