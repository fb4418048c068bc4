"""Durable progress tracking for jobs that write several tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderloom import filesystem
from orderloom.filesystem import join_path

_STARTED = "started"


class Journal:
    """Track numbered runs and completed steps as empty marker files at `<folder>/<run>/<step>`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def runs(self, completed_step: str = _STARTED) -> list[int]:
        markers = filesystem.glob_paths(self.spark, self.folder, f"*/{completed_step}")
        return sorted(int(marker.split("/")[0]) for marker in markers)

    def last_run(self) -> int:
        """Return the latest run ID, or 0 if no run has started."""
        return max(self.runs(), default=0)

    def start(self) -> int:
        run_id = self.last_run() + 1
        self.record(run_id, _STARTED)
        return run_id

    def record(self, run_id: int, step: str) -> None:
        filesystem.touch(self.spark, join_path(self.folder, str(run_id), step))

    def steps(self, run_id: int) -> set[str]:
        return set(
            filesystem.glob_paths(self.spark, join_path(self.folder, str(run_id)), "*")
        )
