"""CLI for the training-data jobs. Exits with status 1 when a job rejects its input."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.errors import ConfigurationError, OrderloomError
from orderloom.llm import queries
from orderloom.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: tuple[Job, ...] = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_languages,
    queries.simhash_groups,
    queries.repeated_passage_removal,
    queries.embedding_groups,
    queries.similar_vectors,
    queries.sentencepiece_round_trip,
    queries.document_token_counts,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from `JOBS` named on the command line."""
    parser = argparse.ArgumentParser(
        "python -m orderloom.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job)
        _configure_parser(
            subparsers.add_parser(job.__name__, help=summary, description=summary), job
        )
    return _run_and_save(**vars(parser.parse_args(argv)))


def run_as_script(job: Job, argv: Sequence[str] | None = None) -> int:
    """Run a custom job with the same command-line options as the built-in jobs."""
    parser = argparse.ArgumentParser(description=inspect.getdoc(job))
    _configure_parser(parser, job)
    return _run_and_save(**vars(parser.parse_args(argv)))


def _configure_parser(parser: argparse.ArgumentParser, job: Job) -> None:
    folder_options = {"required": True, "metavar": "FOLDER"}
    parser.add_argument(
        "--input", dest="corpus", help="holds the corpus's tables", **folder_options
    )
    parser.add_argument(
        "--output", help="a new folder for the result, as Parquet", **folder_options
    )
    parser.set_defaults(job=job)


def _run_and_save(job: Job, corpus: str, output: str) -> int:
    spark = build_session()
    try:
        # Fail fast: most jobs do much of their work before the write would detect an existing path.
        if filesystem.exists(spark, output):
            raise ConfigurationError(f"{output} exists already")
        job(spark, corpus).write.parquet(output)
    except (OrderloomError, AnalysisException) as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0
