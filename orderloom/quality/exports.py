"""Validate and read archived export folders, each expected to contain the nine CSV inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from orderloom import schemas
from orderloom.errors import ConfigurationError
from orderloom.schemas import Input, Table
from orderloom.sources.csv_archive import (
    HEADER_PREFIX_PATTERN,
    name_matches,
    scan_archive,
    with_folder_and_name,
)
from orderloom.sources.csv_records import unquoted
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.parquet_tables import write_and_read_table

logger = logging.getLogger(__name__)

SCAN_PROBLEMS = Table(
    "scan_problems",
    "folder string, keyword string, file_name string, missing_columns string, status string",
)


def check_archive(archive: DataFrame, exports: Sequence[Input]) -> DataFrame:
    """Report the match count, selected file and its missing columns for each folder and export."""
    header_line = regexp_extract(
        "file_text", HEADER_PREFIX_PATTERN + r"((?:[^\r\n]++|\r(?!\n))*+)", 1
    )
    required_structs = ", ".join(
        f"struct('{export.keyword}' AS keyword, "
        f"array({', '.join(map(repr, sorted(export.columns)))}) AS required)"
        for export in exports
    )
    files = (
        with_folder_and_name(archive)
        .withColumn("header", transform(split(header_line, ","), unquoted))
        .selectExpr(
            "folder", "file_name", "header", f"inline(array({required_structs}))"
        )
    )
    missing_columns = array_join(array_except("required", "header"), ",").alias(
        "missing_columns"
    )
    candidate = when(name_matches(col("keyword")), struct("file_name", missing_columns))
    return (
        files.select("folder", "keyword", candidate.alias("candidate"))
        .groupBy("folder", "keyword")
        .agg(count("candidate").alias("candidates"), F.min("candidate").alias("chosen"))
        .selectExpr(
            "folder",
            "keyword",
            "candidates",
            "chosen.*",
            """CASE WHEN chosen IS NULL THEN 'missing_file'
                    WHEN chosen.missing_columns != '' THEN 'missing_columns'
                    ELSE 'ok' END AS status""",
        )
    )


def raw_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check before a build that each export folder has all nine inputs and the required columns."""
    return check_archive(
        open_inputs(spark, source).raw(schemas.CSV_ARCHIVE), schemas.EXPORTS
    )


def csv_keyword_scan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    export: Input | str = schemas.REVIEWS,
) -> DataFrame:
    """Read one input from every export folder as typed rows, without double-counting duplicates.

    `export` provides the keyword and schema; the nine standard inputs need only the keyword.
    Folders skipped because the file or a required column is missing are recorded in the
    `scan_problems` table.
    """
    if isinstance(export, str):
        exports_by_keyword = {table.keyword: table for table in schemas.EXPORTS}
        if export not in exports_by_keyword:
            raise ConfigurationError(
                f"{export!r} is none of {', '.join(exports_by_keyword)}"
            )
        export = exports_by_keyword[export]
    archive = open_inputs(spark, source).raw(schemas.CSV_ARCHIVE)
    invalid_folders = check_archive(archive, [export]).filter("status != 'ok'")
    problems = write_and_read_table(invalid_folders, output, SCAN_PROBLEMS)
    for status, folder_count in problems.groupBy("status").count().collect():
        logger.warning(
            "No %s from %d folders: %s", export.keyword, folder_count, status
        )
    return scan_archive(archive, export)
