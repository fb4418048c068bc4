"""Read exports from an archive table that holds one unparsed CSV file per row.

The archive has `file_path` and `file_text` columns; each folder in it is one export. Spark's CSV
reader maps columns by position for a whole scan, but each archived file has its own column
order, so the contents are parsed with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from orderloom.functions.parsing import replace_null_markers, parse_columns
from orderloom.operators.ordering import first_per_group
from orderloom.schemas import Input
from orderloom.sources.csv_files import BYTE_ORDER_MARK
from orderloom.sources.csv_records import FIELD_PATTERN, split_fields

_RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
HEADER_PREFIX_PATTERN = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+"


def with_folder_and_name(archive_df: DataFrame) -> DataFrame:
    return archive_df.withColumns(
        {
            "folder": regexp_extract("file_path", r"(?s)\A(.*)/", 1),
            "file_name": substring_index("file_path", "/", -1),
        }
    )


def name_matches(keyword: str | Column) -> Column:
    """Return whether `file_name` matches `*keyword*.csv` (case-sensitive)."""
    stem = expr("left(file_name, length(file_name) - 4)")
    return col("file_name").endswith(".csv") & stem.contains(keyword)


def scan_archive(archive_df: DataFrame, export: Input) -> DataFrame:
    """Parse each folder's first file matching `export` into typed records with their `file_path`.

    Columns are resolved by header name. Files missing a column yield no rows, and short records
    are padded with nulls.
    """
    candidates_df = with_folder_and_name(archive_df).filter(
        name_matches(export.keyword)
    )
    first_files_df = first_per_group(candidates_df, ["folder"], ["file_name"])
    header = split_fields(
        regexp_extract("file_text", HEADER_PREFIX_PATTERN + _RECORD_PATTERN, 1)
    )
    positions = ", ".join(
        f"int(array_position(header, '{column}'))" for column in export.columns
    )
    valid_files_df = (
        first_files_df.withColumn("header", header)
        .selectExpr("file_path", "file_text", f"array({positions}) AS places")
        .filter("NOT array_contains(places, 0)")
    )
    body = regexp_replace("file_text", HEADER_PREFIX_PATTERN + _RECORD_PATTERN, "")
    records_df = valid_files_df.select(
        "file_path",
        "places",
        explode(regexp_extract_all(body, lit(_RECORD_PATTERN), 1)).alias("record"),
    ).filter("record != ''")
    raw_df = records_df.withColumn("fields", split_fields(col("record"))).selectExpr(
        "file_path",
        *(
            f"get(fields, places[{i}] - 1) AS {column}"
            for i, column in enumerate(export.columns)
        ),
    )
    return parse_columns(replace_null_markers(raw_df, export.columns), export.types)
