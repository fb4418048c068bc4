"""Read and write CSV: UTF-8, a header row, quotes escaped by doubling, and literal backslashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from orderloom import filesystem
from orderloom.errors import MalformedInputError, MissingInputError
from orderloom.filesystem import join_path, escape_glob
from orderloom.functions.parsing import replace_null_markers
from orderloom.schemas import Input, Schema
from orderloom.scratch import materialize_with_metrics
from orderloom.sources.csv_records import split_fields, assemble_records

BYTE_ORDER_MARK = "\ufeff"

# Maximum number of files for which the headers are broadcast.
_MAX_BROADCAST_HEADERS = 200_000

# Limit the size of part files, since each is read back by a single task.
_ROWS_PER_PART = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def csv_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.csv")


def write_csv(df: DataFrame, folder: str, name: str, compressed: bool = True) -> None:
    """Write a DataFrame as part files under `<folder>/<name>.csv`, overwriting existing data.

    Every part file has a header and is gzipped unless `compressed` is false.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_PART).csv(
        csv_path(folder, name),
        mode="overwrite",
        compression="gzip" if compressed else "none",
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, folder: str, table: Schema) -> DataFrame:
    """Read `write_csv` output with the table's declared schema. A malformed file fails the job."""
    path = csv_path(folder, table.name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(
            f"The processed table {table.name} is missing: expected {path}"
        )
    return spark.read.options(**_CSV_OPTIONS).csv(
        escape_glob(path),
        schema=table.ddl,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )


def find_export(spark: SparkSession, folder: str, keyword: str) -> str | None:
    """Return the first `*keyword*.csv` by name. Reading every match would double-count copies."""
    names = filesystem.glob_paths(spark, folder, f"*{keyword}*.csv")
    return join_path(folder, names[0]) if names else None


def read_export(spark: SparkSession, path: str, export: Input) -> DataFrame:
    """Parse and materialize the export's columns present in a file, resolved by header name.

    `path` may be a folder of part files. Each is parsed with its own header, and a column is kept
    only if all files have it. Empty lines are skipped and short records are padded with nulls. A
    record with non-empty fields beyond the header's width raises `MalformedInputError`.
    """
    records_df = assemble_records(spark.read.text(escape_glob(path), lineSep="\n"))
    positions = (
        f"int(nullif(array_position(names, '{c}'), 0)) AS {c}" for c in export.columns
    )
    headers_df, file_counts = materialize_with_metrics(
        records_df.groupBy("file")
        .agg(F.min(struct("place", "record")).alias("first"))
        .withColumn("names", split_fields(col("first.record")))
        .selectExpr(
            "file", "first.place AS header_place", "size(names) AS width", *positions
        ),
        **{column: count(column) for column in ("file", *export.columns)},
    )
    common_columns = [
        c for c in export.columns if file_counts[c] == file_counts["file"] > 0
    ]
    if file_counts["file"] <= _MAX_BROADCAST_HEADERS:
        headers_df = broadcast(headers_df)

    has_extra_fields = "concat_ws('', slice(fields, width + 1, size(fields))) != ''"
    parsed_df, metrics = materialize_with_metrics(
        records_df.join(headers_df, "file")
        .filter("place > header_place")
        .withColumn("fields", split_fields(col("record")))
        .selectExpr(
            f"if({has_extra_fields}, file, NULL) AS overlong",
            *(f"get(fields, {column} - 1) AS {column}" for column in common_columns),
        ),
        overlong=F.max("overlong"),
    )
    if metrics["overlong"]:
        raise MalformedInputError(
            f"{metrics['overlong']} has a record that is longer than its header"
        )
    raw_df = replace_null_markers(parsed_df.select(*common_columns), common_columns)
    return raw_df.withColumns(
        {
            c: col(c).cast(export.types[c])
            for c in export.pretyped
            if c in common_columns
        }
    )
