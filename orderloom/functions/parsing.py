"""Strict parsing of string columns: values that are invalid for the target type become null.

Spark's casts alone are too permissive for exports. They accept "1d" and "NaN" as numbers and
"2018" as a timestamp, so each cast is guarded by a format check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Placeholders that spreadsheet and DataFrame tools write to CSV for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Valid year range for timestamps, which bounds a calendar at 7,008 months or 213,301 days.
MIN_YEAR = 1678
MAX_YEAR = 2261

_TIMESTAMP_PATTERN = r"r'^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z'"


def _is_decimal(text: str) -> str:
    """Build a SQL predicate that rejects non-decimal strings that the cast would accept.

    It rejects leading or trailing control characters, words, type suffixes and hexadecimal
    numbers, at half the cost of a regex.
    """
    boundary_check = (
        f"ltrim({text}) >= '+' AND contains('0123456789.', substr(rtrim({text}), -1))"
    )
    return (
        f"{boundary_check} AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )


def _number(text: str) -> str:
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {_is_decimal(text)} AND abs({value}) < double('inf') THEN {value} END"


def _parse_integer(text: str) -> str:
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {_is_decimal(text)} AND {value} % 1 = 0 THEN try_cast({value} AS int) END"


def _parse_timestamp(text: str) -> str:
    in_range = f"{text} >= '{MIN_YEAR}' AND {text} < '{MAX_YEAR + 1}'"
    value = f"try_cast({text} AS timestamp_ntz)"
    return (
        f"CASE WHEN {in_range} AND {text} RLIKE {_TIMESTAMP_PATTERN} THEN {value} END"
    )


_PARSERS = {"double": _number, "int": _parse_integer, "timestamp_ntz": _parse_timestamp}


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the string columns named in `types`, skipping missing or already typed columns.

    double: a finite number in ASCII digits, with optional sign, point, exponent and padding.
    int: the same format, but integer-valued and within 32 bits, so "01037" and "2.0" both pass.
    timestamp_ntz: a valid timestamp formatted like 2018-01-31 23:59:59.
    """
    select_exprs = []
    for column, dtype in df.dtypes:
        quoted = _quote_identifier(column)
        parser = _PARSERS.get(types.get(column)) if dtype == "string" else None
        select_exprs.append(f"{parser(quoted)} AS {quoted}" if parser else quoted)
    return df.selectExpr(*select_exprs)


def replace_null_markers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace empty strings and markers such as "N/A" with null in the given string columns."""
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    select_exprs = []
    for column in df.columns:
        quoted = _quote_identifier(column)
        nullify_expr = f"if({quoted} IN ({markers_sql}), NULL, {quoted}) AS {quoted}"
        select_exprs.append(nullify_expr if column in columns else quoted)
    return df.selectExpr(*select_exprs)
