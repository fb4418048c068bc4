"""Date and time helpers for timestamps without a time zone (timestamp_ntz).

timestampdiff, date_format and date_trunc convert these values through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    format_string,
    lit,
    quarter,
    substring,
    weekday,
    weekofyear,
    year,
)

from orderloom.errors import ConfigurationError

SECONDS_PER_DAY = 86_400

# English month and weekday names for the date dimension.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def to_date(timestamp_col: str) -> Column:
    return expr(f"cast(`{timestamp_col}` AS date)")


def to_year_month(column: str | Column) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    date = to_date(column) if isinstance(column, str) else column.cast("date")
    return substring(date.cast("string"), 1, 7)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = f"cast(cast(`{timestamp_col}` AS date) AS timestamp_ntz)"
    return expr(f"{midnight} + make_dt_interval(0, hour(`{timestamp_col}`))")


def month_start(month_col: str) -> Column:
    """Return the first day of a YYYY-MM month."""
    return expr(f"cast(concat(`{month_col}`, '-01') AS date)")


def month_index(month_col: str) -> Column:
    """Convert YYYY-MM to an integer index for computing differences in calendar months."""
    return expr(f"int(left(`{month_col}`, 4)) * 12 + int(right(`{month_col}`, 2))")


def timestamp_ntz_literal(value: str) -> Column:
    """Create a timestamp_ntz literal from a string such as "2018-05-01"."""
    return lit(value).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    return expr(f"cast(`{end_col}` - `{start_col}` AS bigint)")


def floor_days(start_col: str, end_col: str) -> Column:
    """Return elapsed 24-hour days, rounded down: -1 hour gives -1 and 47 hours gives 1."""
    return floor(seconds_between(start_col, end_col) / SECONDS_PER_DAY).cast("double")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the attribute columns of the date dimension. Weeks are ISO weeks."""
    return {
        "date_key": expr(
            f"year(`{date_col}`) * 10000 + month(`{date_col}`) * 100 + day(`{date_col}`)"
        ),
        "year": year(date_col),
        "quarter": format_string("Q%d", quarter(date_col)),
        "month": F.month(date_col),
        "month_name": lit(_MONTHS.split())[F.month(date_col) - 1],
        "year_month": to_year_month(date_col),
        "day": dayofmonth(date_col),
        "day_name": lit(_WEEKDAYS.split())[weekday(date_col)],
        "week_of_year": weekofyear(date_col),
        "is_weekend": weekday(date_col) >= 5,
    }


def validate_month(month: str) -> str:
    """Require YYYY-MM. Months compare as strings, so "2018-8" would silently select wrong rows."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", str(month)):
        raise ConfigurationError(f"A month is written like 2018-08, not {month!r}")
    return month
