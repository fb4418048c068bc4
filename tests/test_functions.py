"""Tests for column expressions on hand-picked values. Malformed values are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.errors import ConfigurationError
from orderloom.functions import dates, geo, money, text
from orderloom.functions.parsing import parse_columns
from orderloom.plans.lookups import format_display_id, parse_display_number
from tests.compare import create_frame, collect_rows

INVALID_NUMBERS = [
    "",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "N/A",
    "12,50",
    "$ 30",
    "1d",
    "4f",
]
INVALID_NUMBERS += [".", "1e", "0x1p3", "1 2", "٣", "1\n", "\t1", None]
INVALID_TIMESTAMPS = [
    "2018-02-30 10:15:00",
    "0000-00-00 00:00:00",
    "17/03/2018 09:41",
    "2018",
]
INVALID_TIMESTAMPS += [
    "2018-01-31",
    "2018-01-31T10:00:00",
    "2018-01-31 24:00:00",
    "now",
    None,
]
INVALID_TIMESTAMPS += [
    "2018-01-31 23:59:60",
    "2018-01-31 10:00:00Z",
    "2018-01-31 10:00:00\n",
]
INVALID_TIMESTAMPS += [
    "2018-1-3 10:00:00",
    "1677-12-31 23:59:59",
    "2262-01-01 00:00:00",
]

PARSE_CASES = {
    "double": {"1.5e+02": 150, " -3 ": -3, "+.5": 0.5, "2.": 2, "1E-2": 0.01}
    | dict.fromkeys(INVALID_NUMBERS),
    "int": {"01037": 1037, "2.0": 2, "1e3": 1000, " 2": 2, "-2147483648": -(2**31)}
    | dict.fromkeys([*INVALID_NUMBERS, "2.5", "2147483648", "1e10"]),
    "timestamp_ntz": {
        "1678-01-01 00:00:00": datetime(1678, 1, 1),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    | dict.fromkeys(INVALID_TIMESTAMPS),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_columns(spark, kind, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    raw_df = create_frame(
        session, [(raw, raw) for raw in PARSE_CASES[kind]], "raw string, value string"
    )
    assert (
        dict(collect_rows(parse_columns(raw_df, {"value": kind, "absent": kind})))
        == PARSE_CASES[kind]
    )


def test_number_parsing_matches_grammar_for_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("01.e+- \txpdN", repeat=length)
    ]
    raw_df = create_frame(spark, zip(texts, texts), "raw string, value string")
    parsed_df = parse_columns(raw_df, {"value": "double"}).dropna()
    assert dict(collect_rows(parsed_df)) == {
        raw: float(raw) for raw in texts if grammar.fullmatch(raw)
    }


def test_rounding_is_half_even_on_the_scaled_value(spark):
    rounded_df = spark.range(-20_000, 20_000).select(money.round2(col("id") / 1000))
    expected = (np.arange(-20_000, 20_000) / 1000).round(2)
    assert [value for (value,) in collect_rows(rounded_df)] == list(expected)


def test_sum_money_is_exact_and_returns_zero_for_all_nulls(spark):
    amounts = spark.range(0, 100_000, 1, 7).selectExpr(
        "0.1D AS x", "double(NULL) AS nothing"
    )
    assert collect_rows(
        amounts.agg(money.sum_money("x"), money.sum_money("nothing"))
    ) == [(10_000.0, 0.0)]


def test_fractional_cents_are_summed_before_rounding(spark):
    amounts = spark.range(10).selectExpr("0.004D AS x")
    assert collect_rows(amounts.agg(money.sum_money_rounded("x"))) == [(0.04,)]


def test_day_differences_are_floored_across_dst_gap(strained):
    start = datetime(2017, 10, 15, 0, 30)
    expected = {-25: -2, -1: -1, 0: 0, 23: 0, 24: 1, 47: 1}
    intervals = create_frame(
        strained,
        [(hours, start, start + timedelta(hours=hours)) for hours in expected],
        "hours bigint, a timestamp_ntz, b timestamp_ntz",
    )
    assert (
        dict(collect_rows(intervals.select("hours", dates.floor_days("a", "b"))))
        == expected
    )
    assert collect_rows(intervals.select(dates.truncate_to_hour("a")).distinct()) == [
        (datetime(2017, 10, 15),)
    ]


def test_calendar_attributes_handle_date_skipped_by_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    dates_df = create_frame(
        session, [(date(2017, 1, 1),), (date(2011, 12, 30),)], "date date"
    )
    assert collect_rows(
        dates_df.withColumns(dates.calendar_attributes("date")).drop("date")
    ) == [
        (20170101, 2017, "Q1", 1, "January", "2017-01", 1, "Sunday", 52, True),
        (20111230, 2011, "Q4", 12, "December", "2011-12", 30, "Friday", 52, False),
    ]


@pytest.mark.parametrize(
    "month", ["2018-8", "2018-13", "August", "2018-08/..", "2018-08\n"]
)
def test_malformed_months_are_rejected(month):
    with pytest.raises(ConfigurationError):
        dates.validate_month(month)


def test_display_ids_support_more_than_six_digits(spark):
    numbers = create_frame(spark, [(1,), (999_999,), (1_234_567,)], "n bigint")
    ids = numbers.select(format_display_id("ORD", "n").alias("id")).orderBy(
        parse_display_number("id")
    )
    assert collect_rows(ids) == [("ORD-000001",), ("ORD-999999",), ("ORD-1234567",)]


def test_tokenization_and_place_name_normalization(spark):
    texts = [("  SA\u0303O \t Tomé 2x📦d'Água",), (" \n",), (None,)]
    value = col("value")
    cleaned_df = create_frame(spark, texts, "value string").select(
        text.words(value), text.normalize_place_name(value)
    )
    assert collect_rows(cleaned_df) == [
        (["são", "tomé", "x", "d", "água"], "sao tome 2x📦d'agua"),
        ([], None),
        (None, None),
    ]


def test_great_circle_distance(spark):
    coordinates = [
        (0.0, 0.0, 0.0, 180.0),
        (12.3, 4.5, 12.3, 4.5),
        (0.0, 179.5, 0.0, -179.5),
    ]
    coordinates.append((None, 0.0, 0.0, 0.0))
    pairs = create_frame(spark, coordinates, "a double, b double, c double, d double")
    distances = [
        km for (km,) in collect_rows(pairs.select(geo.great_circle_km(*"abcd")))
    ]
    assert distances == [
        pytest.approx(np.pi * 6371),
        0,
        pytest.approx(np.pi * 6371 / 180),
        None,
    ]
