"""Test row ordering, parameters and backfills for the management report."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from orderloom import Inputs, reports, schemas
from orderloom.plain_sql import get_job_sql
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import connect
from tests.shop import get_parquet_mtimes


@pytest.mark.parametrize(
    "job", [reports.trailing_kpis, reports.top_sellers, reports.top_products]
)
def test_report_row_order_matches_reference_sql(spark, sample, job):
    assert (
        collect_rows(job(spark, sample))
        == connect(sample).execute(get_job_sql(job)).fetchall()
    )


def test_trailing_kpis_skip_months_without_orders(spark, sample):
    trend = reports.trailing_kpis(spark, sample, month="2016-12", limit=3)
    assert [row[0] for row in collect_rows(trend)] == ["2016-09", "2016-11", "2016-12"]


def test_monthly_report_is_partitioned_by_section(spark, sample, tmp_path):
    report = reports.monthly_report(spark, sample, tmp_path, month="2018-03")
    assert dict(collect_rows(report.groupBy("section").count())) == {
        "trend": 6,
        "top_sellers": 10,
        "top_products": 10,
    }
    assert len(list(tmp_path.glob("monthly_report_2018-03/section=*"))) == 3


def test_backfill_overwrites_only_requested_months(spark, tiny, tmp_path):
    inputs = Inputs.from_folder(spark, tiny)
    original = collect_rows(reports.report_backfill(spark, inputs, tmp_path))
    mtimes = get_parquet_mtimes(tmp_path)

    months = ["2018-03", "2018-04"]
    purchased_at = col(schemas.PURCHASED_AT)
    filtered_orders = inputs.raw(schemas.ORDERS).filter(
        ~purchased_at.between("2018-03", "2018-04-15")
    )
    corrected_inputs = inputs.replacing(schemas.ORDERS, filtered_orders)
    rebuilt = collect_rows(reports.report_backfill(spark, corrected_inputs))
    assert not [row for row in rebuilt if row[0] == "2018-03"]
    assert_same_rows(
        reports.report_backfill(spark, corrected_inputs, tmp_path, months=months),
        [row for row in original if row[0] not in months]
        + [row for row in rebuilt if row[0] in months],
    )
    overwritten_paths = {
        path for path, _ in mtimes.items() - get_parquet_mtimes(tmp_path).items()
    }
    assert {path.split("report_month=")[1][:7] for path in overwritten_paths} == set(
        months
    )
