"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from orderloom import (
    Inputs,
    analytics,
    filesystem,
    incremental,
    reports,
    schemas,
    scratch,
    warehouse,
)
from orderloom.errors import ConfigurationError
from orderloom.operators.ordering import top_k
from orderloom.plans import monthly
from orderloom.plans.star import plan_tables
from orderloom.schemas import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT
from orderloom.session import run_concurrently

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8_000


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture(scope="module")
def star(spark, tiny) -> dict[schemas.Table, DataFrame]:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return plan_tables(Inputs.from_folder(session, tiny), schemas.WAREHOUSE_TABLES)


def assert_distributed(plan: str) -> None:
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|Pandas", plan)


@pytest.mark.parametrize(
    "table", schemas.WAREHOUSE_TABLES, ids=lambda table: table.name
)
def test_star_schema_plans_are_distributed_and_within_jit_limit(star, table):
    if table != schemas.DIM_DATE:
        assert_distributed(explain_plan(star[table]))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(star[table], "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "job",
    [
        analytics.basket_pairs,
        analytics.delivery_stage_percentiles,
        analytics.order_report_base,
        analytics.product_abc_classes,
        analytics.sales_drilldown,
        analytics.seller_coverage,
        analytics.seller_rank_moves,
    ],
)
def test_ranking_and_pairing_jobs_avoid_single_partition_and_broadcast(
    strained, tiny, job
):
    assert_distributed(explain_plan(job(strained, tiny)))


def test_monthly_kpis_prune_unused_columns(star):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", explain_plan(star[schemas.MONTHLY_KPIS])
    )
    assert sorted(scan.replace(":string", "").split(",") for scan in scans) == [
        ["customer_id", "customer_unique_id"],
        ["order_id", "customer_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT],
        ["order_id", "payment_value"],
    ]


@pytest.mark.parametrize("job", [reports.top_sellers, warehouse.partitioned_layout])
def test_single_month_read_prunes_partitions(spark, tiny, job):
    plan = explain_plan(job(spark, tiny))
    pruned_scans = re.findall(
        r"PartitionFilters: .*purchase_year_month#\d+ = 2018-08", plan
    )
    assert len(pruned_scans) == plan.count("ReadSchema") > 0


def test_backfill_aggregates_only_requested_month(spark, tiny, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        monthly, "materialize", lambda sales: materialized.append(sales) or sales
    )
    reports.report_backfill(spark, tiny, months=["2018-03"])
    (sales,) = materialized
    assert sales.select(schemas.MONTH).distinct().collect() == [("2018-03",)]


def test_payments_are_filtered_to_affected_orders_before_aggregation(spark, tiny):
    plan = explain_plan(incremental.kpi_restatements(spark, tiny), "simple")
    subplans = re.findall(
        r"(?s)partial_sum\(\(rint\(\(payment_value(.*?)FileScan", plan
    )
    assert subplans and all("LeftSemi" in subplan for subplan in subplans)


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS group", "id")
    plan = explain_plan(top_k(df, ["group"], ["id"], 10), "simple")
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        (folder,) = run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark)
        )
        assert filesystem.exists(spark, folder)
    assert not filesystem.exists(spark, folder) and outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
