"""Warehouse job tests for failure recovery, overwrites and output sort order."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from orderloom import Inputs, schemas
from orderloom import warehouse as jobs
from orderloom.schemas import MONTH
from orderloom.warehouse import erasure
from tests.compare import assert_same_rows
from tests.shop import get_parquet_mtimes, write_shop


class SimulatedFailure(Exception):
    pass


def fail_at(target_table: schemas.Table):
    def raise_on_target(table: schemas.Table) -> None:
        if table == target_table:
            raise SimulatedFailure

    return raise_on_target


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("shop"))


def test_interrupted_erasure_completes_on_rerun_and_removes_pii(
    spark, shop, tmp_path, monkeypatch
):
    original_write_table = erasure.write_table

    def truncate_orders_and_fail(df, folder, table):
        if table == schemas.FACT_ORDERS and (tmp_path / "_erasure_staging").exists():
            original_write_table(df.limit(0), folder, table)
            raise SimulatedFailure
        original_write_table(df, folder, table)

    inputs = Inputs.from_folder(spark, shop)
    with monkeypatch.context() as patcher, pytest.raises(SimulatedFailure):
        patcher.setattr(erasure, "write_table", truncate_orders_and_fail)
        jobs.buyer_erasure(spark, inputs, tmp_path, cutoff="2018-01-20")
    assert_same_rows(
        jobs.buyer_erasure(spark, inputs, tmp_path, cutoff="2018-01-20"),
        [
            ("CUST-000001", True, None, None, None, None, "AA", 1, 0),
            ("CUST-000002", True, None, None, None, None, "AA", 1, 0),
            ("CUST-000003", False, "c3", "u2", None, "beta", "BB", 2, 0),
        ],
    )
    stored_text = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in get_parquet_mtimes(tmp_path)
        ]
    )
    assert not any(
        pii in stored_text for pii in ("'c1'", "'c2'", "'u1'", "alpha", "second line")
    )


def test_rankings_are_sorted_by_revenue_desc_and_overwritten_on_rerun(
    strained, sample, shop, tmp_path
):
    jobs.top_sellers_monthly(strained, sample, tmp_path)
    partition_dirs = list((tmp_path / "top_sellers_monthly").glob(f"{MONTH}=*"))
    assert len(partition_dirs) > 20
    for partition_dir in partition_dirs:
        parts = [
            pq.ParquetFile(path).read() for path in sorted(partition_dir.glob("part-*"))
        ]
        revenues = [
            revenue for part in parts for revenue in part["revenue"].to_pylist()
        ]
        assert revenues == sorted(revenues, reverse=True)
    assert jobs.top_sellers_monthly(strained, shop, tmp_path).count() == 3


def test_partitioned_layout_sorts_orders_by_date_and_items_by_order_id(
    spark, sample, tmp_path
):
    jobs.partitioned_layout(spark, sample, tmp_path)
    for table, sort_column in {
        "orders": "purchase_date",
        "order_items": "order_id",
    }.items():
        for path in get_parquet_mtimes(tmp_path / table):
            values = pq.ParquetFile(path).read()[sort_column].drop_null().to_pylist()
            assert values == sorted(values)
