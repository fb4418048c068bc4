"""Tests that wide rows and long IDs are not shuffled or written unnecessarily."""

from __future__ import annotations

import gzip
import re

import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, DataFrameWriter

from orderloom import Inputs, models, schemas
from orderloom import warehouse as jobs
from orderloom.incremental.live_warehouse import LiveWarehouse
from orderloom.operators.ordering import dense_rank_keys
from orderloom.plans.star import plan_tables
from tests.compare import assert_same_rows, create_frame, collect_rows
from tests.datasets import write_inputs
from tests.shop import write_shop
from tests.test_plans import explain_plan

Writes = list[tuple[str, DataFrame]]


@pytest.fixture(scope="module")
def shop(strained, tmp_path_factory) -> Inputs:
    folder = write_shop(tmp_path_factory.mktemp("shop"))
    return Inputs.from_folder(strained, folder).require(schemas.EXPORTS)


@pytest.fixture
def writes(monkeypatch) -> Writes:
    """Record the path and DataFrame of every Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        recorded_writes.append((path, writer._df))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def get_written_frames(writes: Writes, name: str) -> list[DataFrame]:
    return [frame for path, frame in writes if path.endswith(f"/{name}")]


def shuffles(frame: DataFrame) -> int:
    return len(
        re.findall("Exchange (?:hash|range)partitioning", explain_plan(frame, "simple"))
    )


def test_dense_rank_keys_shuffles_once_and_distributes_hot_key(strained, writes):
    key_expr = "CASE WHEN id % 2 = 0 THEN '500' WHEN id % 7 > 0 THEN string(id % 901) END AS key"
    input_df = strained.range(0, 4_000, 1, 8).selectExpr("id", key_expr, "id AS latest")
    input_rows = input_df.collect()
    latest_by_key = {row.key: row.id for row in input_rows}
    rank_by_key = {
        key: n for n, key in enumerate(sorted(latest_by_key.keys() - {None}), start=1)
    }
    ranked_df, keys_df = dense_rank_keys(input_df, "key", "number", shared=["latest"])
    assert_same_rows(
        ranked_df,
        [
            (n, key, latest_by_key[key], rank_by_key.get(key))
            for n, key, _ in input_rows
        ],
    )
    assert_same_rows(keys_df, rank_by_key.items())
    path, written_df = writes[0]
    hot_key_df = strained.read.parquet(path).filter("key = '500'")
    assert (
        shuffles(written_df) == 1
        and hot_key_df.select("_metadata.file_name").distinct().count() > 1
    )

    ranked_df, keys_df = dense_rank_keys(
        create_frame(strained, [(None,)], "key string"), "key", "number"
    )
    assert ranked_df.collect() == [(None, None)] and keys_df.isEmpty()


def test_live_warehouse_writes_child_rows_without_shuffle(shop, writes, tmp_path):
    date_update = {
        "update_id": 1,
        "order_id": "o1",
        schemas.PURCHASED_AT: "2018-04-02 10:00:00",
    }
    updates_folder = write_inputs(
        tmp_path / "feed", {schemas.ORDER_UPDATES: [date_update]}
    )
    warehouse = LiveWarehouse(shop.spark, tmp_path / "live")
    warehouse.load(shop)
    warehouse.apply(Inputs.from_folder(shop.spark, updates_folder).order_updates)
    for name in ("fact_order_items", "fact_payments", "fact_reviews"):
        assert list(map(shuffles, get_written_frames(writes, name))) == [0, 0]
    items = warehouse.current().with_periods(schemas.FACT_ORDER_ITEMS)
    assert {
        row.period for row in items.filter("original_order_id = 'o1'").collect()
    } == {"2018-04"}


def list_item_writes(writes: Writes) -> list[str]:
    paths = (path for path, frame in writes if "item_revenue" in frame.columns)
    return sorted(path.rpartition("/")[2] for path in paths)


def test_full_build_prunes_long_ids_from_monthly_aggregation(shop, writes):
    full_build = plan_tables(shop, schemas.WAREHOUSE_TABLES)
    (sales,) = (frame for _, frame in writes if "units_sold" in frame.columns)
    assert not re.search(
        "ReadSchema: .*(order|seller|product)_id:", explain_plan(sales)
    )
    monthly_build = plan_tables(shop, schemas.MONTHLY_TABLES)
    for table in (schemas.TOP_SELLERS_MONTHLY, schemas.TOP_PRODUCTS_MONTHLY):
        assert not full_build[table].isEmpty()
    for table, expected in monthly_build.items():
        assert_same_rows(full_build[table], collect_rows(expected))


def test_recommendations_rank_on_numeric_keys_then_restore_original_ids(shop, writes):
    result = models.product_recommendations(shop.spark, shop)
    ranking_dtypes = [
        dict(frame.dtypes)
        for _, frame in writes
        if {"place", "score"} & set(frame.columns)
    ]
    assert {
        dtypes[c] for dtypes in ranking_dtypes for c in dtypes if c.endswith("_id")
    } == {"bigint"}
    assert {row.customer_unique_id for row in result.collect()} == {"u1", "u2"}


def test_lda_training_uses_default_parallelism_for_large_table(
    strained, tmp_path, monkeypatch
):
    partition_counts, original_fit = [], LDA.fit

    def record_partition_count(estimator, documents):
        partition_counts.append(documents.rdd.getNumPartitions())
        return original_fit(estimator, documents)

    monkeypatch.setattr(LDA, "fit", record_partition_count)
    # The review comments are synthetic.
    reviews = [{"review_comment_message": word} for word in "abcdefghijklmnop" * 3]
    models.review_topics(
        strained, write_inputs(tmp_path, {schemas.REVIEWS: reviews}), passes=1
    )
    assert partition_counts == [strained.sparkContext.defaultParallelism]


def test_buyer_erasure_redacts_rows_without_shuffle(strained, writes, tmp_path):
    purchase_years = {
        f"c{n:03}": 2016 if n % 3 == 0 or n == 62 else 2018 for n in range(200)
    }
    tables = {
        schemas.CUSTOMERS: [
            {"customer_id": customer_id} for customer_id in purchase_years
        ],
        schemas.ORDERS: [
            {
                "order_id": customer_id,
                "customer_id": customer_id,
                schemas.PURCHASED_AT: f"{year}-01-01 00:00:00",
            }
            for customer_id, year in purchase_years.items()
        ],
    }
    result = jobs.buyer_erasure(strained, write_inputs(tmp_path, tables))
    expected = [
        (f"CUST-{n:06}", year == 2016)
        for n, year in enumerate(purchase_years.values(), start=1)
    ]
    assert_same_rows(result["customer_display_id", "erased"], expected)
    for name in ("dim_customer", "fact_orders", "fact_reviews"):
        assert shuffles(get_written_frames(writes, f"_erasure_staging/{name}")[0]) == 0
