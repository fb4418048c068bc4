"""Test long-running streams and recovery from failures between a batch write and its commit."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Inputs, schemas, streaming
from orderloom.sources.batch_log import BatchLog
from orderloom.streaming.feed import REPLAY_BATCHES, Feed, Schedule
from orderloom.streaming.items import ItemIngest, SellerLeaderboard
from orderloom.streaming.order_changes import StatusCounts
from orderloom.streaming.payments import MonthlyRevenue
from orderloom.streaming.review_matches import DeliveryReviewMatcher
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_frame,
    collect_rows,
)
from tests.datasets import create_raw_table, write_inputs
from tests.test_plans import explain_plan


@pytest.mark.parametrize("name", streaming.__all__)
def test_restarted_stream_has_exactly_once_output(
    spark, sample, tmp_path, monkeypatch, name
):
    job = getattr(streaming, name)
    original_start = Schedule.start
    batch_ids = []

    def start_with_injected_failure(schedule, stream, folder, write_batch):
        def write_then_fail_once(batch, batch_id):
            write_batch(batch, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise InterruptedError("planned stop")

        return original_start(schedule, stream, folder, write_then_fail_once)

    monkeypatch.setattr(Schedule, "start", start_with_injected_failure)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        job(spark, sample, tmp_path)
    assert_matches_sql(job(spark, sample, tmp_path), job, sample)
    assert batch_ids == [0, 1, *range(1, REPLAY_BATCHES)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_ingest_validates_small_batch_against_larger_parent_tables(
    spark, sample, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "25k")
    inputs = Inputs.from_folder(session, sample)
    order, _, product, seller, *_ = inputs.items.join(
        inputs.orders, "order_id", "semi"
    ).first()
    valid_item = {
        "order_id": order,
        "product_id": product,
        "seller_id": seller,
        "price": "1",
    }
    feed = make_feed(session, schemas.ITEMS, tmp_path)
    write_feed_file(
        feed,
        tmp_path,
        "items",
        valid_item,
        valid_item,
        {},
        {**valid_item, "order_id": "never placed"},
    )
    ingest = ItemIngest(session, tmp_path)
    ingest.start(feed, inputs).awaitTermination()
    assert_same_rows(
        ingest.accepted().select("order_id"), [(order,), (order,), (None,)]
    )
    assert collect_rows(ingest.quarantine().select("price", "outcome")) == [
        (1.0, "unknown_order")
    ]


def make_feed(spark, table, tmp_path) -> Feed:
    (tmp_path / table.keyword).mkdir()
    return Feed(spark, table, str(tmp_path / table.keyword))


def write_feed_file(feed: Feed, tmp_path, name: str, *rows: dict) -> None:
    """Write rows to a staging file and rename it, since feed files must appear atomically."""
    pq.write_table(create_raw_table(feed.table, list(rows)), tmp_path / name)
    (tmp_path / name).rename(f"{feed.folder}/{name}.parquet")


def test_seller_can_reenter_running_leaderboard(spark, tmp_path):
    order = {"order_id": "o", schemas.PURCHASED_AT: "2018-01-01 10:00:00"}
    inputs = Inputs.from_folder(
        spark, write_inputs(tmp_path / "in", {schemas.ORDERS: [order]})
    )
    feed = make_feed(spark, schemas.ITEMS, tmp_path)
    leaderboard = SellerLeaderboard(spark, tmp_path, size=1)
    query = leaderboard.start(feed, inputs, Schedule("100 milliseconds"))
    leaders = []
    try:
        for n, (seller, price) in enumerate(
            [("a", "5"), ("b", "7"), ("a", "3"), ("a", "-2")]
        ):
            item = {
                "order_id": "o",
                "seller_id": seller,
                "price": price,
                "freight_value": "0",
            }
            write_feed_file(feed, tmp_path, f"item{n}", item)
            query.processAllAvailable()
            leaders += collect_rows(leaderboard.read().select("seller_id", "revenue"))
    finally:
        query.stop()
    assert leaders == [("a", 5), ("b", 7), ("a", 8), ("b", 7)]


def test_deduplicates_key_that_becomes_hot_between_restarts(strained, tmp_path):
    def make_update(update_id: int) -> dict:
        timestamp = datetime(2018, 9, 3, 10, 30)
        return {
            "update_id": update_id,
            "changed_at": timestamp,
            "received_at": timestamp,
        }

    feed = make_feed(strained, schemas.ORDER_UPDATES, tmp_path)
    counts = StatusCounts(strained, tmp_path)
    for name, ids in {"calm": [1, 2], "storm": [1] * 5_000 + [2, 3]}.items():
        write_feed_file(feed, tmp_path, name, *map(make_update, ids))
        counts.start(feed).awaitTermination()
    assert collect_rows(counts.read()) == [(datetime(2018, 9, 3, 10), "unknown", 3, 0)]


def test_reviews_match_deliveries_regardless_of_arrival_order(spark, tmp_path):
    orders, reviews = (
        make_feed(spark, t, tmp_path) for t in (schemas.ORDERS, schemas.REVIEWS)
    )
    matcher = DeliveryReviewMatcher(spark, tmp_path)

    def make_delivery(order_id: str) -> dict:
        return {"order_id": order_id, schemas.DELIVERED_AT: "2018-01-01 12:00:00"}

    def make_review(review_id: str, order_id: str, answered_at: str) -> dict:
        return {
            "review_id": review_id,
            "order_id": order_id,
            "review_answer_timestamp": answered_at,
        }

    def run_matcher() -> set[tuple]:
        matcher.start(orders, reviews).awaitTermination()
        return set(collect_rows(matcher.read().select("order_id", "review_id")))

    write_feed_file(orders, tmp_path, "a", make_delivery("a"))
    write_feed_file(
        reviews, tmp_path, "early", make_review("at once", "b", "2018-01-01 12:00:00")
    )
    assert run_matcher() == {("a", None)}
    write_feed_file(orders, tmp_path, "b", make_delivery("b"))
    write_feed_file(
        reviews,
        tmp_path,
        "late",
        make_review("too soon", "a", "2018-01-01 11:59:59"),
        make_review("just in time", "a", "2018-01-15 12:00:00"),
        make_review("too late", "a", "2018-01-15 12:00:01"),
    )
    assert run_matcher() == {("a", "just in time"), ("b", "at once")}


def test_small_batch_pushes_down_order_filter_and_keeps_partition_count(
    strained, sample, tmp_path
):
    order_months = Inputs.from_folder(strained, sample).orders.select(
        "order_id", schemas.MONTH
    )
    payments = [("a", 1.0)] * 500 + [("b", 2.0)]
    batch = create_frame(strained, payments, "order_id string, payment_value double")
    plan = explain_plan(
        MonthlyRevenue(strained, tmp_path).per_order(batch, order_months, 0)
    )
    assert re.search(r"PushedFilters: \[.*In\(order_id, \[a,b\]\)", plan)
    assert set(re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", plan)) == {"4"}


def test_batch_log_reads_compacted_folders_as_of_any_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", "id")
    for batch_id in [*range(17), 16]:
        log.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for batch_id, folder_count in {6: 7, 7: 1, 9: 3, 16: 3}.items():
        df = log.read(batch_id)
        assert sorted(collect_rows(df)) == [(n,) for n in range(batch_id + 1)]
        assert (
            len({path.rpartition("/")[0] for path in df.inputFiles()}) == folder_count
        )


def test_batch_republishes_only_affected_months(spark, tmp_path):
    orders = [
        {"order_id": m, schemas.PURCHASED_AT: f"2018-{m}-01 10:00:00"}
        for m in ("01", "02")
    ]
    inputs = Inputs.from_folder(
        spark, write_inputs(tmp_path / "in", {schemas.ORDERS: orders})
    )
    feed = make_feed(spark, schemas.ITEMS, tmp_path)
    leaderboard = SellerLeaderboard(spark, tmp_path)
    sale = {"seller_id": "s", "price": "5", "freight_value": "0"}
    for name, months in {"both": ["01", "02"], "one": ["02"]}.items():
        write_feed_file(
            feed, tmp_path, name, *({"order_id": month, **sale} for month in months)
        )
        leaderboard.start(feed, inputs).awaitTermination()
    assert_same_rows(
        leaderboard.read()[schemas.MONTH, "revenue"],
        [("2018-01", 5.0), ("2018-02", 10.0)],
    )
    second_version = spark.read.parquet(f"{leaderboard.folder}/rankings/version=1")
    assert collect_rows(second_version.select(schemas.MONTH)) == [("2018-02",)]
