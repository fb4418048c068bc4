"""Tests for idempotency, out-of-order batches and failure recovery in incremental jobs."""

from __future__ import annotations

from datetime import datetime

import pytest

from orderloom import Inputs, filesystem, incremental, schemas, streaming
from orderloom.errors import ConfigurationError
from orderloom.incremental.kpis import IncrementalKpiTable
from orderloom.incremental.live_warehouse import LiveWarehouse
from orderloom.incremental.order_store import OrderStore, split_by_receipt_time
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import write_inputs
from tests.shop import get_parquet_mtimes, write_shop


class Stop(Exception):
    pass


def fail_before_commit(monkeypatch, version: int) -> None:
    """Inject a failure after a version's data files are written but before its commit marker."""
    original_touch = filesystem.touch

    def touch_or_fail(spark, path):
        if f"version={version}/" in path:
            raise Stop
        original_touch(spark, path)

    monkeypatch.setattr(filesystem, "touch", touch_or_fail)


def test_merge_is_idempotent_and_order_independent_across_snapshots(
    spark, sample, tmp_path
):
    inputs = Inputs.from_folder(spark, sample)
    store = OrderStore(spark, tmp_path, merges_per_snapshot=2)
    store.start_from(inputs.orders)
    first, second, third = split_by_receipt_time(
        inputs.order_updates, ["2018-09-08", "2018-09-20"]
    )
    for batch in (third, first, second, third, first):
        store.merge(batch)
    merged_df = store.read().drop(schemas.MONTH, "changed_at")
    assert_matches_sql(merged_df, incremental.order_upsert, sample)
    assert store.changes_from(inputs.order_updates).isEmpty()


def test_failed_merge_leaves_last_committed_version_readable(
    spark, tiny, tmp_path, monkeypatch
):
    inputs = Inputs.from_folder(spark, tiny)
    store = OrderStore(spark, tmp_path / "orders")
    store.start_from(inputs.orders)
    snapshot_mtimes = get_parquet_mtimes(tmp_path)
    early_batch, late_batch = split_by_receipt_time(
        inputs.order_updates, ["2018-09-15"]
    )
    store.merge(early_batch)
    committed_rows = collect_rows(store.read())
    with monkeypatch.context() as patched, pytest.raises(Stop):
        fail_before_commit(patched, 1)
        store.merge(late_batch)
    assert_same_rows(store.read(), committed_rows)

    job = incremental.order_upsert
    assert_matches_sql(job(spark, tiny, tmp_path), job, tiny)
    assert snapshot_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


@pytest.mark.parametrize(
    "job", [incremental.stable_id_extension, incremental.quarantine_replay]
)
def test_rerun_after_failure_creates_no_duplicates(
    spark, sample, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patched, pytest.raises(Stop):
        fail_before_commit(patched, 1)
        job(spark, sample, tmp_path)
    for _ in range(2):
        assert_matches_sql(job(spark, sample, tmp_path), job, sample)


def test_kpi_update_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, tmp_path, monkeypatch
):
    def make_order(order_id: str, month: int) -> dict:
        return {
            "order_id": order_id,
            schemas.PURCHASED_AT: f"2018-{month:02}-05 10:00:00",
        }

    timestamp = datetime(2018, 9, 1)
    date_update = {
        "update_id": 1,
        "changed_at": timestamp,
        "received_at": timestamp,
        **make_order("b", 3),
    }
    folder = write_inputs(
        tmp_path / "in",
        {
            schemas.ORDERS: [
                make_order("a", 1),
                make_order("b", 2),
                make_order("c", 3),
            ],
            schemas.PAYMENTS: [{"order_id": "b", "payment_value": "7.5"}],
            schemas.ORDER_UPDATES: [date_update],
        },
    )
    inputs = Inputs.from_folder(spark, folder)
    kpis = IncrementalKpiTable(spark, tmp_path)
    kpis.rebuild(inputs)
    january_mtimes = get_parquet_mtimes(
        tmp_path / "kpis_by_month" / f"{schemas.MONTH}=2018-01"
    )

    with monkeypatch.context() as patched, pytest.raises(Stop):
        fail_before_commit(patched, 0)
        kpis.apply(inputs.order_updates, inputs)
    assert kpis.apply(inputs.order_updates, inputs) == ["2018-02", "2018-03"]
    assert kpis.apply(inputs.order_updates, inputs) == []
    assert_same_rows(
        kpis.read().select(schemas.MONTH, "revenue", "orders", "refreshed"),
        [("2018-01", 0.0, 1, False), ("2018-03", 7.5, 2, True)],
    )
    assert (
        january_mtimes
        and january_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


@pytest.mark.parametrize(
    "job",
    [
        *(getattr(streaming, name) for name in streaming.__all__),
        incremental.order_upsert,
        incremental.quarantine_replay,
    ],
)
def test_resuming_with_different_input_is_rejected(spark, empty, tiny, tmp_path, job):
    job(spark, empty, tmp_path)
    with pytest.raises(
        ConfigurationError, match=f"what {job.__name__} made of another raw_"
    ):
        job(spark, tiny, tmp_path)


def test_live_warehouse_moves_orders_between_partitions_and_resolves_orphans(
    spark, tmp_path, monkeypatch
):
    def make_updates(name: str, *changes: tuple):
        changed_at = datetime(2018, 9, 1)
        rows = [
            {
                "update_id": update_id,
                "order_id": order_id,
                schemas.PURCHASED_AT: purchased_at,
                "changed_at": changed_at,
            }
            for update_id, order_id, purchased_at in changes
        ]
        folder = write_inputs(tmp_path / name, {schemas.ORDER_UPDATES: rows})
        return Inputs.from_folder(spark, folder).order_updates

    def read_kpis() -> list[tuple]:
        return sorted(
            row[:3]
            for row in collect_rows(warehouse.current().read(schemas.MONTHLY_KPIS))
        )

    warehouse = LiveWarehouse(spark, tmp_path / "live")
    warehouse.load(Inputs.from_folder(spark, write_shop(tmp_path / "shop")))
    initial_mtimes = get_parquet_mtimes(tmp_path / "live")
    april = "2018-04-02 10:00:00"
    updates = make_updates(
        "first", (5, "o4", april), (6, "o9", april), (7, "brand new", april)
    )

    def raise_failure(*_):
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(
            "orderloom.incremental.live_warehouse._monthly_tables", raise_failure
        )
        warehouse.apply(updates)
    assert read_kpis() == [("2018-01", 170.75, 3), ("2018-03", 10.0, 1)]

    assert warehouse.apply(updates) == ["2018-03", "2018-04", "unknown"]
    assert (
        warehouse.apply(make_updates("older", (4, "o4", None), (6, "o9", april))) == []
    )
    assert read_kpis() == [("2018-01", 170.75, 3), ("2018-04", 10.0, 3)]
    snapshot = warehouse.current()
    display_ids = dict(
        collect_rows(
            snapshot.read(schemas.FACT_ORDERS)["original_order_id", "order_display_id"]
        )
    )
    assert [
        int(display_ids[order_id][4:]) for order_id in ("o1", "o4", "o9", "brand new")
    ] == [1, 4, 6, 7]
    items = snapshot.with_periods(schemas.FACT_ORDER_ITEMS).filter(
        "price IN (5, 8, 70)"
    )
    assert_same_rows(
        items["original_order_id", "period", "reason"],
        [
            ("o3", "2018-01", "unknown_product"),
            ("o4", "2018-04", None),
            ("o9", "2018-04", None),
        ],
    )
    assert snapshot.read(schemas.DIM_DATE).count() == 22 + 28 + 31 + 2
    rewritten_files = (
        get_parquet_mtimes(tmp_path / "live").items() ^ initial_mtimes.items()
    )
    assert rewritten_files and not any(
        "period=2018-01" in path for path, _ in rewritten_files
    )
