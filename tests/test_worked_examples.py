"""Job tests on small synthetic datasets with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from orderloom import analytics, incremental, quality, reports, warehouse
from orderloom.errors import MissingColumnError
from orderloom.quality.exports import SCAN_PROBLEMS
from orderloom.schemas import (
    CSV_ARCHIVE,
    DELIVERED_AT,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    REVIEWS,
)
from orderloom.sources.parquet_tables import read_table
from tests.compare import assert_same_rows
from tests.datasets import create_raw_table, write_inputs


def make_order(
    order_id: str,
    purchased: str,
    status: str | None = None,
    delivered: str | None = None,
) -> dict:
    timestamps = {
        PURCHASED_AT: f"2018-{purchased} 00:00:00",
        DELIVERED_AT: f"2018-{delivered} 00:00:00",
    }
    return {"order_id": order_id, "order_status": status, **timestamps}


def make_item(
    order_id: str, price: str, product: str = "p", seller: str | None = "s"
) -> dict:
    ids = {"order_id": order_id, "product_id": product, "seller_id": seller}
    return {**ids, "order_item_id": "1", "price": price, "freight_value": "0"}


def make_payment(order_id: str, value: str) -> dict:
    return {"order_id": order_id, "payment_value": value}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables: job(spark, write_inputs(tmp_path / "in", tables))


def test_seller_settlement_groups_null_seller_items_separately(run):
    tables = {
        ORDERS: [make_order("a", "01-05"), make_order("b", "02-05")],
        ITEMS: [
            make_item("a", "100"),
            make_item("a", "900", seller=None),
            make_item("b", "50"),
        ],
        PAYMENTS: [make_payment("a", "1000"), make_payment("b", "40")],
    }
    assert_same_rows(
        run(analytics.seller_settlement, tables),
        [
            ("2018-01", "s", 1, 0, 100.0, 100.0),
            ("2018-01", None, 1, 0, 900.0, 900.0),
            ("2018-02", "s", 1, 1, 50.0, 40.0),
        ],
    )


def test_delivery_curves_censor_open_orders_and_exclude_deliveries_without_timestamps(
    run,
):
    orders = [
        make_order("quick", "01-01", "delivered", "01-03"),
        make_order("slow", "01-01", "delivered", "01-09"),
        make_order("open for 5 days", "01-06", "shipped"),
        make_order("open for 0 days", "01-11", "created"),
        make_order("untimed", "01-01", "delivered"),
        make_order("called off", "01-01", "canceled"),
    ]
    assert_same_rows(
        run(analytics.delivery_curves, {ORDERS: orders}),
        [("2018-01", 2, 3, 1, 100 / 3), ("2018-01", 8, 1, 1, 100.0)],
    )


def test_only_rows_with_identical_raw_values_are_duplicates(run):
    tables = {
        ITEMS: [
            make_item("a", "12,50"),
            make_item("a", "$ 30"),
            *[make_item("b", "2.5")] * 3,
        ],
        PAYMENTS: [make_payment("a", "7"), make_payment("a", "7.0")],
    }
    assert_same_rows(
        run(quality.repeated_rows_check, tables), [("raw_order_items", "b", 2, 5.0)]
    )


def test_month_is_complete_only_when_later_data_exists(run):
    orders = [
        make_order("a", "01-05", delivered="01-09"),
        make_order("b", "01-05"),
        make_order("c", "03-02"),
    ]
    assert_same_rows(
        run(
            reports.reporting_periods,
            {ORDERS: [*orders, make_order("d", "03-01", "canceled")]},
        ),
        [
            ("2018-01", 2, 1, 1, date(2018, 1, 5), False, True),
            ("2018-03", 2, 1, 2, date(2018, 3, 2), True, False),
        ],
    )


def test_revenue_bridge_decomposes_revenue_change_by_driver(run):
    jan_items = [make_item("a", "10", "kept"), make_item("a", "7", "lost")]
    feb_items = [*[make_item("b", "12", "kept")] * 3, make_item("b", "5", "new")]
    tables = {
        ORDERS: [make_order("a", "01-05"), make_order("b", "02-05")],
        ITEMS: jan_items + feb_items,
    }
    bridge_df = run(analytics.revenue_bridge, tables).filter(
        "purchase_year_month = '2018-02'"
    )
    assert_same_rows(bridge_df, [("2018-02", 17.0, 5.0, -7.0, 20.0, 6.0, 41.0)])


def test_price_is_valid_until_next_price_change(run):
    prices_by_day = {"01-01": "10", "01-02": "10", "01-03": "12", "01-04": "10"}
    tables = {
        ORDERS: [make_order(day, day) for day in prices_by_day],
        ITEMS: [make_item(day, price) for day, price in prices_by_day.items()],
    }
    jan_1, jan_3, jan_4 = (datetime(2018, 1, day) for day in (1, 3, 4))
    assert_same_rows(
        run(incremental.price_history, tables).select(
            "price", "valid_from", "valid_to"
        ),
        [(10.0, jan_1, jan_3), (12.0, jan_3, jan_4), (10.0, jan_4, None)],
    )


def test_purchase_month_change_restates_kpis_for_both_months(run):
    order_update = {
        **make_order("b", "02-01"),
        "update_id": 1,
        "changed_at": datetime(2018, 9, 1),
    }
    tables = {
        ORDERS: [
            make_order("a", "01-05"),
            make_order("b", "01-31"),
            make_order("c", "02-05"),
        ],
        PAYMENTS: [make_payment("a", "1"), make_payment("b", "20")],
        ORDER_UPDATES: [order_update],
    }
    assert_same_rows(
        run(incremental.kpi_restatements, tables),
        [
            ("2018-01", "orders", 2.0, 1.0),
            ("2018-01", "revenue", 21.0, 1.0),
            ("2018-02", "orders", 1.0, 2.0),
            ("2018-02", "revenue", 0.0, 20.0),
        ],
    )


def test_csv_keyword_scan_reports_folders_with_missing_files_or_columns(
    spark, tmp_path
):
    files = {
        "good/order_reviews.csv": ",".join(REVIEWS.columns),
        "lacking/order_reviews.csv": ",".join(REVIEWS.columns[1:]),
        "without/orders.csv": "order_id",
    }
    archive = [{"file_path": path, "file_text": text} for path, text in files.items()]
    quality.csv_keyword_scan(
        spark, write_inputs(tmp_path / "in", {CSV_ARCHIVE: archive}), tmp_path
    )
    assert_same_rows(
        read_table(spark, tmp_path, SCAN_PROBLEMS).select("folder", "status"),
        [("lacking", "missing_columns"), ("without", "missing_file")],
    )


def test_missing_column_in_parquet_input_raises_error(spark, tmp_path):
    input_dir = write_inputs(tmp_path, {ORDERS: [make_order("a", "01-05")]})
    payments = create_raw_table(PAYMENTS, [make_payment("a", "1")]).drop_columns(
        "payment_value"
    )
    pq.write_table(payments, tmp_path / f"{PAYMENTS.name}.parquet")
    with pytest.raises(
        MissingColumnError, match="raw_order_payments lacks payment_value"
    ):
        warehouse.monthly_kpis(spark, input_dir)
