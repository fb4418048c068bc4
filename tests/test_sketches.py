"""Test sketch-based estimates against exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderloom import Inputs, analytics, schemas
from orderloom.analytics.sketches import BUYER_SKETCHES, merge_buyer_sketches
from orderloom.sources.parquet_tables import read_table
from tests.compare import query, collect_rows


@pytest.fixture(params=["large", "skewed"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers_per_period(spark, folder, tmp_path):
    order_counts, buyers = Counter(), defaultdict(set)
    for buyer, day in query(
        folder, "SELECT customer_unique_id, purchase_date FROM buyer_orders"
    ):
        quarter = f"{day.year}-Q{(day.month + 2) // 3}"
        periods = {
            "month": f"{day:%Y-%m}",
            "quarter": quarter,
            "year": str(day.year),
            "all": "all",
        }
        for period in periods.items():
            order_counts[period] += 1
            buyers[period].add(buyer)

    result = collect_rows(analytics.approx_unique_customers(spark, folder, tmp_path))
    assert {
        (grain, period): count for grain, period, count, _ in result
    } == order_counts
    for grain, period, _, estimate in result:
        assert estimate == pytest.approx(len(buyers[grain, period]), rel=0.05, abs=2)

    months = ["2017-12", "2018-01", "2018-02"]
    sketches = read_table(spark, tmp_path, BUYER_SKETCHES)
    merged = merge_buyer_sketches(
        sketches.filter(sketches.purchase_year_month.isin(months))
    ).first()
    exact_buyers = set().union(*(buyers["month", month] for month in months))
    assert merged.unique_customers == pytest.approx(len(exact_buyers), rel=0.05)


def test_order_value_quantiles(spark, folder):
    values = defaultdict(list)
    sql = "SELECT purchase_year_month, paid::DOUBLE FROM wide_orders WHERE purchased_at NOT NULL"
    for month, paid in query(folder, sql):
        values[month].append(round(paid, 2))
        values["all"].append(round(paid, 2))

    result = collect_rows(analytics.approx_order_value_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        period: len(v) for period, v in values.items()
    }
    for period, count, *estimates in result:
        sorted_values = sorted(values[period])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def assert_heavy_hitters(
    result: list[tuple], entity: str, counts: dict[str, int], total: int
):
    heavy_hitters = {row[1]: row[2:] for row in result if row[0] == entity}
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
        heavy_hitters
    )
    for key, (estimate, total_rows) in heavy_hitters.items():
        assert total_rows == total
        assert counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_heavy_hitters(spark, folder):
    result = collect_rows(analytics.approx_heavy_hitters(spark, folder))
    for entity in ("product", "seller"):
        key = f"{entity}_id"
        counts = dict(
            query(folder, f"SELECT {key}, count({key}) FROM items GROUP BY 1")
        )
        assert_heavy_hitters(result, entity, counts, sum(counts.values()))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {"just enough": 2_000, "too few": 999, "bestseller": 300_000}
    items = spark.range(0, 1_000_000, 1, 8).selectExpr(
        """CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 10 > 6 THEN 'bestseller'
                WHEN id % 1000 = 1 AND id > 1 THEN 'too few' ELSE string(id) END AS product_id""",
        *(
            f"string(NULL) AS {name}"
            for name in schemas.ITEMS.columns
            if name != "product_id"
        ),
    )
    inputs = Inputs.from_frames(spark, {schemas.ITEMS: items})
    result = analytics.approx_heavy_hitters(spark, inputs)
    assert_heavy_hitters(collect_rows(result), "product", exact_counts, 1_000_000)


def test_category_overlap(spark, folder):
    buyers_sql = """
        SELECT translated, list(DISTINCT customer_unique_id)
        FROM items JOIN wide_orders USING (order_id) JOIN products USING (product_id)
        WHERE translated IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY 1"""
    buyer_sets = {
        category: set(buyers) for category, buyers in query(folder, buyers_sql)
    }
    result = collect_rows(analytics.approx_category_overlap(spark, folder))
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(buyer_sets), 2)
    )
    for a, b, buyers_a, buyers_b, overlap in result:
        assert buyers_a == pytest.approx(len(buyer_sets[a]), rel=0.05, abs=2)
        assert buyers_b == pytest.approx(len(buyer_sets[b]), rel=0.05, abs=2)
        tolerance = max(0.02 * len(buyer_sets[a] | buyer_sets[b]), 2)
        assert (
            overlap >= 0
            and abs(overlap - len(buyer_sets[a] & buyer_sets[b])) <= tolerance
        )
