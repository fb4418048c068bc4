"""Test generic operators against brute-force results, with and without large-data code paths."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from orderloom.operators.calendar import count_daily_active_intervals
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import Baskets
from orderloom.operators.ordering import (
    with_row_number,
    with_running_totals,
    range_sort,
    top_k,
)
from orderloom.operators.proximity import summarize_nearby_sites
from orderloom.operators.runs import collapse_runs
from orderloom.operators.skew import lookup_join, estimate_salt_counts
from tests.compare import assert_same_rows, create_frame, collect_rows


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def largest_partition_share(df) -> float:
    sizes = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def wide(strained):
    """Return a session with enough partitions to expose a hot key with a third of the rows."""
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_keys(session, hot_key: str):
    return session.range(0, 90_000, 1, 64).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_detects_hot_keys(wide, hot):
    df = make_skewed_keys(wide, hot)
    assert df.filter(estimate_salt_counts(df, ["key"]) > 1).count() == 30_000
    assert estimate_salt_counts(wide.range(90_000), ["id"]) is None


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_join_distributes_duplicate_rows_across_partitions(wide, hot):
    lookup = wide.range(90_000).selectExpr("id AS key", "-id AS value")
    df = make_skewed_keys(wide, hot)
    assert largest_partition_share(df.join(lookup, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(df, lookup, "key", "left")) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["4", "5", "NULL"])
def test_salted_join_matches_unsalted_join(strained, how, hot):
    lookup = strained.range(0, 50_000).selectExpr("id - id % 2 AS key", "-id AS value")
    df = make_skewed_keys(strained, hot)
    salted = lookup_join(df, lookup, "key", how)
    unsalted = df.join(lookup, "key", how)
    assert salted.columns == unsalted.columns
    assert Counter(collect_rows(salted)) == Counter(collect_rows(unsalted))


def test_range_sort_splits_hot_key_across_partitions(wide):
    sorted_df = range_sort(make_skewed_keys(wide, "500"), ["key"])
    assert largest_partition_share(sorted_df) < 0.1
    keys = collect_rows(sorted_df)
    assert keys == sorted(keys)


def test_rows_are_numbered_in_code_point_order(session, chance):
    ids = [f"{chance.getrandbits(32):x}" for _ in range(2_000)]
    ids += ["10", "2", "Z", "é", "～", "😀", ""]
    ids += ["copy"] * 1_000
    numbered = with_row_number(
        create_frame(session, [(i,) for i in ids], "id string"), ["id"], "n"
    )
    assert_same_rows(
        numbered, [(text, n) for n, text in enumerate(sorted(ids), start=1)]
    )


def test_running_totals(session, chance):
    groups = ["hot"] * 900 + [f"small {n % 40}" for n in range(300)]
    rows = [(group, n, chance.randint(-5, 9)) for n, group in enumerate(groups)]
    df = create_frame(session, rows, "group string, n bigint, x bigint")

    def compute_totals(group_rows):
        group_rows = sorted(group_rows, key=lambda row: -row[1])
        sums = list(accumulate(x for *_, x in group_rows))
        return [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]

    grouped = [
        row
        for _, group in groupby(sorted(rows), lambda r: r[0])
        for row in compute_totals(group)
    ]
    assert_same_rows(with_running_totals(df, ["group"], [desc("n")], ["x"]), grouped)
    assert_same_rows(
        with_running_totals(df, [], [desc("n")], ["x"]), compute_totals(rows)
    )


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k(spark, k):
    df = spark.range(0, 5_000, 1, 4).selectExpr("id < 2 AS group", "id")
    expected = [(True, 1, 1), (True, 0, 2)] + [
        (False, 5_000 - n, n) for n in range(1, k + 1)
    ]
    assert_same_rows(top_k(df, ["group"], [desc("id")], k), expected)


@pytest.mark.parametrize("change_rate", [0, 0.0005, 0.5])
def test_collapse_runs_merges_across_partitions(session, chance, change_rate):
    keys = ["hot"] * 4_000 + ["warm"] * 2_000 + [f"key {n % 300}" for n in range(900)]
    events, state = [], None
    for n, key in enumerate(keys):
        state = (
            chance.choice([None, "a", "b"]) if chance.random() < change_rate else state
        )
        events.append((key, n // 3, n, state))

    expected = []
    for key, group in groupby(
        sorted(events, key=lambda event: event[:3]), lambda event: event[0]
    ):
        runs = [list(run) for _, run in groupby(group, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, version, run[0][3], run[0][1], end_time, len(run)))
    df = create_frame(
        session, events, "key string, time bigint, n bigint, state string"
    )
    assert_same_rows(collapse_runs(df, "key", ["time", "n"], ["state"]), expected)


def test_counts_daily_active_intervals(spark, chance):
    def to_date(offset):
        return None if offset is None else date(2018, 1, 1) + timedelta(offset)

    def sample_offset():
        return chance.choice([None, *range(-5, 60, 3)])

    intervals = [
        (
            chance.randrange(0, 50, 7),
            sample_offset(),
            sample_offset(),
            chance.randint(1, 3),
        )
        for _ in range(80)
    ]
    df = create_frame(
        spark,
        [(*map(to_date, interval[:3]), interval[3]) for interval in intervals],
        "seen date, since date, until date, count bigint",
    )

    def is_active(start, end, offset):
        return start is not None and start <= offset and (end is None or offset < end)

    expected = [
        (
            to_date(n),
            sum(
                count for _, start, end, count in intervals if is_active(start, end, n)
            ),
        )
        for n in range(50)
    ]
    assert_same_rows(
        count_daily_active_intervals(df, "seen", {"open": ("since", "until")}), expected
    )


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_frequent_pairs_with_several_large_baskets(session, chance, min_shared):
    sizes = [chance.randint(1, 6) for _ in range(600)] + [270, 270, 280, 300]
    baskets = [chance.sample(range(40 if size < 10 else 700), size) for size in sizes]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    totals = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    dirty_rows = rows + rows[:50] + [(None, 1), (None, 2), (0, None)]
    actual = Baskets(
        create_frame(session, dirty_rows, "cart bigint, thing bigint"), "cart", "thing"
    )
    assert actual.count == len(baskets)
    assert_same_rows(
        actual.frequent_pairs(min_shared),
        [
            (a, b, n, totals[a], totals[b])
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


def test_basket_with_all_items_avoids_pair_explosion(spark):
    """Enumerating all pairs of the basket's 100,000 items would produce five billion rows."""
    items = spark.range(100_000)
    small_baskets = items.selectExpr(
        "explode(array(id DIV 2 * 2, id DIV 2 * 2 + 1)) AS cart", "id"
    )
    df = small_baskets.union(items.selectExpr("-1", "id"))
    pairs = Baskets(df, "cart", "id").frequent_pairs(3)
    assert collect_rows(pairs.groupBy(expr("b - a"), "shared").count()) == [
        (1, 3, 50_000)
    ]


def test_items_in_three_large_baskets_generate_no_extra_candidate_pairs(spark):
    """Pairing items even within their smallest basket (1,000 items) would yield five million rows."""
    cart_expr = (
        "explode(array(id % 10, 10 + id DIV 10 % 10, 20 + id DIV 100 % 10)) AS cart"
    )
    baskets = Baskets(spark.range(10_000).selectExpr(cart_expr, "id"), "cart", "id")
    pairs = baskets.frequent_pairs(3).groupBy(expr("(b - a) % 1000"), "shared").count()
    assert collect_rows(pairs) == [(0, 3, 45_000)]
    assert baskets.meetings(3).count() == 45_000


def test_frequent_pairs_with_items_in_few_and_many_large_baskets(spark, chance):
    baskets = [
        [*range(chance.randint(4, 9)), *chance.sample(range(9, 300), 70)]
        for _ in range(24)
    ]
    baskets += [chance.sample(range(300), 5) for _ in range(300)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    actual = Baskets(
        create_frame(spark, rows, "cart bigint, thing bigint"), "cart", "thing"
    )
    assert_same_rows(
        actual.frequent_pairs(3).select("a", "b", "shared"),
        [(a, b, n) for (a, b), n in pair_counts.items() if n >= 3],
    )


def test_connected_components_on_chain_star_and_random_edges(session, chance):
    edges = [(n, n + 1) for n in range(200)] + [(1_500, n) for n in range(1_000, 1_400)]
    edges += [tuple(chance.sample(range(2_000, 2_300), 2)) for _ in range(150)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        connected_components(create_frame(session, edges, "a bigint, b bigint")),
        [(node, min(component)) for node, component in components.items()],
    )


def haversine_km(a, b) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def test_nearby_sites_around_cities_pole_and_antimeridian(session, chance):
    def wrap_longitude(lng):
        return (lng + 180) % 360 - 180

    def sample_points(count):
        clusters = [
            (-23.5, -46.6, 0.3),
            (89.7, 0, 180),
            (10, 180, 0.8),
            (-23.5, -46.6, 0.01),
        ]
        return [
            (
                lat + chance.uniform(-0.3, 0.3),
                wrap_longitude(lng + chance.uniform(-width, width)),
            )
            for lat, lng, width in clusters
            for _ in range(count)
        ]

    sites = [(*point, chance.randint(1, 3)) for point in sample_points(150)]
    sites += sites[:20]
    points = sample_points(40) + [(-60.0, 100.0), (-90.0, 0.0), sites[0][:2]]
    expected = []
    for n, point in enumerate(points):
        distances = [(haversine_km(point, site[:2]), site[2]) for site in sites]
        expected.append(
            (n, sum(weight for km, weight in distances if km <= 50), min(distances)[0])
        )

    indexed_points = [(n, *point) for n, point in enumerate(points)]
    result = summarize_nearby_sites(
        create_frame(session, indexed_points, "n bigint, lat double, lng double"),
        "n",
        create_frame(session, sites, "lat double, lng double, weight bigint"),
        radius_km=50,
    )
    actual = sorted(collect_rows(result))
    assert_same_rows(actual, expected)
    assert actual[-1][2] == 0
