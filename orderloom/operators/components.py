"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orderloom.operators.skew import lookup_join
from orderloom.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with the smallest node id in its `component`.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant fraction each time, so even a long chain converges
    in a logarithmic number of iterations, and each iteration processes less data.
    """
    mappings: list[DataFrame] = []
    for seed in count():
        mappings.append(_choose_representatives(edges, seed))
        edges, edge_count = materialize_with_count(_contract_edges(edges, mappings[-1]))
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("leader", "final"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "leader").select("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({endpoint}, {seed}) AS draw, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS offer"
    )
    return materialize(candidates.groupBy("node").agg(expr("min(offer).id AS leader")))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        relabelled = lookup_join(
            relabelled,
            representatives.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            keys_from=edges,
        )
    return (
        relabelled.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
