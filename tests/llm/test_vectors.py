from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from orderloom.errors import OrderloomError
from orderloom.llm import embedding_dedup, pruned_graph, queries, vectors
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.neighbours import find_nearest_neighbours, rotate
from orderloom.scratch import materialize
from tests.llm import brute_force, corpus

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def generate_vectors(seed, count, centre=None, noise_scale=1.0):
    noise = vectors.l2_normalize(
        np.random.default_rng(seed).standard_normal((count, 48))
    )
    return noise if centre is None else centre + noise_scale * noise


def validate_and_compute_recall(actual, rows, query_ids, k=5):
    """Validate every score and rank, then return recall@k against the exact neighbours."""
    ids, similarities = brute_force.pairwise_cosine_similarities(rows)
    neighbours_by_query = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["rank"]):
        assert row.score == pytest.approx(
            similarities[ids.index(row.query_id), ids.index(row.vec_id)]
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row["rank"] == len(neighbours_by_query[row.query_id])
    assert neighbours_by_query.keys() == set(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        top_k_indices = np.argsort(-similarities[ids.index(query_id)], kind="stable")[
            :k
        ]
        hits += len(
            {ids[i] for i in top_k_indices} & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def expected_groups(rows):
    ids, similarities = brute_force.pairwise_cosine_similarities(rows)
    edges = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(similarities >= 0.9))]
    component_ids = brute_force.find_components((vec_id for vec_id, _ in rows), edges)
    degrees = dict(zip(ids, (similarities >= 0.9).sum(axis=1).tolist()))
    return [
        (vec_id, degrees.get(vec_id, 0), component_id, vec_id == component_id)
        for vec_id, component_id in sorted(component_ids.items())
    ]


def test_rotation_matches_hadamard_transform():
    hadamard = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    points = generate_vectors(0, 5)[:, :16]
    signs = np.random.default_rng(0).choice([-1, 1], (2, 16))
    assert rotate(points, signs) == pytest.approx(
        (points * signs[0] @ hadamard) * signs[1] @ hadamard
    )


def test_clustered_vectors_need_few_probes(strained):
    points = generate_vectors(
        1, 3000, np.repeat(generate_vectors(2, 200), 15, axis=0), 0.3
    )
    points[:500], points[500:1000] = points[0], generate_vectors(
        3, 500, points[0], 0.05
    )
    rows = list(enumerate(points.tolist()))
    input_df = corpus.with_conflicting_columns(
        corpus.make_embeddings(strained, rows), "cell", "cells", "rank", "score"
    )
    result = find_nearest_neighbours(
        input_df, input_df.filter("vec_id % 5 = 0"), tile_rows=64
    )
    assert result.probes <= 4
    assert (
        validate_and_compute_recall(
            result.neighbours.collect(), rows, range(0, 3000, 5)
        )
        >= 0.93
    )


def test_search_handles_invalid_vectors_ties_and_too_few_candidates(spark):
    rows = [
        (4, [1.0, 0.0]),
        (3, [2.0]),
        (2, [1e300, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    input_df = corpus.make_embeddings(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    actual = find_nearest_neighbours(input_df, input_df, audit_queries=0).neighbours
    actual = actual.orderBy("query_id", "rank").collect()
    assert [row.vec_id for row in actual] == [2, 3, 4, 3, 4, 1, 2, 4, 1, 2, 3, 1]
    assert [row.score for row in actual] == [-1, -1, -1, *[1, 1, -1] * 3]


def test_neighbour_query_meets_recall_target(spark, large):
    rows = (
        queries.read_table(spark, large, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = queries.similar_vectors(spark, large).collect()
    recall = validate_and_compute_recall(
        actual, rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    assert recall == pytest.approx(actual[0].audited_recall) and recall >= 0.95


def test_robust_prune_drops_occluded_candidates():
    angles = np.radians([0, 10, 12, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = pruned_graph.robust_prune(points, np.array([0]), np.array([[2, 3, 1]]))
    assert neighbours[neighbours != pruned_graph.NO_NODE].tolist() == [1, 3]


def test_duplicates_chains_and_dense_cluster_match_brute_force(strained):
    base_vectors = generate_vectors(4, 400)
    angles = np.radians(np.arange(0, 200, 14))[:, None]
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    dense_cluster = generate_vectors(5, 300, base_vectors[0], 0.1)
    near_duplicates = generate_vectors(6, 50, base_vectors[1:51], 0.15)
    duplicates = np.tile(base_vectors[1], (40, 1))
    scaled_vectors = 3 * base_vectors[:9]
    border_points = generate_vectors(9, 250, base_vectors[0], 0.33)
    points = np.vstack(
        [
            base_vectors,
            chain,
            dense_cluster,
            border_points,
            near_duplicates,
            duplicates,
            scaled_vectors,
        ]
    )
    rows = list(
        enumerate(
            [*np.random.default_rng(0).permutation(points).tolist(), *INVALID_VECTORS]
        )
    )
    input_df = corpus.with_conflicting_columns(
        corpus.make_embeddings(strained, [*rows, rows[0]]), "cell", "kept"
    )
    result = find_near_duplicate_vectors(input_df, shard_rows=200)
    assert list(
        map(tuple, result.groups.orderBy("vec_id").collect())
    ) == expected_groups(rows)
    assert result.recall == 1


def test_large_near_duplicate_group_avoids_pairwise_expansion(spark, monkeypatch):
    """Comparing the group's 20 shards pairwise would create 210 tiles in each of its clusters."""
    base_vectors = generate_vectors(10, 4000)
    rows = list(
        enumerate(
            np.vstack(
                [base_vectors, generate_vectors(11, 2000, base_vectors[0], 0.1)]
            ).tolist()
        )
    )
    original_search = embedding_dedup._search
    search_results = []

    def capture_search_result(*args):
        search_results.append(materialize(original_search(*args)))
        return search_results[-1]

    monkeypatch.setattr(embedding_dedup, "_search", capture_search_result)
    groups_df = find_near_duplicate_vectors(
        corpus.make_embeddings(spark, rows), shard_rows=100
    ).groups
    linked_counts_df = (
        groups_df.filter("n_links > 0").groupBy("n_links", "component_id").count()
    )
    assert linked_counts_df.collect() == [(2000, 0, 2001)]
    assert [result_df.count() for result_df in search_results] == [2001]


@pytest.mark.parametrize("shard_rows", [40, 3000])
def test_finds_pairs_near_threshold_without_false_positives(spark, shard_rows):
    base_vectors = generate_vectors(7, 1000)
    rows = list(
        enumerate(
            np.vstack(
                [base_vectors, generate_vectors(8, 1000, base_vectors, 0.48)]
            ).tolist()
        )
    )
    groups_df = find_near_duplicate_vectors(
        corpus.make_embeddings(spark, rows), shard_rows=shard_rows
    ).groups
    actual = np.array([row.n_links for row in groups_df.orderBy("vec_id").collect()])
    expected = np.array([row[1] for row in expected_groups(rows)])
    assert 500 < expected.sum() < 1500
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


def test_raises_when_audited_recall_is_below_minimum(spark):
    input_df = corpus.make_embeddings(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.1])])
    with pytest.raises(OrderloomError, match="min_recall"):
        find_near_duplicate_vectors(input_df, min_recall=1.1)


@pytest.mark.parametrize("rows", [[], [(None, [1.0]), *enumerate(INVALID_VECTORS)]])
def test_handles_input_without_valid_vectors(spark, rows):
    input_df = corpus.make_embeddings(spark, rows)
    assert find_nearest_neighbours(input_df, input_df).neighbours.collect() == []
    expected = [(vec_id, 0, vec_id, vec_id is not None) for vec_id, _ in rows]
    actual = find_near_duplicate_vectors(input_df).groups.collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_embedding_groups_query_matches_brute_force(spark, tiny):
    rows = (
        queries.read_table(spark, tiny, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = queries.embedding_groups(spark, tiny).orderBy("vec_id").collect()
    assert [row[:4] for row in actual] == expected_groups(rows)
