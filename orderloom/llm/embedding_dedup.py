"""Near-duplicate embedding detection using range search on a robust-pruned graph.

The index is built as in Subramanya et al., "DiskANN" (NeurIPS 2019). Each distinct vector is
assigned to several clusters, a graph is built per cluster shard, and each vector's adjacency lists
are merged. Each vector is then queried against its shards using the merged lists, and candidates
are verified in double precision. Tasks emit counts and a spanning forest, never the full pair list.

Near duplicates that would overflow a shard form a dense region (the `crowd` column): the vectors
within half the threshold angle of one centroid. Any two of them are guaranteed to meet the
threshold, so their edges are counted without a search. Edges between them and all other vectors
are still searched for in both directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
)

from orderloom.errors import ConfigurationError, OrderloomError
from orderloom.llm import pruned_graph, vectors
from orderloom.llm.arrays import sizes_to_offsets, to_list_array, union_components
from orderloom.llm.training import sample_by_hash
from orderloom.llm.workers import map_batches
from orderloom.operators.components import connected_components
from orderloom.operators.skew import lookup_join
from orderloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from orderloom.session import get_shuffle_partitions

_MAX_CODEBOOK_SIZE = 256
_DEFAULT_OVERLAP = 3
_MAX_ATTEMPTS = 3

# Target fraction of pairs exactly at the threshold that share a cluster.
_TARGET_COVERAGE = 0.99

# Graph search runs in single precision, so it accepts candidates slightly below the threshold.
_SEARCH_TOLERANCE = 1e-4


@dataclass(frozen=True)
class DeduplicationResult:
    """The near-duplicate `groups` and the edge `recall` measured on a sample of vectors."""

    groups: DataFrame
    recall: float


@dataclass(frozen=True)
class _SearchConfig:
    dimensions: int
    threshold: float
    shard_rows: int
    beam: int
    overlap: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    min_recall: float = 0.95,
    shard_rows: int = 3000,
    beam: int = 24,
    cluster_sample: int = 8192,
    audit_sample: int = 2048,
) -> DeduplicationResult:
    """Link vectors with cosine similarity >= `threshold` and find the connected components.

    The groups have one row per `vec_id`, with `n_links` (its edge count), `component_id` (the
    smallest id in its component) and `kept` (true for that id). Pairs below the threshold are
    never linked.

    Clusters are fitted on at most `cluster_sample` vectors, and all vectors are indexed. Recall is
    measured by comparing at most `audit_sample` vectors with all others. If it is below
    `min_recall`, the search is retried with more overlap and a wider beam, and fails after three
    attempts.

    Vectors that are null, zero or contain non-finite values have no edges. Duplicate ids are
    deduplicated to their greatest vector; null ids collapse into one unlinked row that is not kept.
    Shorter vectors are zero-padded. Columns other than `vec_id` and `embedding` are ignored.
    """
    if not 0 < threshold < 1:
        raise ConfigurationError("The cosine threshold must lie between 0 and 1")
    rows = materialize(vectors.deduplicate_by_id(embeddings))
    distinct, metrics = materialize_with_metrics(
        rows.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        count=F.count("*"),
        dimensions=F.max(size("embedding")),
    )
    links = distinct.selectExpr("vec_id", "0L AS n_links", "vec_id AS leader")
    recall = 1.0
    if metrics["count"] > 1:
        plan = _SearchConfig(
            metrics["dimensions"], threshold, shard_rows, beam, overlap=2
        )
        sample = _to_unit_vectors(
            sample_by_hash(distinct, "vec_id", cluster_sample).toArrow(), plan
        )
        clusters = _ProductQuantizer.fit(
            sample, metrics["count"] / shard_rows, threshold
        )
        plan = replace(plan, overlap=clusters.overlap_for(sample, threshold))
        ground_truth = _count_exact_edges(
            distinct, sample_by_hash(distinct, "vec_id", audit_sample), plan
        )
        links, recall = _find_edges_with_recall_check(
            distinct, clusters, plan, ground_truth, min_recall
        )
    return DeduplicationResult(_assign_components(rows, distinct, links), recall)


@dataclass(frozen=True)
class _ProductQuantizer:
    """K-means codebooks over equal-sized subspaces. A cluster combines one centroid from each.

    One codebook supports up to a few hundred clusters. Multiple codebooks scale to any number while
    keeping the model small to fit and send to tasks. `crowds` holds the dense-region centroids; a
    vector is assigned to the first one with a cosine similarity of at least `tightness`.
    """

    codebooks: list[np.ndarray]
    crowds: np.ndarray
    tightness: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_shards: float, threshold: float
    ) -> _ProductQuantizer:
        """Fit on a sample of a dataset that fills `num_shards`, sizing clusters to half a shard."""
        min_similarity = math.sqrt((1 + threshold) / 2) + vectors.ROUNDING_TOLERANCE
        dense_centroids = _find_dense_centroids(
            sample, max(len(sample) / num_shards, 4), min_similarity
        )
        is_unassigned = (sample @ dense_centroids.T < min_similarity).all(axis=1)
        sample = np.vstack([dense_centroids, sample[is_unassigned]])
        num_clusters = math.ceil(
            2 * _DEFAULT_OVERLAP * num_shards * is_unassigned.mean()
        ) + len(dense_centroids)
        num_codebooks = min(
            max(math.ceil(math.log(num_clusters, _MAX_CODEBOOK_SIZE)), 1),
            sample.shape[1],
        )
        codebooks = []
        for subvectors in np.array_split(sample, num_codebooks, axis=1):
            centroids = subvectors[
                : min(
                    math.ceil(num_clusters ** (1 / num_codebooks)), _MAX_CODEBOOK_SIZE
                )
            ].copy()
            for _ in range(8):
                labels = _compute_affinity(subvectors, centroids).argmax(axis=1)
                for label in np.unique(labels):
                    centroids[label] = subvectors[labels == label].mean(axis=0)
            codebooks.append(centroids)
        return cls(codebooks, dense_centroids, min_similarity)

    def crowd_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a column of 1-based dense-region ids, with 0 for vectors outside all regions."""
        in_region = np.pad(
            unit_vectors @ self.crowds.T >= self.tightness, ((0, 0), (1, 0))
        )
        return in_region.argmax(axis=1, keepdims=True)

    def nearest(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        subvectors = np.array_split(unit_vectors, len(self.codebooks), axis=1)
        return vectors.select_top_cells(
            list(map(_compute_affinity, subvectors, self.codebooks)), count
        )

    def overlap_for(self, sample: np.ndarray, threshold: float) -> int:
        """Estimate the overlap needed for synthetic pairs at the threshold to share a cluster."""
        unit_vectors = sample[:1024]
        noise = vectors.l2_normalize(
            np.random.default_rng(0).standard_normal(unit_vectors.shape)
        )
        perturbed = vectors.l2_normalize(
            threshold * unit_vectors + math.sqrt(1 - threshold**2) * noise
        )
        overlap = 2
        while True:
            a = self.nearest(unit_vectors, overlap)
            b = self.nearest(perturbed, overlap)
            if (a[:, :, None] == b[:, None, :]).any(
                axis=(1, 2)
            ).mean() >= _TARGET_COVERAGE:
                return overlap
            overlap += max(overlap // 4, 1)


def _find_dense_centroids(
    sample: np.ndarray, min_samples: float, min_similarity: float
) -> np.ndarray:
    """Return the unit centroids of dense regions with at least `min_samples` sampled vectors."""
    blocks = vectors.get_block_slices(len(sample))
    neighbour_counts = np.concatenate(
        [(sample[block] @ sample.T >= min_similarity).sum(axis=1) for block in blocks]
    )
    centroids = np.zeros((0, sample.shape[1]))
    is_unassigned = np.ones(len(sample), bool)
    while neighbour_counts.max() >= min_samples:
        seed = neighbour_counts.argmax()
        is_neighbour = is_unassigned & (sample @ sample[seed] >= min_similarity)
        if is_neighbour.sum() >= min_samples:
            centroid = vectors.l2_normalize(
                sample[is_neighbour].mean(axis=0, dtype=float, keepdims=True)
            )
            centroids = np.vstack([centroids, centroid])
            is_unassigned = is_unassigned & (sample @ centroid[0] < min_similarity)
        neighbour_counts[is_neighbour | ~is_unassigned] = neighbour_counts[seed] = 0
    return centroids


def _compute_affinity(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each point against each centroid. A higher score means a smaller Euclidean distance."""
    return points @ centres.T - (centres * centres).sum(axis=1) / 2


def _to_unit_vectors(rows: pa.Table, plan: _SearchConfig) -> np.ndarray:
    return vectors.l2_normalize(
        vectors.to_matrix(rows["embedding"], plan.dimensions)
    ).astype(np.float32)


def _verify_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Return a pairwise mask of cosine similarity >= `threshold`, computed in double precision."""
    approx_similarity = vectors.l2_normalize(a) @ vectors.l2_normalize(b).T
    is_similar = approx_similarity >= threshold
    rows, columns = np.nonzero(
        np.abs(approx_similarity - threshold) < vectors.ROUNDING_TOLERANCE
    )
    for block in vectors.get_block_slices(len(rows)):
        borderline = rows[block], columns[block]
        is_similar[borderline] = (
            vectors.rowwise_cosine(a[borderline[0]], b[borderline[1]]) >= threshold
        )
    return is_similar


def _count_exact_edges(
    distinct: DataFrame, sample: DataFrame, plan: _SearchConfig
) -> DataFrame:
    """Count each sampled vector's `true_links` by brute force, omitting vectors with none."""
    sample_table = sample.toArrow()
    ids = sample_table["vec_id"].to_numpy()
    queries = vectors.to_matrix(sample_table["embedding"], plan.dimensions)

    def count_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids), np.int64)
        for block in (batch[rows] for rows in vectors.get_block_slices(len(batch))):
            candidates = vectors.to_matrix(block["embedding"], plan.dimensions)
            not_self = ids[:, None] != block["vec_id"].to_numpy()
            counts += (
                _verify_similarity(queries, candidates, plan.threshold) & not_self
            ) @ block["copies"].to_numpy()
        yield pa.record_batch({"vec_id": ids, "links": counts}).filter(counts > 0)

    counts = map_batches(distinct, count_edges, "vec_id long, links long")
    return materialize(counts.groupBy("vec_id").agg(F.sum("links").alias("true_links")))


def _find_edges_with_recall_check(
    distinct: DataFrame,
    clusters: _ProductQuantizer,
    plan: _SearchConfig,
    ground_truth: DataFrame,
    min_recall: float,
) -> tuple[DataFrame, float]:
    for _ in range(_MAX_ATTEMPTS):
        links = materialize(_search(distinct, clusters, plan))
        vector_recall = ground_truth.join(links, "vec_id", "left").groupBy("vec_id")
        vector_recall = vector_recall.agg(
            expr("zeroifnull(sum(n_links)) / max(true_links) AS share")
        )
        recall = vector_recall.agg(coalesce(avg("share"), lit(1.0))).first()[0]
        if recall >= min_recall:
            return links, recall
        plan = replace(plan, beam=2 * plan.beam, overlap=2 * plan.overlap)
    raise OrderloomError(
        f"The search found {recall:.1%} of the audited links, under min_recall"
    )


def _search(
    distinct: DataFrame, clusters: _ProductQuantizer, plan: _SearchConfig
) -> DataFrame:
    """Return each vector's edge count and component root (`leader`) per tile where it has edges.

    Large clusters are split into slices, each with its own graph, and each dense region in a
    cluster gets separate slices. A tile is one slice or a pair, never from just one dense region.
    """
    spark = distinct.sparkSession
    find_nearest_cells = partial(clusters.nearest, count=plan.overlap)
    cells = vectors.assign_cells(spark, find_nearest_cells, plan.dimensions)
    dense_region = vectors.assign_cells(spark, clusters.crowd_of, plan.dimensions)
    assigned, num_vectors = materialize_with_count(
        distinct.withColumns({"cells": cells, "crowd": dense_region[0]})
    )
    shard_layout = materialize(_plan_shards(assigned, plan.shard_rows))
    # Shards are compute-heavy for their size, so Spark must not coalesce these partitions.
    num_partitions = max(
        get_shuffle_partitions(spark),
        num_vectors * plan.overlap // (4 * plan.shard_rows),
    )

    def assign_slices(rows: DataFrame) -> DataFrame:
        exploded = rows.withColumn("cell", explode("cells"))
        return (
            lookup_join(exploded, shard_layout, ["cell", "crowd"], "left")
            .fillna({"first_slice": 0, "slices": 1, "all_slices": 1})
            .withColumn("slice", col("first_slice") + vectors.assign_salt("slices"))
        )

    def apply_per_group(
        rows: DataFrame, keys: list[str], func, schema: str
    ) -> DataFrame:
        groups = rows.repartition(num_partitions, *keys).groupBy(*keys)
        return groups.applyInArrow(
            lambda group: func(plan, group.sort_by("vec_id")), schema
        )

    graphs = apply_per_group(
        assign_slices(assigned),
        ["cell", "slice"],
        _build_shard_graph,
        "vec_id long, neighbours array<long>",
    )
    merged_graph = graphs.groupBy("vec_id").agg(
        sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        )
    )
    tiles = (
        assign_slices(materialize(assigned.join(merged_graph, "vec_id")))
        .withColumn("skipped", expr("if(crowd > 0, slices, 0)"))
        .filter("skipped < all_slices")
        .withColumn("step", expr("explode(sequence(skipped, all_slices - 1))"))
        .withColumn("other", expr("(first_slice + step) % all_slices"))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
    )
    tile_links = apply_per_group(
        tiles,
        ["cell", "low", "high"],
        _search_tile,
        "vec_id long, n_links long, leader long",
    )
    return (
        tile_links.unionByName(_build_dense_region_edges(assigned))
        if len(clusters.crowds)
        else tile_links
    )


def _plan_shards(assigned: DataFrame, shard_rows: int) -> DataFrame:
    """Allocate slices per `cell` and `crowd`, omitting single-slice cells with no dense region."""
    cell_window = Window.partitionBy("cell")
    return (
        assigned.select(explode("cells").alias("cell"), "crowd")
        .groupBy("cell", "crowd")
        .agg(ceil(F.count("*") / shard_rows).alias("slices"))
        .withColumn(
            "first_slice",
            F.sum("slices").over(cell_window.orderBy("crowd")) - col("slices"),
        )
        .withColumn("all_slices", F.sum("slices").over(cell_window))
        .filter("all_slices > 1 OR crowd > 0")
    )


def _build_dense_region_edges(assigned: DataFrame) -> DataFrame:
    members = assigned.filter("crowd > 0")
    region_stats = members.groupBy("crowd").agg(F.sum("copies"), F.min("vec_id"))
    joined = lookup_join(members, region_stats.toDF("crowd", "size", "leader"), "crowd")
    return joined.selectExpr("vec_id", "size - copies AS n_links", "leader")


def _build_shard_graph(plan: _SearchConfig, shard: pa.Table) -> pa.Table:
    graph = pruned_graph.build_graph(_to_unit_vectors(shard, plan), plan.beam)
    is_edge = graph != pruned_graph.NO_NODE
    ids = shard["vec_id"].to_numpy()
    neighbours = to_list_array(
        ids[graph[is_edge]], sizes_to_offsets(is_edge.sum(axis=1))
    )
    return pa.table({"vec_id": ids, "neighbours": neighbours})


def _get_local_neighbours(shard: pa.Table, rows: pa.Table) -> np.ndarray:
    """Map each row's merged adjacency list to shard indices, dropping neighbours outside it."""
    local_indices = pc.index_in(pc.list_flatten(rows["neighbours"]), shard["vec_id"])
    row_indices = pc.list_parent_indices(rows["neighbours"]).filter(
        local_indices.is_valid()
    )
    return pruned_graph.to_padded_matrix(
        row_indices.to_numpy(), local_indices.drop_null().to_numpy(), len(rows)
    )


def _search_shard(
    plan: _SearchConfig, queries: pa.Table, shard: pa.Table
) -> np.ndarray:
    return pruned_graph.range_search(
        _to_unit_vectors(shard, plan),
        _get_local_neighbours(shard, shard),
        _to_unit_vectors(queries, plan),
        _get_local_neighbours(shard, queries),
        plan.threshold - _SEARCH_TOLERANCE,
        plan.beam,
    )


def _search_tile(plan: _SearchConfig, tile: pa.Table) -> pa.Table:
    """Verify pairs found in either direction, counting each only in its lowest shared cluster."""
    tile = tile.sort_by("slice")
    split = int((tile["slice"].to_numpy() < tile["high"].to_numpy()).sum())
    left, right = tile[:split], tile[split:]
    if tile["low"][0] == tile["high"][0]:
        candidates = _search_shard(plan, tile, tile)
        candidates = np.triu(candidates | candidates.T, 1)
    elif len(left) and len(right):
        candidates = (
            _search_shard(plan, left, right) | _search_shard(plan, right, left).T
        )
    else:
        candidates = np.zeros((0, 0), bool)

    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    embeddings = vectors.to_matrix(tile["embedding"], plan.dimensions)
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    for a in (
        candidate_rows[block] for block in vectors.get_block_slices(len(candidate_rows))
    ):
        b = split + np.flatnonzero(candidates[a].any(axis=0))
        is_edge = candidates[a][:, b - split] & _verify_similarity(
            embeddings[a], embeddings[b], plan.threshold
        )
        for a_cells in lower_cells[a].T:
            for b_cells in cells[b].T:
                is_edge &= a_cells[:, None] != b_cells
        counts[a] += is_edge @ copies[b]
        counts[b] += copies[a] @ is_edge
        rows, columns = np.nonzero(is_edge)
        union_components(roots, a[rows], b[columns])
    return pa.table({"vec_id": ids, "n_links": counts, "leader": ids[roots]}).filter(
        counts > 0
    )


def _assign_components(
    rows: DataFrame, distinct: DataFrame, links: DataFrame
) -> DataFrame:
    """Merge per-tile spanning forests into components and propagate results to exact duplicates."""
    edges = links.filter("vec_id != leader").selectExpr("vec_id AS a", "leader AS b")
    components = edges if edges.isEmpty() else connected_components(edges)
    edge_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    vector_results = (
        distinct.join(edge_counts, "vec_id", "left")
        .join(components.toDF("vec_id", "component"), "vec_id", "left")
        .selectExpr(
            "embedding",
            "zeroifnull(n_links) + copies - 1 AS n_links",
            "coalesce(component, vec_id) AS component",
        )
    )
    return lookup_join(rows, vector_results, "embedding", "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "(vec_id = component_id) IS TRUE AS kept",
    )
