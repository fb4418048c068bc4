"""Approximate nearest neighbour search using cross-polytope LSH with exact reranking.

Follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (NIPS 2015). Each unit
vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to
the nearest signed axis. Each table concatenates enough hashes to fill its bucket id. Queries also
probe the buckets of their next nearest axes, and only rows in probed buckets become candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, expr, size

from orderloom.errors import ConfigurationError
from orderloom.llm import vectors
from orderloom.llm.training import sample_by_hash
from orderloom.llm.workers import map_batches
from orderloom.operators.ordering import top_k
from orderloom.operators.skew import lookup_join
from orderloom.scratch import materialize, materialize_with_metrics

_PROBE_COUNTS = (1, 2, 3, 4, 6, 8, 12, 16, 20, 24, 28, 32, 40, 48, 64)
_MIN_HASH_BITS = 7
_ROWS_PER_BUCKET = 512
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index of `tables` hash tables with 2 ** `bits` buckets each. Bucket ids are global."""

    dimensions: int
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the `probes` most likely buckets per table for each unit vector."""
        width = max(1 << (self.dimensions - 1).bit_length(), 16)
        padded = np.pad(unit_vectors, ((0, 0), (0, width - self.dimensions)))
        bits_per_hash = width.bit_length()
        bucket_ids = []
        for table in range(self.tables):
            affinities = []
            for bit_offset in range(0, self.bits, bits_per_hash):
                signs = np.random.default_rng([self.seed, table, bit_offset]).choice(
                    [-1, 1], (3, width)
                )
                axes = rotate(padded, signs)[
                    :, : 1 << min(self.bits - bit_offset, bits_per_hash) - 1
                ]
                affinities.append(np.hstack([axes, -axes]))
            bucket_ids.append(
                vectors.select_top_cells(affinities, probes) + (table << self.bits)
            )
        return np.hstack(bucket_ids)


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours`, the tuned index and probe count, and the `recall` on sampled queries."""

    neighbours: DataFrame
    index: CrossPolytopeIndex
    probes: int
    recall: float


def rotate(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply each row of random signs, followed by a fast Walsh-Hadamard transform."""
    columns = rows.T
    width, count = columns.shape
    for flips in signs:
        columns = np.ascontiguousarray(columns * flips[:, None] / math.sqrt(width))
        for step in range(width.bit_length() - 1):
            halves = columns.reshape(-1, 2, count << step)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns.T


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    tables: int = 4,
    target_recall: float = 0.96,
    audit_queries: int = 256,
    tile_rows: int = 4096,
) -> SearchResult:
    """Find each query's top `k` rows by cosine similarity, excluding its own `vec_id`.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. The result has
    `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. Ties go to the smaller id.

    Up to `audit_queries` queries are first run by brute force to select the finest buckets and
    fewest probes that reach `target_recall`. Queries with fewer than `k` candidates fall back to a
    full scan. Skewed buckets are salted into tiles of `tile_rows` rows.

    Vectors that are null or zero, contain non-finite values or have no id are dropped. Duplicate
    ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ConfigurationError(
            "k must be at least 1, and target_recall between 0 and 1"
        )
    spark = embeddings.sparkSession
    rows, queries = (
        vectors.deduplicate_by_id(df).dropna() for df in (embeddings, queries)
    )
    # Identical vectors tie, so keep only the k smallest ids, plus one to allow for a self-match.
    rows = top_k(rows, ["embedding"], ["vec_id"], k + 1).drop("position")
    metric_exprs = {"count": F.count("*"), "dimensions": F.max(size("embedding"))}
    rows, row_metrics = materialize_with_metrics(rows, **metric_exprs)
    queries, query_metrics = materialize_with_metrics(queries, **metric_exprs)
    dimensions = max(row_metrics["dimensions"] or 1, query_metrics["dimensions"] or 1)

    bits = max((row_metrics["count"] // _ROWS_PER_BUCKET).bit_length(), _MIN_HASH_BITS)
    ground_truth = _compute_ground_truth(
        rows, sample_by_hash(queries, "vec_id", audit_queries), k, dimensions
    )
    initial_index = CrossPolytopeIndex(dimensions, tables, bits)
    index, probes, recall = _tune_index(initial_index, ground_truth, target_recall)

    def assign_buckets(df: DataFrame, num_probes: int) -> DataFrame:
        buckets = vectors.assign_cells(
            spark, partial(index.buckets, probes=num_probes), dimensions
        )
        return materialize(df.withColumn("cells", buckets))

    rerank = partial(_rerank, k=k, dimensions=dimensions, tile_rows=tile_rows)
    result_df, result_metrics = materialize_with_metrics(
        rerank(assign_buckets(queries, probes), assign_buckets(rows, 1)),
        full=count_if(col("rank") == k),
    )
    if result_metrics["full"] < query_metrics["count"]:
        complete_ids = result_df.filter(col("rank") == k).select("query_id")
        incomplete_queries = queries.join(
            complete_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        full_scan_inputs = (
            df.withColumn("cells", expr("array(0L)"))
            for df in (incomplete_queries, rows)
        )
        result_df = result_df.join(complete_ids, "query_id", "left_semi").unionByName(
            rerank(*full_scan_inputs)
        )
    return SearchResult(
        result_df.select("query_id", "rank", "vec_id", "score"), index, probes, recall
    )


def _select_top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _compute_ground_truth(
    rows: DataFrame, sample_df: DataFrame, k: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned unit vectors for the sampled queries and their exact neighbours."""
    queries = sample_df.toArrow().sort_by("vec_id")

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.sort_by("vec_id")
        pairs = _find_exact_top_k(k, dimensions, queries, batch)
        indices = np.searchsorted(
            batch["vec_id"].to_numpy(), pairs["vec_id"].to_numpy()
        )
        yield from pairs.append_column(
            "embedding", batch["embedding"].take(indices)
        ).to_batches()

    vector_type = rows.schema["embedding"].dataType.simpleString()
    pairs = _select_top_k_per_query(
        map_batches(rows, search_batch, f"{_PAIRS_SCHEMA}, embedding {vector_type}"), k
    ).toArrow()
    indices = np.searchsorted(
        queries["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    columns = queries["embedding"].take(indices), pairs["embedding"]
    return tuple(
        vectors.l2_normalize(vectors.to_matrix(column, dimensions))
        for column in columns
    )


def _tune_index(
    index: CrossPolytopeIndex,
    ground_truth: tuple[np.ndarray, np.ndarray],
    target_recall: float,
) -> tuple[CrossPolytopeIndex, int, float]:
    """Add probes, then drop hash bits, until recall meets the target. It eventually reaches 1."""
    queries, neighbours = ground_truth
    if not len(queries):
        return index, 1, 1.0
    while True:
        neighbour_buckets = index.buckets(neighbours)[:, :, None]
        query_buckets = index.buckets(queries, _PROBE_COUNTS[-1]).reshape(
            len(queries), index.tables, -1
        )
        for probes in _PROBE_COUNTS:
            recall = float(
                (query_buckets[:, :, :probes] == neighbour_buckets)
                .any(axis=(1, 2))
                .mean()
            )
            if recall >= target_recall:
                return index, probes, recall
        index = replace(index, bits=index.bits - 1)


def _rerank(
    queries: DataFrame, rows: DataFrame, k: int, dimensions: int, tile_rows: int
) -> DataFrame:
    """Return each query's top `k` among the rows that share one of its `cells`."""
    salt_counts = materialize(
        vectors.compute_salt_counts(queries, tile_rows, "query_slices").join(
            vectors.compute_salt_counts(rows, tile_rows, "row_slices"), "cell", "full"
        )
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        exploded_df = df.select("vec_id", "embedding", explode("cells").alias("cell"))
        return (
            lookup_join(exploded_df, salt_counts, "cell", "left")
            .withColumn(f"{side}_slice", vectors.assign_salt(f"{side}_slices"))
            .withColumn(
                f"{other_side}_slice", vectors.explode_salts(f"{other_side}_slices")
            )
            .drop("query_slices", "row_slices")
            .groupBy("cell", "query_slice", "row_slice")
        )

    tiles = group_by_tile(queries, "query", "row").cogroup(
        group_by_tile(rows, "row", "query")
    )
    pairs = tiles.applyInArrow(
        lambda left, right: _find_exact_top_k(k, dimensions, left, right), _PAIRS_SCHEMA
    )
    return _select_top_k_per_query(pairs.distinct(), k)


def _find_exact_top_k(
    k: int, dimensions: int, queries: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return each query's top `k` rows, shortlisted by matrix product, ranked by exact cosine."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix, row_matrix = (
        vectors.to_matrix(table["embedding"], dimensions) for table in (queries, rows)
    )
    results = [(query_ids[:0], row_ids[:0], np.zeros(0))]
    unit_vectors = vectors.l2_normalize(row_matrix)
    for block in vectors.get_block_slices(len(query_matrix) if len(row_matrix) else 0):
        approx_scores = vectors.l2_normalize(query_matrix[block]) @ unit_vectors.T
        approx_scores[query_ids[block, None] == row_ids] = -np.inf
        kth = max(len(row_matrix) - k, 0)
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth, None]
            - vectors.ROUNDING_TOLERANCE
        )
        query_idx, row_idx = np.nonzero(approx_scores > threshold)
        scores = np.zeros(len(query_idx))
        for pairs in vectors.get_block_slices(len(query_idx)):
            scores[pairs] = vectors.rowwise_cosine(
                query_matrix[block][query_idx[pairs]], row_matrix[row_idx[pairs]]
            )
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (
                query_ids[block][query_idx[top_idx]],
                row_ids[row_idx[top_idx]],
                scores[top_idx],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
