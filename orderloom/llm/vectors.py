"""Shared embedding utilities: validation, exact cosine similarity, cell assignment and salting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.llm.arrays import to_list_array
from orderloom.llm.workers import prepare_workers

# Well above the double-precision rounding error between a matrix product and the exact cosine.
ROUNDING_TOLERANCE = 1e-9

_ROWS_PER_BLOCK = 512


def deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one (`vec_id`, `embedding`) row per id, with a null embedding if none is valid.

    A vector is valid if it has an id, is non-zero and contains only finite values. If an id has
    several valid vectors, the greatest in array order is kept.
    """
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(when(is_valid, col("embedding"))).alias("embedding")
    )


def get_block_slices(count: int) -> list[slice]:
    """Split `count` rows into fixed-size slices to keep per-block matrices small."""
    return [
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, count, _ROWS_PER_BLOCK)
    ]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosines and avoids overflow when squaring.
    """
    matrix = np.zeros((len(vectors), dimensions))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rowwise_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of corresponding rows, independently of the other rows."""
    return (a * b).sum(axis=1) / (
        np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    )


def select_top_cells(affinities: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Return each row's top `count` cells in a Cartesian product of codebooks, best first.

    `affinities` has one matrix per codebook, with one column per code. A cell combines one code
    from each codebook, and its score is the sum of their affinities.
    """
    top_scores = np.zeros((len(affinities[0]), 1))
    cells = np.zeros(top_scores.shape, np.int64)
    for affinity in affinities:
        num_codes = affinity.shape[1]
        scores = (top_scores[:, :, None] + affinity[:, None, :]).reshape(
            len(top_scores), -1
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        cells = (
            np.take_along_axis(cells, top_indices // num_codes, axis=1) * num_codes
            + top_indices % num_codes
        )
    return cells


def assign_cells(
    spark: SparkSession, quantizer: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> Column:
    """Return the array of cells that `quantizer` assigns to the L2-normalized `embedding`."""

    def compute_cells(vectors: pa.Array) -> pa.Array:
        block_cells = [
            quantizer(l2_normalize(to_matrix(vectors[block], dimensions)))
            for block in get_block_slices(len(vectors))
        ]
        cell_ids = np.concatenate(block_cells)
        return to_list_array(
            cell_ids.ravel(), np.arange(len(cell_ids) + 1) * cell_ids.shape[1]
        )

    prepare_workers(spark)
    return arrow_udf(compute_cells, "array<long>")("embedding")


def compute_salt_counts(
    assignments: DataFrame, rows_per_salt: int, output_col: str
) -> DataFrame:
    """Return each `cell` that is too large for one task, with the number of salts it needs."""
    cell_sizes = (
        assignments.select(explode("cells").alias("cell")).groupBy("cell").count()
    )
    return cell_sizes.filter(col("count") > rows_per_salt).select(
        "cell", ceil(col("count") / rows_per_salt).cast("int").alias(output_col)
    )


def assign_salt(salt_count_col: str) -> Column:
    return pmod(xxhash64("vec_id", "cell"), coalesce(salt_count_col, lit(1))).cast(
        "int"
    )


def explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(salt_count_col, lit(1)) - 1))
