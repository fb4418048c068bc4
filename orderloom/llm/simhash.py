"""Near-duplicate detection using SimHash and a similarity join on a Gray-order hierarchical index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (EDBT 2015). Sorted by Gray rank, neighbouring fingerprints share many
bits. Each node covers a contiguous range and stores its common bits. The lower bound on the Hamming
distance between two nodes never decreases with depth, so whole subtrees can be pruned. Levels above
a block are Spark tables traversed with joins; levels below it are arrays within a task.

Fingerprints within distance d match on at least one of d + 1 bands of bits. There is one index per
band, with that band rotated to the front, and node pairs that differ in it are also pruned. Each
block is therefore compared with only a few neighbours, regardless of the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from orderloom.errors import ConfigurationError
from orderloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
    union_components,
)
from orderloom.llm.words import Words
from orderloom.llm.workers import map_batches, apply_text_udf
from orderloom.operators.components import connected_components
from orderloom.operators.ordering import first_per_group, with_row_number
from orderloom.operators.skew import lookup_join
from orderloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_SEED = 42
_TABLE_FAN_OUT = 16
_PAIRS_PER_BATCH = 1 << 16
_CHUNK_BYTES = 1 << 20


def fingerprint(documents: DataFrame, shingle: int = 3) -> Column:
    """Return the 64-bit SimHash of `text` as a long column.

    Text is ASCII-lowercased and split on ASCII whitespace. Each window of `shingle` words,
    including duplicates, is joined with spaces and hashed with XXH64; a shorter text is one shingle.
    A bit is set if it is set in more than half of the hashes. Null or wordless text hashes to 0.
    """
    compute = partial(_compute_fingerprints, shingle)
    return apply_text_udf(documents.sparkSession, compute, "long", _CHUNK_BYTES)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    block_size: int = 16_384,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Rows are connected if their fingerprints are within Hamming distance `max_distance`; the search
    is exact. Texts without words all have fingerprint 0 and are matched like any others. Duplicate
    rows and ids each produce an output row. `component_id` is null only if every id in the
    component is null. Columns other than `doc_id` and `text` are ignored.
    """
    grouped = _assign_representatives(documents, shingle, max_distance, block_size)
    return grouped.selectExpr(
        "member.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    block_size: int = 16_384,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per `find_near_duplicate_groups` group."""
    grouped = _assign_representatives(documents, shingle, max_distance, block_size)
    representatives = grouped.select(*_join_keys(col("leader"))).distinct()
    keyed_rows = documents.select(*_join_keys(_row_key()), struct("*").alias("row"))
    distinct_rows = first_per_group(keyed_rows, representatives.columns, ["digest"])
    return distinct_rows.join(
        representatives, representatives.columns, "left_semi"
    ).select("row.*")


def _join_keys(row_key: Column) -> list[Column]:
    """Flatten a row key into join keys. Spark would cast a struct key and reshuffle the texts."""
    return [
        row_key["nameless"].alias("nameless"),
        zeroifnull(row_key["doc_id"]).alias("doc_id"),
        row_key["digest"].alias("digest"),
    ]


def _row_key() -> Column:
    """Build a key that identifies a row even with a null or duplicate id. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("nameless"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def _assign_representatives(
    documents: DataFrame, shingle: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's key (`member`), `fingerprint` and its group's smallest key (`leader`)."""
    if shingle < 1 or not 0 <= max_distance < 32:
        raise ConfigurationError(
            "SimHash needs a shingle of 1 or more and a distance of 0 to 31"
        )
    rows = materialize(
        documents.select(
            _row_key().alias("member"),
            fingerprint(documents, shingle).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("member").alias("leader"))
    )
    edges, num_edges = materialize_with_count(
        find_fingerprint_edges(fingerprints, max_distance, block_size)
    )
    if num_edges:
        components = materialize(
            connected_components(edges).toDF("fingerprint", "component")
        )
        grouped = fingerprints.join(components, "fingerprint").groupBy("component")
        merged = lookup_join(
            components, grouped.agg(F.min("leader").alias("first")), "component"
        )
        fingerprints = fingerprints.join(merged, "fingerprint", "left").select(
            "fingerprint", coalesce("first", "leader").alias("leader")
        )
    return lookup_join(rows, fingerprints, "fingerprint")


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    joined_words, offsets = words.spaced()
    counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    stops = np.minimum(starts + shingle, np.repeat(words.bounds[1:], counts))
    spans = map(slice, memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
    shingles = map(joined_words.__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    bounds = sizes_to_offsets(counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte_idx, byte_values in enumerate(
        hashes.view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            votes = sum_segments(byte_values >> bit & 1, bounds)
            fingerprints[2 * votes > counts] |= np.uint64(1 << 8 * byte_idx + bit)
    return pa.array(fingerprints.view(np.int64))


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Input `fingerprint` values must be distinct. Each block pair yields a spanning forest of its
    matches rather than every matching pair.
    """
    width = 64 // (max_distance + 1)
    bands = explode(sequence(lit(0), lit(max_distance))).alias("band")
    rotated = f"shiftleft(fingerprint, band * {width}) | fingerprint >>> (64 - band * {width})"
    codes = fingerprints.select("fingerprint", bands).selectExpr(
        "band", f"{rotated} AS code"
    )
    ranked = codes.withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", expr(f"gray_rank ^ (gray_rank >>> {shift})")
        )
    numbered = with_row_number(ranked, ["band", "gray_rank"], "position")
    blocks, metrics = materialize_with_metrics(
        numbered.groupBy(
            "band", expr(f"(position - 1) DIV {block_size}").alias("node")
        ).agg(
            bit_and("code").alias("ones"),
            bit_and(bitwise_not("code")).alias("zeros"),
            sort_array(collect_list(struct("position", "code")))["code"].alias("codes"),
        ),
        last=F.max("node"),
    )

    leading = 2**64 - 2 ** (64 - width)
    pairs = _find_candidate_block_pairs(
        blocks.drop("codes"), metrics["last"] or 0, max_distance, leading
    )
    for side in "ab":
        codes = blocks.selectExpr("band", f"node AS {side}", f"codes AS codes_{side}")
        pairs = pairs.join(codes, ["band", side])
    find_edges = partial(_find_block_edges, max_distance, width, np.uint64(leading))
    return map_batches(
        pairs.repartition("band", "a", "b"), find_edges, "a long, b long"
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, max_block_id: int, max_distance: int, leading: int
) -> DataFrame:
    """Traverse each band's index top-down to find block pairs (`a` <= `b`) that may match."""
    span = _TABLE_FAN_OUT
    while span <= max_block_id:
        span *= _TABLE_FAN_OUT
    pairs = blocks.selectExpr("band", "0L AS a", "0L AS b").distinct()
    while span > 1:
        span //= _TABLE_FAN_OUT
        level = blocks.groupBy("band", expr(f"node DIV {span}").alias("node")).agg(
            bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
        )
        for side in "ab":
            children = level.selectExpr(
                "band",
                f"node DIV {_TABLE_FAN_OUT} AS {side}",
                f"struct(node, ones, zeros) AS child_{side}",
            )
            pairs = pairs.join(children, ["band", side])
        diff_bits = "(child_a.ones & child_b.zeros | child_a.zeros & child_b.ones)"
        pairs = (
            pairs.filter("child_a.node <= child_b.node")
            .filter(f"bit_count({diff_bits}) <= {max_distance}")
            .filter(f"{diff_bits} & {leading - 2**64}L = 0")
            .selectExpr("band", "child_a.node AS a", "child_b.node AS b")
        )
    return pairs


def _find_block_edges(
    max_distance: int, width: int, leading: np.uint64, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for band, *blocks in zip(
        pairs["band"].to_pylist(), pairs["codes_a"], pairs["codes_b"]
    ):
        left, right = (block.values.to_numpy().view(np.uint64) for block in blocks)
        codes, code_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
        roots = np.arange(len(codes))
        for a, b in _find_close_pairs(left, right, max_distance, leading):
            union_components(roots, code_idx[a], code_idx[len(left) + b])
        rotation = band * width
        fingerprints = (codes >> rotation | codes << -rotation % 64).view(np.int64)
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a binary tree bottom-up, with masks of the 1 and 0 bits shared by each node's codes."""
    levels = [(codes, ~codes)]
    for _ in range(height):
        starts = np.arange(0, len(levels[-1][0]), 2)
        levels.append(
            tuple(np.bitwise_and.reduceat(bits, starts) for bits in levels[-1])
        )
    return levels


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, leading: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both blocks' trees together and yield the index pairs of matching codes.

    Codes match if they are within `max_distance` and agree on all bits in the `leading` band mask.
    """
    height = max(len(left), len(right)).bit_length()
    trees = _build_tree_levels(left, height), _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        (ones_a, zeros_a), (ones_b, zeros_b) = (tree[level - 1] for tree in trees)
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (a < len(ones_a)) & (b < len(ones_b))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & leading == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((level - 1, a[batch], b[batch]))
