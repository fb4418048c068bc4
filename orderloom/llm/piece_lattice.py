"""SentencePiece encoding over a lattice built with DataFrame operations, plus decoding.

Distinct words are exploded into substrings and equi-joined with the piece table to produce lattice
edges. The edges are grouped by word, and a higher-order aggregate finds the Viterbi path. To map
the token ids back to documents, ids for a bounded set of the most frequent words are broadcast,
and ids for all other words are shuffled to the shards that contain them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    first,
    length,
    sort_array,
    when,
)

from orderloom.llm.arrays import to_list_array
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.workers import (
    assign_shards,
    map_batches,
    chunk_by_size,
    prepare_workers,
    apply_text_udf,
)
from orderloom.scratch import materialize
from orderloom.session import get_shuffle_partitions

# Smaller than in other operators because each worker also holds the broadcast common words.
_SHARD_BYTES = 2 << 20

# Number of shards sampled to find the most frequent words. Affects performance only.
_SAMPLED_SHARDS = 32

# Segment each word once per group of this many shards, limiting the fan-out of widespread words.
_SHARDS_PER_REPLICA = 1024

# `paths[i]` is the best path over the first i characters. Edges are sorted by end position, then by
# descending length, so ties go to the longer last piece.
_VITERBI_SQL = """
aggregate(
  edges,
  array(struct(0D AS score, 0 AS place, array()::array<int> AS ids)),
  (paths, edge) -> IF(
    (size(paths) = edge.stop OR paths[edge.start].score + edge.score > paths[edge.stop].score)
    AND edge.low <= paths[edge.joint].place AND paths[edge.joint].place < edge.high,
    concat(slice(paths, 1, edge.stop), array(struct(
      paths[edge.start].score + edge.score AS score,
      edge.place AS place,
      concat(paths[edge.start].ids, array(edge.id)) AS ids
    ))),
    paths
  ),
  paths -> element_at(paths, -1).ids
)
"""


def encode(
    documents: DataFrame,
    model: PieceModel,
    common_words: int = 400_000,
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, the full text's token `ids`, and `round_trip` (whether they decode to it).

    No BOS or EOS id is added. A null text is treated as empty and has no ids. Unknown characters
    map to fallback bytes or the unknown id, depending on the model. Every row is returned, even if
    its id is null or duplicated, and other columns are ignored. `common_words` caps the number of
    words broadcast.
    """
    spark = documents.sparkSession
    sharded_df, num_shards = assign_shards(documents, shard_bytes)
    pieces = materialize(build_piece_table(spark, model))
    sample_df = sharded_df.filter(col("shard") < min(_SAMPLED_SHARDS, num_shards // 4))
    common_words_df = (
        map_batches(
            sample_df,
            partial(_count_words, model),
            "word string, uses long",
            _SHARD_BYTES,
        )
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), length("word"), "word")
        .limit(common_words)
        .select("word")
        .repartition(min(get_shuffle_partitions(spark), 2 * _SAMPLED_SHARDS), "word")
    )
    common_broadcast = spark.sparkContext.broadcast(
        segment_words(common_words_df, pieces, model).toArrow()
    )

    word_shards_df = map_batches(
        sharded_df,
        lambda batch: _extract_rare_words(model, common_broadcast.value, batch),
        "word string, shard int",
        _SHARD_BYTES,
    )
    rare_words_df = (
        word_shards_df.withColumn("copy", expr(f"shard DIV {_SHARDS_PER_REPLICA}"))
        .repartition(num_shards, "word", "copy")
        .groupBy("word", "copy")
        .agg(collect_set("shard").alias("shards"))
    )
    # Drop the word before the shuffle, since it can be reconstructed from its ids.
    rare_ids_df = segment_words(rare_words_df, pieces, model, ["word", "copy"]).select(
        "ids", explode("shards").alias("shard")
    )
    compressed_df = sharded_df.withColumn(
        "packed", apply_text_udf(spark, _compress, "binary")
    ).drop("text")
    return (
        compressed_df.groupBy("shard")
        .cogroup(rare_ids_df.groupBy("shard"))
        .applyInArrow(
            lambda texts, words: _assemble_token_ids(
                model, common_broadcast.value, texts, words
            ),
            "doc_id long, ids array<int>, round_trip boolean",
        )
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` text column, overwriting any existing column of that name.

    The output is the model-normalised text, with "▁" replaced by a space. Null or empty `ids`
    give an empty string. Null or out-of-range elements decode as the unknown id, and invalid UTF-8
    bytes as U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.list_value_length(id_lists), _SHARD_BYTES // 4)
        return pa.concat_arrays([model.spell(id_lists[chunk]) for chunk in chunks])

    prepare_workers(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", arrow_udf(decode_batch, "string").asNondeterministic()("ids")
    )


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    ids = np.array(list(model.pieces.values()), np.int32)
    names = ["piece", "id", "score", "place", "reach", "low", "high"]
    piece_attributes = (
        model.scores,
        model.places,
        model.reaches,
        model.lows,
        model.highs,
    )
    columns = [list(model.pieces), ids, *(column[ids] for column in piece_attributes)]
    return spark.createDataFrame(pa.table(columns, names))


def segment_words(
    words: DataFrame,
    pieces: DataFrame,
    model: PieceModel,
    keys: list[str] | None = None,
) -> DataFrame:
    """Add the token `ids` of each `word`. Rows must be unique on `keys`, which defaults to `word`.

    If the input is already partitioned by `keys`, the edges are not shuffled. The piece table is
    broadcast; its size is bounded by the model's vocabulary.
    """
    keys = keys or ["word"]
    non_key_cols = [name for name in words.columns if name not in keys]
    max_piece_length = max(map(len, model.pieces))
    substrings = (
        words.selectExpr("*", "explode(sequence(0, length(word) - 1)) AS start")
        .selectExpr("*", f"substring(word, start + 1, {max_piece_length}) AS rest")
        .selectExpr("*", "explode(sequence(1, length(rest))) AS size")
        .withColumn("piece", expr("substring(rest, 1, size)"))
    )
    positions_sql = "start + size AS stop, start, start + size - reach AS joint"
    edge = expr(f"struct({positions_sql}, id, score, place, low, high) AS edge")
    # Populate the non-key columns only on each word's first edge.
    passthrough_cols = (
        when(expr("start + size = 1"), col(name)).alias(name) for name in non_key_cols
    )
    lattices = (
        substrings.join(broadcast(pieces), "piece")
        .select(*keys, edge, *passthrough_cols)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("edge")).alias("edges"),
            *(first(name, ignorenulls=True).alias(name) for name in non_key_cols),
        )
    )
    return lattices.select(*words.columns, expr(_VITERBI_SQL).alias("ids"))


def _count_words(model: PieceModel, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    pre_tokens = model.pre_tokenize(batch["text"])
    counts = pa.record_batch(
        {"word": pre_tokens.words, "uses": np.bincount(pre_tokens.kinds)}
    )
    yield counts.filter(model.is_regular(pre_tokens.words))


def _lookup_word_indices(words: pa.Array, table: pa.Table) -> np.ndarray:
    """Return each word's row index in `table`, or -1. Hashes `words`, as it is the smaller side."""
    indices = np.full(len(words) + 1, -1)
    indices[pc.index_in(table["word"], words).fill_null(-1).to_numpy()] = np.arange(
        len(table)
    )
    return indices[:-1]


def _extract_rare_words(
    model: PieceModel, common_table: pa.Table, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    pre_tokens = model.pre_tokenize(batch["text"])
    is_rare = model.is_regular(pre_tokens.words) & (
        _lookup_word_indices(pre_tokens.words, common_table) < 0
    )
    positions = np.flatnonzero(is_rare[pre_tokens.kinds])
    shards = batch["shard"].to_numpy()[
        np.searchsorted(pre_tokens.bounds, positions, "right") - 1
    ]
    word_shard_keys = np.unique(
        pre_tokens.kinds[positions].astype(np.int64) << 32 | shards
    )
    yield pa.record_batch(
        {
            "word": pre_tokens.words.take(word_shard_keys >> 32),
            "shard": word_shard_keys.astype(np.int32),
        }
    )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress texts before the cogroup with token ids, reducing their shuffle size by a third."""
    compress = zstandard.ZstdCompressor(level=7).compress
    return pa.array(
        map(compress, texts.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


def _assemble_token_ids(
    model: PieceModel, common_table: pa.Table, shard: pa.Table, rare_table: pa.Table
) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, shard["packed"].to_pylist()), pa.string())
    pre_tokens = model.pre_tokenize(texts)
    rare_table = rare_table.append_column(
        "word", model.words_of(rare_table["ids"].combine_chunks())
    )
    irregular = pre_tokens.words.filter(~model.is_regular(pre_tokens.words))
    schema = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
    sources = (
        common_table,
        rare_table,
        pa.table([irregular, model.irregular_ids(irregular)], schema=schema),
    )
    lookup_table = pa.concat_tables(
        source.select(schema.names).cast(schema) for source in sources
    )

    ids_by_word = (
        lookup_table["ids"]
        .take(_lookup_word_indices(pre_tokens.words, lookup_table))
        .combine_chunks()
    )
    ids_by_occurrence = ids_by_word.take(pre_tokens.kinds)
    ids = to_list_array(
        ids_by_occurrence.values,
        ids_by_occurrence.offsets.to_numpy()[pre_tokens.bounds],
    )
    round_trip = pc.equal(model.spell(ids), texts)
    return pa.table({"doc_id": shard["doc_id"], "ids": ids, "round_trip": round_trip})
