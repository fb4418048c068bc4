"""Pack tokenized documents into training sequences by power-of-two decomposition.

Following Pouransari et al., "Dataset Decomposition" (NeurIPS 2024), each document is split by the
binary representation of its length, and each chunk becomes one sequence. Sequences are bucketed by
length and batched within a bucket, which avoids padding and cross-document attention.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, lit, spark_partition_id, when
from tokenizers import Tokenizer

from orderloom.errors import ConfigurationError
from orderloom.llm.arrays import to_binary_array, sizes_to_offsets
from orderloom.llm.workers import (
    TEXT_BYTES,
    map_partitions,
    chunk_by_size,
    sanitized_text,
)
from orderloom.operators.ordering import with_running_totals
from orderloom.scratch import materialize, materialize_with_count

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# The offsets table has one row of three numbers per task and bucket.
_MAX_BROADCAST_ROWS = 5_000_000

# Latin, Greek and Cyrillic lie below this code point.
_LETTER_CODE_POINT_LIMIT = 0x530

_PROBE_TEXT = " It's  a\tTEST,\nof 12 words\r\n(or so) -- Señor!! camelCase4u Ünïcödé ΟΔΟΣ Слово... "


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Return one row per training sequence: a chunk of one document with a power-of-two `length`.

    A document's token ids, followed by `end_id`, are split into chunks of `max_length`, and the
    remainder into progressively shorter chunks. The columns are `doc_id`, `doc_tokens`, `start`
    (offset in the document), `length`, `ids` (little-endian uint32), `sequence_id` and `batch`.
    Sequence ids are consecutive from 0 and ordered by bucket, longest first. Batches are numbered
    per bucket and hold `batch_tokens` tokens. Order within a bucket follows the input and is stable
    once computed.

    A null or empty text yields only `end_id`. Every row is packed without truncation, even if its
    id is null or duplicated. Columns other than `doc_id` and `text` are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ConfigurationError(
            "max_length must be a power of two that divides batch_tokens"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    chunked_df = map_partitions(
        documents.select(col("doc_id").cast("long"), sanitized_text()),
        partial(_tokenize_and_chunk, definition, end_id, max_length),
        "doc_id long, doc_tokens long, start long, length long, ids binary, turn long",
    )
    sequences = materialize(chunked_df.withColumn("task", spark_partition_id()))
    index_in_bucket = col("bucket_place") + col("turn")
    return sequences.join(
        _compute_bucket_offsets(sequences), ["length", "task"]
    ).select(
        *("doc_id", "doc_tokens", "start", "length", "ids"),
        (col("bucket_start") + index_in_bucket).alias("sequence_id"),
        floor(index_in_bucket * col("length") / batch_tokens).alias("batch"),
    )


def _compute_bucket_offsets(sequences: DataFrame) -> DataFrame:
    """Compute each bucket's global offset and each task's offset within that bucket."""
    counts = materialize(sequences.groupBy("length", "task").count())
    bucket_start = lit(0).cast("long")
    for length, bucket_size in counts.groupBy("length").sum("count").collect():
        bucket_start += when(col("length") < length, bucket_size).otherwise(0)
    offsets_df, row_count = materialize_with_count(
        with_running_totals(counts, ["length"], ["task"], ["count"]).select(
            "length",
            "task",
            bucket_start.alias("bucket_start"),
            (col("running_count") - col("count")).alias("bucket_place"),
        )
    )
    return broadcast(offsets_df) if row_count <= _MAX_BROADCAST_ROWS else offsets_df


class _WordTokenCache(dict):
    """Cache of packed token ids for recently seen words, cleared when full."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> Tokenizer:
    """Return the worker's shared tokenizer. Each new instance would leak megabytes of cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Build the fastest encoder from UTF-8 text to packed token ids that the tokenizer supports.

    If the tokenizer discards whitespace, ids are cached per word. If it also keeps runs of letters
    together and normalises each letter independently, those runs are passed directly to its model,
    which is three times as fast.
    """
    tokenizer = _get_tokenizer(definition)

    def encode_text(text: bytes) -> bytes:
        return array(
            "I", tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()

    def encode_word_fast(word: bytes) -> bytes:
        match = prefix_pattern.match(word.decode())
        if not match:
            return encode_text(word)
        tokens = model.tokenize(match[0].translate(letter_map))
        suffix = word[len(match[0].encode()) :]
        return (
            array("I", [token.id for token in tokens]).tobytes()
            + fallback_cache[suffix]
        )

    def encode_with_cache(cache: _WordTokenCache, text: bytes) -> bytes:
        return b"".join(map(cache.__getitem__, text.split()))

    model = tokenizer.model
    letter_map = _build_letter_map(tokenizer)
    prefix_pattern = re.compile(
        rf"[a{''.join(map(chr, letter_map))}]+(?=[!-@\[-`{{-~]|\Z)"
    )
    fallback_cache = _WordTokenCache(encode_text)
    caches = _WordTokenCache(encode_word_fast), fallback_cache
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
    encoders = (partial(encode_with_cache, cache) for cache in caches)
    return next(
        (encode for encode in encoders if encode(probe) == encode_text(probe)),
        encode_text,
    )


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that yields a single pre-token to its normalised, pre-tokenized form."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    letters = filter(str.isalpha, map(chr, range(_LETTER_CODE_POINT_LIMIT)))
    normalise = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    pre_tokens = {ord(letter): split(normalise(letter)) for letter in letters}
    return {
        code: tokens[0][0] for code, tokens in pre_tokens.items() if len(tokens) == 1
    }


def _tokenize_and_chunk(
    definition: str, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk one partition's documents. `turn` numbers its chunks of each length."""
    encode = _build_encoder(definition)
    eos_bytes = array("I", [end_id]).tobytes()
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    emitted_counts = np.zeros(len(chunk_sizes), np.int64)
    for batch in batches:
        for batch_slice in chunk_by_size(pc.binary_length(batch["text"]), TEXT_BYTES):
            texts = batch["text"][batch_slice].cast(pa.binary()).to_pylist()
            encoded = [encode(text) + eos_bytes for text in texts]
            token_counts = np.fromiter(map(len, encoded), np.int64) // len(eos_bytes)

            chunk_counts = np.column_stack(
                [
                    token_counts // max_length,
                    token_counts[:, None] // chunk_sizes[1:] % 2,
                ]
            )
            doc_idx, buckets = np.divmod(
                np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()),
                len(chunk_sizes),
            )
            offsets = sizes_to_offsets(chunk_sizes[buckets])
            running_counts = np.cumsum(
                buckets[:, None] == np.arange(len(chunk_sizes)), axis=0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_idx),
                    "doc_tokens": token_counts[doc_idx],
                    "start": offsets[:-1] - sizes_to_offsets(token_counts)[doc_idx],
                    "length": chunk_sizes[buckets],
                    "ids": to_binary_array(b"".join(encoded), offsets * len(eos_bytes)),
                    "turn": emitted_counts[buckets]
                    + running_counts[np.arange(len(doc_idx)), buckets]
                    - 1,
                }
            )
            emitted_counts += chunk_counts.sum(axis=0)
