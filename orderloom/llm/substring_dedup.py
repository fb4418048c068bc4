"""Remove passages that repeat an earlier document, using sharded Aho-Corasick automata.

Documents are partitioned into shards once. Each shard builds its own automaton from only the
repeated passages it can contain, so each document is scanned by a single automaton regardless of
corpus size. The passages are found in three progressively smaller shuffle stages:

1. Anchors. A window's anchor is its word n-gram with the lowest hash (a minimizer). Equal windows
   have equal anchors and adjacent windows usually share one, so a few bytes per anchor filter out
   nearly all unique text.
2. Windows. The remaining windows are grouped by fingerprint to find their first occurrences.
3. Passages. Consecutive windows with consecutive first occurrences are merged into a passage,
   whose words are fetched from the source document.

Each shard deduplicates its anchors and windows before the shuffle. Entries are batched into one
list per sender and receiver instead of one row per entry.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    collect_set,
    explode,
    expr,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.errors import ConfigurationError
from orderloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    mark_run_starts,
    to_list_array,
    to_struct_array,
    sum_segments,
)
from orderloom.llm.words import Words, hash_windows
from orderloom.llm.workers import (
    TEXT_BYTES,
    assign_shards,
    prepare_workers,
    release_memory_and_return,
)
from orderloom.session import get_shuffle_partitions

_SHARDS_PER_BUCKET = 4

# A passage is fetched once per this many shards, which limits skew from very common passages.
_SHARDS_PER_REPLICA = 1024

# Each word is hashed to one letter. The automata search a node's children linearly, so the alphabet
# is kept small, and every match is verified against the actual words.
_ALPHABET_SIZE = 32

# Longer passages are split. An automaton is freed recursively, so its depth must be bounded.
_WINDOWS_PER_PASSAGE = 1024

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, shard_bytes: int = TEXT_BYTES
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. Every row is returned, with the deduplicated `text`, the original
    `n_words`, `n_removed`, and the `removed` spans in words. Whitespace following a removed span
    is removed with it, and all other bytes are preserved.

    - A null text becomes empty. Texts shorter than the window, and repeats within one document,
      are left unchanged. Texts of any length are searched in full.
    - Rows with the same id are not deduplicated against each other. A null id sorts last.
    - Other columns are passed through, unless a result column replaces them.

    Matches are verified before removal, so a 64-bit fingerprint collision can only cause a
    duplicate to be missed.
    """
    if window < 2:
        raise ConfigurationError("A window must have at least two words")
    prepare_workers(documents.sparkSession)
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    extra_columns = [
        _quote_identifier(name) for name in documents.drop(*schema.names).columns
    ]
    shards, num_shards = assign_shards(
        documents, shard_bytes, struct("doc_id", *extra_columns).alias("carried")
    )
    passages = _find_repeated_passages(shards, num_shards, window)
    schema.add(shards.schema["carried"])
    deduplicated = _apply_per_shard(
        shards, passages, partial(_deduplicate_shard, to_arrow_schema(schema)), schema
    )
    passthrough = (f"carried.{name}" for name in extra_columns)
    return deduplicated.select(
        "doc_id", "text", *passthrough, "n_words", "n_removed", "removed"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _find_repeated_passages(shards: DataFrame, count: int, window: int) -> DataFrame:
    """Return each `passage` and its `first_doc_id`, with one row per `shard` that repeats it."""
    buckets = max(
        count // _SHARDS_PER_BUCKET, get_shuffle_partitions(shards.sparkSession)
    )
    anchors = shards.groupBy("shard").applyInArrow(
        lambda texts: release_memory_and_return(_emit_anchors(window, buckets, texts)),
        "bucket int, anchor array<int>, shard int",
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "shard int, anchor array<int>, bucket int"
    )
    candidate_windows = _apply_per_shard(
        shards,
        shared_anchors,
        partial(_emit_candidate_windows, window, buckets),
        "bucket int, fingerprint array<long>, doc_id array<long>, position array<int>,"
        " opens array<boolean>, recurs array<boolean>, shard int",
    )
    first_occurrences = candidate_windows.groupBy("bucket").applyInArrow(
        _find_first_occurrences,
        "shard int, position array<int>, opens array<boolean>, source array<int>, shift array<int>",
    )
    source_spans = first_occurrences.groupBy("shard").applyInArrow(
        lambda group: _merge_windows(window, group),
        "shard int, start int, length int, reader int",
    )
    requests = source_spans.groupBy(
        "shard",
        "start",
        "length",
        expr(f"reader DIV {_SHARDS_PER_REPLICA}").alias("copy"),
    ).agg(collect_set("reader").alias("readers"))
    passages = _apply_per_shard(
        shards,
        requests,
        _extract_passages,
        "passage binary, first_doc_id long, readers array<int>",
    )
    return passages.repartition(xxhash64("passage", array_min("readers"))).select(
        "passage", "first_doc_id", explode("readers").alias("shard")
    )


def _apply_per_shard(shards: DataFrame, messages: DataFrame, func, schema) -> DataFrame:
    """Cogroup documents and messages by shard and apply `func` to each group."""
    # New attribute ids prevent Spark from rejecting this as an ambiguous self-join.
    texts, messages = (
        df.toDF(*df.columns).groupBy("shard") for df in (shards, messages)
    )
    cogrouped = texts.cogroup(messages)
    return cogrouped.applyInArrow(
        lambda left, right: release_memory_and_return(func(left, right)), schema
    )


def _get_doc_ids(texts: pa.Table) -> np.ndarray:
    return texts["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _read(texts: pa.Table) -> tuple[Words, np.ndarray]:
    """Return a shard's words and ids, sorting its rows so positions are stable across passes."""
    texts = texts.select(["doc_id", "text"])
    texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return Words.of(texts["text"]), _get_doc_ids(texts)


def _build_messages(
    receiver_col: str, receivers: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    """Group entries into list columns, with one row per receiver."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int32)
    offsets = np.append(np.flatnonzero(mark_run_starts(receivers)), len(order))
    columns = {
        name: to_list_array(values[order], offsets) for name, values in entries.items()
    }
    return pa.table({receiver_col: receivers[offsets[:-1]], **columns})


def _with_sender(messages: pa.Table, group: pa.Table, sender_col: str) -> pa.Table:
    return messages.append_column(
        sender_col, pa.repeat(group[sender_col][0], len(messages))
    )


def _flatten_entries(messages: pa.Table, list_col: str) -> np.ndarray:
    return pc.list_flatten(messages[list_col]).to_numpy()


def _get_entry_senders(
    messages: pa.Table, sender_col: str, list_col: str
) -> np.ndarray:
    return np.repeat(
        messages[sender_col].to_numpy(),
        pc.list_value_length(messages[list_col]).to_numpy(),
    )


def _compute_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, buckets: int
):
    """Return the anchors of consecutive windows, run-length encoded as (anchors, run lengths).

    An anchor's upper 32 bits are its bucket, so only the lower 32 bits need to be shuffled.
    """
    ngram_size = window // 2
    ngram_hashes = hash_windows(word_hashes, ngram_size)
    min_hashes = ngram_hashes[: max(len(word_hashes) - window + 1, 0)].copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    run_starts = np.flatnonzero(
        mark_run_starts(min_hashes[starts], starts - np.arange(len(starts)))
    )
    hashes = (min_hashes[starts[run_starts]] >> 1).view(np.int64)
    anchors = (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF
    return anchors, np.diff(run_starts, append=len(starts))


def _emit_anchors(window: int, buckets: int, texts: pa.Table) -> pa.Table:
    """Emit each distinct anchor of a shard once, or twice if it repeats within the shard."""
    words = Words.of(texts["text"])
    anchors, _ = _compute_anchors(
        words.hashes(), words.window_starts(window), window, buckets
    )
    anchors, counts = np.unique(anchors, return_counts=True)
    anchors = np.repeat(anchors, np.minimum(counts, 2))
    return _with_sender(
        _build_messages("bucket", anchors >> 32, anchor=anchors.astype(np.int32)),
        texts,
        "shard",
    )


def _find_shared_anchors(offers: pa.Table) -> pa.Table:
    anchors = _flatten_entries(offers, "anchor")
    shards = _get_entry_senders(offers, "shard", "anchor")
    is_shared = pd.Index(anchors).duplicated(keep=False) & mark_run_starts(
        anchors, shards
    )
    return _with_sender(
        _build_messages("shard", shards[is_shared], anchor=anchors[is_shared]),
        offers,
        "bucket",
    )


def _emit_candidate_windows(
    window: int, buckets: int, texts: pa.Table, shared: pa.Table
) -> pa.Table:
    """Emit the first occurrence within a shard of each window whose anchor is shared.

    `recurs` flags windows that also occur in a later document of the shard. `opens` marks the
    boundaries where any occurrence enters or leaves a run of consecutive first occurrences.
    Passages are split there, so any match that overlaps a passage by a window contains all of it.
    """
    words, doc_ids = _read(texts)
    word_hashes = words.hashes()
    starts = words.window_starts(window)
    anchors, run_lengths = _compute_anchors(word_hashes, starts, window, buckets)
    high_bits = _get_entry_senders(shared, "bucket", "anchor").astype(np.int64) << 32
    shared_anchors = high_bits | _flatten_entries(shared, "anchor").view(np.uint32)
    starts = starts[np.repeat(pd.Index(anchors).isin(shared_anchors), run_lengths)]

    codes, fingerprints = pd.factorize(
        hash_windows(word_hashes, window)[starts].view(np.int64)
    )
    positions = starts[mark_run_starts(np.maximum.accumulate(codes))]
    first_doc_ids = doc_ids[words.rows[positions]]
    recurs = np.zeros(len(positions), bool)
    recurs[codes[doc_ids[words.rows[starts]] > first_doc_ids[codes]]] = True

    indices = np.arange(len(starts))
    is_run_start = mark_run_starts(starts - indices, positions[codes] - indices)
    is_boundary = np.zeros(len(positions) + 1, bool)
    is_boundary[codes[is_run_start]] = is_boundary[
        codes[np.roll(is_run_start, -1)] + 1
    ] = True
    messages = _build_messages(
        "bucket",
        fingerprints % buckets,
        fingerprint=fingerprints,
        doc_id=first_doc_ids,
        position=positions.astype(np.int32),
        opens=is_boundary[:-1],
        recurs=recurs,
    )
    return _with_sender(messages, texts, "shard")


def _find_first_occurrences(offers: pa.Table) -> pa.Table:
    """Send shards that repeat a window its first occurrence, as a shard and relative offset."""
    codes, fingerprints = pd.factorize(_flatten_entries(offers, "fingerprint"))
    doc_ids = _flatten_entries(offers, "doc_id")
    positions = _flatten_entries(offers, "position")
    shards = _get_entry_senders(offers, "shard", "position")
    first_doc_ids = np.full(len(fingerprints), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, codes, doc_ids)
    is_first = doc_ids == first_doc_ids[codes]
    first_locations = np.zeros(len(fingerprints), np.int64)
    np.maximum.at(
        first_locations,
        codes[is_first],
        (shards.astype(np.int64) << 32 | positions)[is_first],
    )

    is_repeated = ~is_first | _flatten_entries(offers, "recurs")
    source_locations = first_locations[codes[is_repeated]]
    return _build_messages(
        "shard",
        shards[is_repeated],
        position=positions[is_repeated],
        opens=_flatten_entries(offers, "opens")[is_repeated],
        source=(source_locations >> 32).astype(np.int32),
        shift=source_locations.astype(np.int32) - positions[is_repeated],
    )


def _merge_windows(window: int, first_occurrences: pa.Table) -> pa.Table:
    """Merge a shard's consecutive repeated windows into spans to fetch from their source shards."""
    order = np.argsort(_flatten_entries(first_occurrences, "position"))
    positions, is_boundary, sources, shifts = (
        _flatten_entries(first_occurrences, name)[order]
        for name in ("position", "opens", "source", "shift")
    )
    is_boundary |= (positions + shifts) % _WINDOWS_PER_PASSAGE == 0
    run_starts = np.flatnonzero(
        is_boundary
        | mark_run_starts(positions - np.arange(len(order)), sources, shifts)
    )
    lengths = np.diff(run_starts, append=len(order)) + window - 1
    return pa.table(
        {
            "shard": sources[run_starts],
            "start": (positions + shifts)[run_starts],
            "length": lengths.astype(np.int32),
            "reader": pa.repeat(first_occurrences["shard"][0], len(run_starts)),
        }
    )


def _extract_passages(texts: pa.Table, requests: pa.Table) -> pa.Table:
    words, doc_ids = _read(texts)
    joined_text, byte_offsets = words.spaced()
    starts = requests["start"].to_numpy()
    spans = zip(
        byte_offsets[starts].tolist(),
        byte_offsets[starts + requests["length"].to_numpy()].tolist(),
    )
    return pa.table(
        {
            "passage": pa.array(
                [joined_text[start:stop] for start, stop in spans], pa.binary()
            ),
            "first_doc_id": doc_ids[words.rows[starts]],
            "readers": requests["readers"].cast(pa.list_(pa.int32())),
        }
    )


def _hash_words_to_letters(words: Words) -> str:
    return (
        (words.hashes() % _ALPHABET_SIZE + ord("A")).astype(np.uint8).tobytes().decode()
    )


def _build_automaton(passages: pa.Table) -> ahocorasick.Automaton:
    words = Words.of(passages["passage"])
    letters = _hash_words_to_letters(words)
    offsets = words.bounds.tolist()
    candidates_by_key = defaultdict(list)
    rows = zip(passages["passage"].to_pylist(), passages["first_doc_id"].to_pylist())
    for start, stop, (passage, first_doc_id) in zip(offsets, offsets[1:], rows):
        candidates_by_key[letters[start:stop]].append(
            (passage, stop - start, first_doc_id)
        )
    automaton = ahocorasick.Automaton()
    for key, candidates in candidates_by_key.items():
        automaton.add_word(key, candidates)
    automaton.make_automaton()
    return automaton


def _find_duplicate_spans(
    words: Words, doc_ids: np.ndarray, passages: pa.Table
) -> Iterator[slice]:
    """Scan each document with the automaton and yield word spans that repeat an earlier passage."""
    if not len(passages):
        return
    automaton = _build_automaton(passages)
    letters = _hash_words_to_letters(words)
    joined_text, byte_offsets = words.spaced()
    doc_offsets = words.bounds.tolist()
    for doc_id, doc_start, doc_end in zip(
        doc_ids.tolist(), doc_offsets, doc_offsets[1:]
    ):
        for match_end, candidates in automaton.iter(letters[doc_start:doc_end]):
            stop = doc_start + match_end + 1
            for passage, length, first_doc_id in candidates:
                if first_doc_id < doc_id and joined_text.startswith(
                    passage, byte_offsets[stop - length]
                ):
                    yield slice(stop - length, stop)


def _deduplicate_shard(
    schema: pa.Schema, texts: pa.Table, passages: pa.Table
) -> pa.Table:
    words = Words.of(texts["text"])
    is_duplicate = np.zeros(len(words), bool)
    for span in _find_duplicate_spans(words, _get_doc_ids(texts), passages):
        is_duplicate[span] = True

    run_offsets = np.append(
        np.flatnonzero(mark_run_starts(is_duplicate, words.rows)), len(words)
    )
    is_removed = is_duplicate[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed]
    stops = run_offsets[1:][is_removed]
    rows = words.rows[starts]
    removed_spans = to_struct_array(
        start=starts - words.bounds[rows], length=stops - starts
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    byte_stops = np.minimum(
        np.append(words.starts, len(keep_mask))[stops], words.text_bounds[rows + 1]
    )
    for start, stop in zip(words.starts[starts], byte_stops):
        keep_mask[start:stop] = False
    deduplicated_texts = to_binary_array(
        words.data[keep_mask],
        sizes_to_offsets(sum_segments(keep_mask, words.text_bounds)),
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "text": deduplicated_texts,
            "n_words": words.counts,
            "n_removed": sum_segments(is_duplicate, words.bounds),
            "removed": to_list_array(
                removed_spans, np.searchsorted(starts, words.bounds)
            ),
            "carried": texts["carried"],
        }
    ).cast(schema)
