from __future__ import annotations

import random
import string
import zlib
from array import array
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.errors import ConfigurationError
from orderloom.llm import packing, queries
from orderloom.llm.packing import pack_documents
from tests.llm import corpus


def expected_pieces(tokenizer_path, rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, len(token_ids), start, length, array(
                "I", token_ids[start : start + length]
            ).tobytes()
            start += length


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_each_token_into_exactly_one_power_of_two_sequence(strained, tokenizer):
    tokenizer_path = queries.get_tokenizer_path(tokenizer)
    rows = [
        *((n, corpus.generate_text(n, n, "south")) for n in range(80)),
        *corpus.make_edge_case_rows(),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(strained, rows), "length", "task", "ids"
    )
    packed = pack_documents(
        input_df, tokenizer_path, 1, max_length=64, batch_tokens=128
    )
    packed = packed.orderBy("sequence_id").collect()

    expected = expected_pieces(tokenizer_path, rows, 64)
    assert corpus.sort_rows(row[:5] for row in packed) == corpus.sort_rows(expected)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    batch_keys = [(-row.length, row.batch) for row in packed]
    assert batch_keys == sorted(batch_keys)
    batch_sizes = Counter((row.length, row.batch) for row in packed)
    assert all(
        size * length == 128
        for (length, batch), size in batch_sizes.items()
        if (length, batch + 1) in batch_sizes
    )


def test_encoder_fast_paths_match_reference_tokenizer():
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    encode = packing._build_encoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x600)),
        *string.printable * 9,
        *[" ", "'s", "<|endoftext|>"] * 99,
    ]
    text = "".join(rng.choices(fragments, k=100_000))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert array("I", encode(text.encode())).tolist() == expected


def test_tokenizer_is_cached_across_tasks_on_same_worker(monkeypatch):
    tokenizer_json = Path(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    ).read_text(encoding="utf-8")
    monkeypatch.setattr(packing, "Tokenizer", Mock(wraps=Tokenizer))
    batch = pa.record_batch({"doc_id": [1], "text": [corpus.generate_text(1, 50)]})
    first, second, third = (
        list(packing._tokenize_and_chunk(tokenizer_json, 1, 64, [batch])) for _ in "abc"
    )
    assert first == second == third
    assert packing.Tokenizer.from_str.call_count <= 1


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.build_training_sequences(corpus.make_documents(spark, [])).collect()
        == []
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ConfigurationError):
        pack_documents(corpus.make_documents(spark, []), "unused", 1, max_length=1000)


def test_query_returns_checksum_for_each_chunk(spark, tiny):
    rows = (
        queries.read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    chunks = expected_pieces(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER), rows, 2048
    )
    expected = [(*chunk[:4], zlib.crc32(chunk[4]), 0) for chunk in chunks]
    actual_df = queries.packed_sequences(spark, tiny).select(
        "doc_id", "doc_tokens", "start", "length", "ids_crc32", "offset"
    )
    assert corpus.sort_rows(actual_df.collect()) == corpus.sort_rows(expected)
