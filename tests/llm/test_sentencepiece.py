from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderloom.errors import ConfigurationError
from orderloom.llm import piece_lattice, queries
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.token_counts import count_tokens
from tests.llm import corpus


def write_model(model_dir, model_type, scores):
    """Write a synthetic, untrained model with the given piece scores and no byte fallback."""
    proto = ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    (model_dir / "made_up.model").write_bytes(proto.SerializeToString())
    return str(model_dir / "made_up.model")


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model_path(request, tmp_path_factory):
    if request.param == "bpe":
        return queries.get_tokenizer_path(queries.PIECE_MODEL)
    rng = random.Random(0)
    text = corpus.generate_text(0, 300).replace(" ", "▁")
    pieces = {
        text[i : i + size] for i in range(len(text)) for size in (1, rng.randint(2, 6))
    }
    # Integer scores avoid rounding errors and produce many tied lattice paths.
    scores = {
        piece: -rng.randint(2, 9) for piece in sorted(pieces) if "▁" not in piece[1:]
    }
    return write_model(tmp_path_factory.mktemp("unigram"), TrainerSpec.UNIGRAM, scores)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    alphabets = ["ab ", "e.-=* ", "theinrs ", "  \r\n;)}", "абвост "]
    random_texts = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in alphabets
        for _ in range(8)
    ]
    char_runs = [" ".join(char * n for n in range(1, 40)) for char in "a.-=o "]
    texts = [
        corpus.generate_text(n, 150, language)
        for n, language in enumerate(corpus.SYLLABLES)
    ]
    return [
        *enumerate([*random_texts, *char_runs, *texts]),
        *corpus.make_edge_case_rows(),
    ]


def test_encode_and_decode_match_sentencepiece(strained, model_path, rows):
    model = PieceModel.load(model_path)
    reference = SentencePieceProcessor(model_file=model_path)
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(strained, rows), "ids", "shard", "word"
    )
    encoded_df = piece_lattice.encode(
        input_df, model, common_words=200, shard_bytes=50_000
    )
    expected_ids = [reference.encode(text or "") for _, text in rows]
    round_trips = zip(rows, expected_ids, map(reference.decode, expected_ids))
    expected = [
        (doc_id, ids, decoded == (text or ""), decoded)
        for (doc_id, text), ids, decoded in round_trips
    ]
    actual = piece_lattice.decode(encoded_df, model).collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_encodes_duplicate_rows_across_shards(spark):
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    rows = [*[(5, corpus.generate_text(5, 40))] * 300, (6, corpus.generate_text(6, 40))]
    encoded_df = piece_lattice.encode(
        corpus.make_documents(spark, rows), PieceModel.load(path), 10, 5000
    )
    reference = SentencePieceProcessor(model_file=path)
    expected = [(doc_id, reference.encode(text), True) for doc_id, text in rows]
    assert corpus.sort_rows(encoded_df.collect()) == corpus.sort_rows(expected)


def test_token_counts_match_sentencepiece(spark, model_path, rows):
    reference = SentencePieceProcessor(model_file=model_path)
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows), "n_tokens", "record"
    )
    counts_df = count_tokens(input_df, PieceModel.load(model_path))
    expected = [
        (doc_id, len(reference.encode(text or "")), "mine") for doc_id, text in rows
    ]
    actual = counts_df.select("doc_id", "n_tokens", "record").collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


@pytest.mark.parametrize("blanks", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, blanks):
    model = PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL))
    input_df = corpus.make_documents(spark, blanks)
    assert [row.ids for row in piece_lattice.encode(input_df, model).collect()] == [
        []
    ] * len(blanks)
    assert [row.n_tokens for row in count_tokens(input_df, model).collect()] == [
        0
    ] * len(blanks)


def test_edge_case_ids_decode_to_empty_text_or_placeholders(spark):
    model = PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL))
    token_ids = [None, [], [1, 2], [None], [-4], [99_999], [3 + 0xFF]]
    input_df = corpus.make_frame(
        spark, enumerate(token_ids), doc_id=pa.int64(), ids=pa.list_(pa.int32())
    )
    decoded = piece_lattice.decode(input_df, model).orderBy("doc_id").collect()
    assert [row.decoded.strip() for row in decoded] == ["", "", "", "⁇", "⁇", "⁇", "�"]


def test_rejects_out_of_order_bpe_merges(tmp_path):
    scores = {"abc": -1, "ab": -2, "a": -3, "b": -4, "c": -5}
    with pytest.raises(ConfigurationError, match="abc"):
        PieceModel.load(write_model(tmp_path, TrainerSpec.BPE, scores))


def test_queries_match_sentencepiece(spark, tiny):
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    rows = queries.read_table(spark, tiny, "documents").collect()
    expected = {row.doc_id: reference.encode(row.text) for row in rows}
    encoded = queries.sentencepiece_round_trip(spark, tiny).collect()
    assert {row.doc_id: row.ids for row in encoded} == expected
    assert all(row.round_trip for row in encoded)
    counts = queries.document_token_counts(spark, tiny).collect()
    assert {row.doc_id: row.n_tokens for row in counts} == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
