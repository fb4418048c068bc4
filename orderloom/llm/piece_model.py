"""Parse a SentencePiece model file into lookup tables of pieces, merge rules and split points.

Both model types segment a word by finding the best path through its piece lattice. For unigram
models, that is the path with the highest total score. For BPE models, all scores are 0 and most
transitions are disallowed. A piece forms at the end of a prefix if and only if its left half, at
the end of the shorter prefix, is still unmerged when the piece's merge rank is reached. This
depends only on the shorter prefix's last piece. The longest piece that forms is selected.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderloom.errors import ConfigurationError
from orderloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    to_list_array,
)

WORD_START = "▁"

# Longer runs with no split point, such as a repeated letter, fall back to the native encoder.
_MAX_WORD_LENGTH = 100

_CHARACTER_GROUPS = 1024
_CHARACTERS_PER_BATCH = 1 << 16
_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded words. Text t is `words[kinds[i]]`, `bounds[t] <= i < bounds[t + 1]`."""

    words: pa.Array
    kinds: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Model lookup tables. `pieces` maps each usable piece to the id that indexes the arrays.

    A transition using a piece is checked against the best path ending `reaches[id]` characters
    before the piece's end. It is allowed if the `places` entry of that path's last piece is in the
    half-open range [`lows[id]`, `highs[id]`).
    """

    definition: bytes
    pieces: dict[str, int]
    scores: np.ndarray
    places: np.ndarray
    reaches: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    character_groups: np.ndarray
    adjoining: np.ndarray

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a unigram or BPE model. Models with user-defined or unused pieces are rejected."""
        return _parse_model(Path(path).read_bytes())

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Normalise the texts and split between characters that are never adjacent in a piece.

        No piece spans such a boundary, so the words can be encoded independently. A run of
        out-of-vocabulary characters becomes a separate word.
        """
        normalised = list(
            map(_load_processor(self.definition).normalize, texts.to_pylist())
        )
        text_offsets = sizes_to_offsets(np.fromiter(map(len, normalised), np.int64))
        joined = "".join(normalised)
        splits = np.ones(len(joined) + 1, bool)
        for start in range(1, len(joined), _CHARACTERS_PER_BATCH):
            code_points = to_code_points(
                joined[start - 1 : start + _CHARACTERS_PER_BATCH]
            )
            groups = self.character_groups.take(code_points)
            pairs = groups[:-1] * _CHARACTER_GROUPS + groups[1:]
            splits[start : start + len(pairs)] = ~self.adjoining.take(pairs)
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)

        data = np.frombuffer(joined.encode(), np.uint8)
        continuations = np.flatnonzero(data >> 6 == 0b10)
        extra_bytes = np.searchsorted(
            continuations - np.arange(len(continuations)), splits, "right"
        )
        words = (
            to_binary_array(data, splits + extra_bytes)
            .view(pa.string())
            .dictionary_encode()
        )
        word_offsets = np.searchsorted(splits, text_offsets)
        return PreTokens(words.dictionary, words.indices.to_numpy(), word_offsets)

    def is_regular(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that have a lattice: known characters, within the length limit."""
        first_chars = (
            get_string_buffers(pc.utf8_slice_codeunits(words, 0, 1))[0]
            .tobytes()
            .decode()
        )
        in_vocab = self.character_groups[to_code_points(first_chars)] > 0
        return in_vocab & (pc.utf8_length(words).to_numpy() <= _MAX_WORD_LENGTH)

    def irregular_ids(self, words: pa.Array) -> list[list[int]]:
        """Encode words with no lattice natively: byte fallback, the unknown id or overlong runs."""
        encoder = _load_processor(self.definition, normalising=False)
        return [encoder.encode(word) for word in words.to_pylist()]

    def words_of(self, id_lists: pa.Array) -> pa.Array:
        """Reconstruct the pre-token for each list of ids by concatenating its pieces."""
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return pc.binary_join(
            to_list_array(
                _load_piece_strings(self.definition).take(id_lists.flatten()), offsets
            ),
            "",
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        surfaces, unk_id, dummy_prefix = _build_decode_table(self.definition)
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        parts = surfaces.take(np.where((ids >= 0) & (ids < len(surfaces)), ids, unk_id))
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(to_list_array(parts, offsets), b"").to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(texts, pa.string())


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _load_processor(
    definition: bytes, normalising: bool = True
) -> SentencePieceProcessor:
    proto = ModelProto.FromString(definition)
    if not normalising:
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


@cache
def _load_piece_strings(definition: bytes) -> pa.Array:
    return pa.array([row.piece for row in ModelProto.FromString(definition).pieces])


@cache
def _build_decode_table(definition: bytes) -> tuple[pa.Array, int, bytes]:
    """Return the decoded bytes per id, the unknown id, and the dummy prefix added by encoding."""
    proto = ModelProto.FromString(definition)
    special_surfaces = {
        _PieceType.CONTROL: "",
        _PieceType.UNKNOWN: proto.trainer_spec.unk_surface,
    }

    def decode_piece(piece: _PieceType) -> bytes:
        if piece.type == _PieceType.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        return special_surfaces.get(
            piece.type, piece.piece.replace(WORD_START, " ")
        ).encode()

    dummy_prefix = b" " * proto.normalizer_spec.add_dummy_prefix
    return (
        pa.array(map(decode_piece, proto.pieces), pa.binary()),
        _load_processor(definition).unk_id(),
        dummy_prefix,
    )


@cache
def _parse_model(definition: bytes) -> PieceModel:
    proto = ModelProto.FromString(definition)
    model_type = proto.trainer_spec.model_type
    pieces = {
        row.piece: n
        for n, row in enumerate(proto.pieces)
        if row.type == _PieceType.NORMAL
    }
    if (
        model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or any(
            row.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for row in proto.pieces
        )
        or not set("".join(pieces)) <= pieces.keys()
    ):
        raise ConfigurationError(
            "Only plain unigram and BPE SentencePiece models are supported"
        )

    scores = np.array([row.score for row in proto.pieces])
    # Without merge rules, each piece looks back to its own start and accepts any predecessor.
    rules = np.zeros((4, len(scores)), np.int32)
    rules[1], rules[3] = [len(row.piece) for row in proto.pieces], len(scores)
    if model_type == TrainerSpec.BPE:
        merge_rules = _build_merge_rules(
            {piece: -float(scores[n]) for piece, n in pieces.items()}
        )
        pieces = {piece: n for piece, n in pieces.items() if piece in merge_rules}
        rules[:, list(pieces.values())] = np.transpose(
            [merge_rules[piece] for piece in pieces]
        )
        scores[:] = 0
    return PieceModel(definition, pieces, scores, *rules, *_build_split_tables(pieces))


def _build_merge_rules(ranks: dict[str, float]) -> dict[str, tuple[int, int, int, int]]:
    """Return (place, reach, low, high) for each piece reachable by merging in ascending rank order.

    A piece's history lists the merges that built it from its last character. Sorting by history
    gives a contiguous range of the pieces in which a given left half remains the unmerged suffix
    past a given rank.
    """
    merge_pairs = {
        piece: _find_last_merge(piece, ranks) for piece in ranks if len(piece) > 1
    }
    histories = {piece: (piece,) for piece in ranks if len(piece) == 1}
    for piece in sorted(filter(merge_pairs.get, merge_pairs), key=len):
        histories[piece] = (*histories[merge_pairs[piece][1]], -ranks[piece], piece)
    sorted_histories = sorted(histories.values())
    positions = {
        history[-1]: position for position, history in enumerate(sorted_histories)
    }

    def build_rule(piece: str) -> tuple[int, int, int]:
        if piece not in merge_pairs:
            return 1, 0, len(positions)
        left, right = merge_pairs[piece]
        return (
            len(right),
            positions[left],
            bisect_left(sorted_histories, (*histories[left], -ranks[piece])),
        )

    return {
        piece: (position, *build_rule(piece)) for piece, position in positions.items()
    }


def _find_last_merge(piece: str, ranks: dict[str, float]) -> list[str] | None:
    """Return the pair whose merge produces `piece`, or None if the piece is unreachable."""
    parts, previous_rank = list(piece), -np.inf
    while True:
        rank, idx = min(
            (ranks.get(a + b, np.inf), n) for n, (a, b) in enumerate(pairwise(parts))
        )
        if rank == np.inf:
            return None
        if rank < previous_rank:
            raise ConfigurationError(
                f"The BPE piece {piece!r} ranks before one of its parts"
            )
        if len(parts) == 2:
            return parts
        parts[idx : idx + 2], previous_rank = [parts[idx] + parts[idx + 1]], rank


def _build_split_tables(pieces: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's group (0 if unknown) and a mask of group pairs adjacent in a piece.

    Rare characters share groups, which keeps the table small at the cost of a few missed splits.
    """
    alphabet = to_code_points("".join(piece for piece in pieces if len(piece) == 1))
    groups = np.zeros(0x110000, np.int32)
    groups[alphabet] = 1 + np.arange(len(alphabet)) % (_CHARACTER_GROUPS - 1)
    left_groups = groups[to_code_points("".join(piece[:-1] for piece in pieces))]
    right_groups = groups[to_code_points("".join(piece[1:] for piece in pieces))]
    adjacency = np.zeros(_CHARACTER_GROUPS**2, bool)
    adjacency[left_groups * _CHARACTER_GROUPS + right_groups] = adjacency[0] = True
    return groups, adjacency
