"""Split a batch of texts into words, stored as buffer offsets instead of Python strings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    sizes_to_offsets,
    get_string_buffers,
    concat_ranges,
    sum_segments,
    mix64,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word i is `data[starts[i]:ends[i]]`. Text t contains the words from `bounds[t]` up to
    `bounds[t + 1]`. Its bytes start at `text_bounds[t]` and are followed by one added space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        data, text_bounds = get_string_buffers(texts)
        data = np.insert(data, text_bounds[1:], SPACE)
        text_bounds = text_bounds + np.arange(len(text_bounds))
        word_boundaries = np.flatnonzero(np.diff(_is_whitespace(data), prepend=True))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_bounds), text_bounds
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        chunks = mix64(
            chunks
            + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER
            + hashes[word_indices]
        )
        hashes[long_words] = sum_segments(
            chunks.view(np.int64), sizes_to_offsets(chunk_counts)
        ).view(np.uint64)
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every `size`-word window that lies within a single text."""
        end_rows = self.rows[size - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, and their byte offsets."""
        keep_mask = ~_is_whitespace(self.data)
        keep_mask[self.ends] = True
        joined = self.data[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        joined[offsets[1:] - 1] = SPACE
        return joined.tobytes(), offsets


def hash_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete sliding window of `size` words."""
    hashes = word_hashes[: max(len(word_hashes) - size + 1, 0)].copy()
    for offset in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)
