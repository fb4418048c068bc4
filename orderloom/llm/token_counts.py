"""Count SentencePiece tokens with dynamic programming over a prefix trie.

A batch's distinct pre-tokens are inserted into a trie, one level at a time. Each node represents a
prefix. Its forward score (the score of the prefix's best segmentation) is derived from those of
its ancestors, so it is computed once for all words that share the prefix. A word's terminal node
holds its token count, and a document's count is the sum over its words. The trie produces no token
ids, and no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    get_string_buffers,
    concat_ranges,
    to_struct_array,
    sum_segments,
)
from orderloom.llm.piece_model import PieceModel, to_code_points
from orderloom.llm.workers import apply_text_udf, with_struct_fields

_WORDS_PER_TRIE = 20_000


def count_tokens(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add `n_tokens`, the number of model tokens in the full `text`, and `n_pre_tokens`.

    BOS and EOS tokens are not counted. Both counts are 0 for null and empty texts. All rows are
    kept, including duplicates, and result columns overwrite existing columns of the same name.
    """
    counter = _TokenCounter(model)
    counts = apply_text_udf(
        documents.sparkSession, counter, "n_tokens long, n_pre_tokens long"
    )
    return with_struct_fields(documents, counts)


class _TokenCounter:
    """Counts tokens using an automaton with one state per piece prefix (0 is the empty prefix)."""

    def __init__(self, model: PieceModel):
        self.model = model
        prefixes = sorted(
            {piece[:n] for piece in model.pieces for n in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self.steps = pd.Index(
            [
                state_by_prefix[prefix[:-1]] << 32 | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self.piece_at = np.array([model.pieces.get(prefix, -1) for prefix in prefixes])
        self.reaches = np.where(self.piece_at >= 0, model.reaches[self.piece_at], 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self.model.pre_tokenize(texts)
        is_regular = self.model.is_regular(pre_tokens.words)
        counts = np.zeros(len(pre_tokens.words), np.int64)
        counts[~is_regular] = list(
            map(len, self.model.irregular_ids(pre_tokens.words.filter(~is_regular)))
        )
        order = pc.sort_indices(pre_tokens.words).to_numpy()
        order = order[is_regular[order]]
        for start in range(0, len(order), _WORDS_PER_TRIE):
            chunk = order[start : start + _WORDS_PER_TRIE]
            counts[chunk] = self._terminal_counts(pre_tokens.words.take(chunk))
        totals = sum_segments(counts[pre_tokens.kinds], pre_tokens.bounds)
        return to_struct_array(n_tokens=totals, n_pre_tokens=np.diff(pre_tokens.bounds))

    def _terminal_counts(self, words: pa.Array) -> np.ndarray:
        """Build a trie from sorted words and return the token count at each terminal node."""
        code_points = to_code_points(get_string_buffers(words)[0].tobytes().decode())
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        scores = np.zeros(len(code_points) + 1)
        counts, last_piece_ranks, node_at = np.zeros((3, len(scores)), np.int64)
        word_nodes = np.zeros(len(words), np.int64)
        active_words = np.arange(len(words))
        # Each partial match is a piece prefix along the trie path from `start_nodes` to `nodes`.
        nodes = start_nodes = states = np.zeros(1, np.int64)
        model, num_nodes, depth = self.model, 1, 0
        while len(active_words):
            positions = offsets[active_words] + depth
            is_new_node = mark_run_starts(
                word_nodes[active_words], code_points[positions]
            )
            parents = word_nodes[active_words[is_new_node]]
            positions = positions[is_new_node]
            node_at[offsets[active_words] + depth] = word_nodes[active_words] = (
                num_nodes + np.cumsum(is_new_node) - 1
            )
            new_nodes = num_nodes + np.arange(len(parents))

            match_offsets = sizes_to_offsets(np.bincount(nodes - nodes[0]))
            match_starts = match_offsets[parents - nodes[0]]
            match_counts = np.diff(match_offsets)[parents - nodes[0]]
            matches = concat_ranges(match_starts, match_counts)
            nodes = np.repeat(new_nodes, match_counts)
            next_chars = code_points[positions[nodes - num_nodes]]
            states = self.steps.get_indexer(states[matches] << 32 | next_chars) + 1
            valid_matches = np.flatnonzero(states)
            nodes = nodes[valid_matches]
            start_nodes = start_nodes[matches[valid_matches]]
            states = states[valid_matches]

            pieces = self.piece_at[states]
            context_ranks = last_piece_ranks[
                node_at[positions[nodes - num_nodes] - self.reaches[states]]
            ]
            is_allowed = (model.lows[pieces] <= context_ranks) & (
                context_ranks < model.highs[pieces]
            )
            edges = np.flatnonzero((pieces >= 0) & is_allowed)
            forward_scores = scores[start_nodes[edges]] + model.scores[pieces[edges]]
            scores[new_nodes] = np.maximum.reduceat(
                forward_scores, np.flatnonzero(mark_run_starts(nodes[edges]))
            )
            edges = edges[forward_scores == scores[nodes[edges]]]
            best_edges = edges[mark_run_starts(nodes[edges])]
            counts[new_nodes] = counts[start_nodes[best_edges]] + 1
            last_piece_ranks[new_nodes] = model.places[pieces[best_edges]]

            insert_at = np.cumsum(np.bincount(nodes - num_nodes))
            nodes = np.insert(nodes, insert_at, new_nodes)
            start_nodes = np.insert(start_nodes, insert_at, new_nodes)
            states = np.insert(states, insert_at, 0)
            num_nodes = num_nodes + len(new_nodes)
            depth = depth + 1
            active_words = active_words[
                offsets[active_words] + depth < offsets[active_words + 1]
            ]
        return counts[word_nodes]
