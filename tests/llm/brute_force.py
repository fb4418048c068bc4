"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable

import numpy as np
import xxhash


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def deduplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, original word count, words left after deduplication) for each row."""
    documents = [
        (math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(documents):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for row, (doc_id, words) in zip(rows, documents):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_id_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        results.append(
            (
                row[0],
                len(words),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def simhash(text: str | None) -> int:
    words = [word.lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def pairwise_cosine_similarities(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    """Return the valid vectors' sorted IDs and cosine similarity matrix, with a -inf diagonal."""
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector and any(vector)
        if all(map(math.isfinite, vector))
    }
    ids = sorted(valid_vectors)
    points = np.array([valid_vectors[vec_id] for vec_id in ids])
    norms = np.sqrt((points * points).sum(axis=1))
    similarities = np.array(
        [(points * point).sum(axis=1) for point in points]
    ) / np.outer(norms, norms)
    np.fill_diagonal(similarities, -np.inf)
    return ids, similarities
