"""Batched construction and search of a single shard's robust-pruned neighbour graph.

Points are unit vectors. A graph is a matrix with one adjacency list per row, padded with
`NO_NODE`.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm.vectors import get_block_slices

NO_NODE = -1

_DEGREE = 16
# Reverse edges may raise a node's degree to this limit before it is pruned again.
_MAX_DEGREE = 2 * _DEGREE
_ALPHA = 1.2
_NUM_MEDOIDS = 8
_MAX_BATCH_SIZE = 256


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return medoids of well-separated clusters, so searches don't all stall in a dense one."""
    similarities = [points @ points[0]]
    for _ in range(_NUM_MEDOIDS - 1):
        similarities.append(points @ points[np.max(similarities, axis=0).argmin()])
    labels = np.argmax(similarities, axis=0)
    clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    return np.array(
        [rows[(points[rows] @ points[rows].sum(axis=0)).argmax()] for rows in clusters]
    )


def to_padded_matrix(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Group `values` by row index into a padded matrix of `count` rows. `rows` must be sorted."""
    cols = np.arange(len(rows)) - np.searchsorted(rows, rows)
    matrix = np.full((count, cols.max(initial=0) + 1), NO_NODE)
    matrix[rows, cols] = values
    return matrix


def build_graph(points: np.ndarray, beam_width: int) -> np.ndarray:
    """Build the graph in growing batches: search, prune visited nodes, and add reverse edges."""
    graph = np.full((len(points), _MAX_DEGREE), NO_NODE)
    medoids = find_medoids(points)
    graph[medoids, : len(medoids)] = np.where(np.eye(len(medoids)), NO_NODE, medoids)
    pending = np.setdiff1d(np.arange(len(points)), medoids)
    pending = np.random.default_rng(len(points)).permutation(pending)
    size = len(medoids)
    while len(pending):
        batch = pending[:size]
        pending = pending[size:]
        size = min(2 * size, _MAX_BATCH_SIZE)
        start_nodes = np.tile(medoids, (len(batch), 1))
        visited = greedy_search(points, graph, points[batch], start_nodes, beam_width)
        graph[batch, :_DEGREE] = robust_prune(points, batch, visited)
        _add_reverse_edges(points, graph, batch)
    return graph


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray
) -> None:
    rows, cols = np.nonzero(graph[batch] != NO_NODE)
    sources = batch[rows]
    targets, target_idx = np.unique(graph[sources, cols], return_inverse=True)
    order = np.lexsort(
        (-(points[sources] * points[targets[target_idx]]).sum(axis=1), target_idx)
    )
    incoming = to_padded_matrix(target_idx[order], sources[order], len(targets))[
        :, :_MAX_DEGREE
    ]
    merged = -np.sort(-np.hstack([graph[targets], incoming]), axis=1)
    graph[targets] = merged[:, :_MAX_DEGREE]
    overflow = merged[:, _MAX_DEGREE] != NO_NODE
    graph[targets[overflow], _DEGREE:] = NO_NODE
    graph[targets[overflow], :_DEGREE] = robust_prune(
        points, targets[overflow], merged[overflow]
    )


def _compute_similarities(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    similarities = np.einsum("qnd,qd->qn", points.take(nodes, axis=0), queries)
    return np.where(nodes == NO_NODE, -np.inf, similarities)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those much closer to that one."""
    kept = np.full((len(nodes), _DEGREE), NO_NODE)
    rows = np.arange(len(nodes))
    candidate_vecs = points.take(candidates, axis=0)
    # Between unit vectors, 1 - cosine is half the squared distance.
    dists = 1 - _compute_similarities(points, points[nodes], candidates)
    for col in range(_DEGREE):
        nearest = dists.argmin(axis=1)
        kept[:, col] = np.where(
            dists[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        dists_to_kept = 1 - np.einsum(
            "qnd,qd->qn", candidate_vecs, candidate_vecs[rows, nearest]
        )
        dists[_ALPHA**2 * dists_to_kept <= dists] = dists[rows, nearest] = np.inf
    return kept


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first beam search and return the nodes visited for each query."""
    seen = np.zeros((len(queries), len(points) + 1), bool)
    nodes = np.full((len(queries), beam_width), NO_NODE)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    active = np.arange(len(queries))
    candidates = start_nodes
    visited = []
    while len(active):
        candidates = np.where(seen[active[:, None], candidates], NO_NODE, candidates)
        seen[active[:, None], candidates] = True
        nodes = np.hstack([nodes, candidates])
        scores = np.hstack(
            [scores, _compute_similarities(points, queries[active], candidates)]
        )
        rows = np.arange(len(active))
        top_idx = (
            rows[:, None],
            np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:],
        )
        nodes, scores = nodes[top_idx], scores[top_idx]

        # Visited nodes are masked with NO_NODE but keep their scores, so they stay in the beam.
        next_idx = rows, np.where(nodes == NO_NODE, -np.inf, scores).argmax(axis=1)
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active] = current = nodes[next_idx]
        nodes[next_idx] = NO_NODE
        is_active = current != NO_NODE
        active = active[is_active]
        nodes = nodes[is_active]
        scores = scores[is_active]
        candidates = graph[current[is_active]]
    return np.column_stack(visited)


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seed_nodes: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-point mask of the matches found with cosine similarity >= `threshold`.

    A greedy search starts from the medoids and the query's `seed_nodes`. Its matches are then
    expanded breadth-first, treating edges as undirected, until no new matches are found.
    """
    adjacency = np.zeros((len(points), len(points) + 1), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    adjacency = adjacency[:, :-1] | adjacency[:, :-1].T
    medoids = find_medoids(points)
    seed_nodes = np.where(np.isin(seed_nodes, medoids), NO_NODE, seed_nodes)
    start_nodes = np.hstack([np.tile(medoids, (len(queries), 1)), seed_nodes])

    matches = np.zeros((len(queries), len(points)), bool)
    for block in get_block_slices(len(queries)):
        block_queries = queries[block]
        hits = matches[block]
        visited = greedy_search(
            points, graph, block_queries, start_nodes[block], beam_width
        )
        rows, cols = np.nonzero(
            _compute_similarities(points, block_queries, visited) >= threshold
        )
        hits[rows, visited[rows, cols]] = True
        frontier = hits.copy()
        while frontier.any():
            rows = np.flatnonzero(frontier.any(axis=1))
            nodes = np.flatnonzero(frontier.any(axis=0))
            edge_counts = frontier[rows][:, nodes].astype(np.float32) @ adjacency[
                nodes
            ].astype(np.float32)
            reached = (edge_counts > 0) & ~hits[rows]
            nodes = np.flatnonzero(reached.any(axis=0))
            in_range = block_queries[rows] @ points[nodes].T >= threshold
            frontier[:] = False
            frontier[np.ix_(rows, nodes)] = reached[:, nodes] & in_range
            hits |= frontier
    return matches
