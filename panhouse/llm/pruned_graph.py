"""Per-shard approximate nearest neighbour graph, built with greedy search and robust pruning.

Follows Subramanya et al., "DiskANN" (2019). Points are inserted in batches of increasing size, and
all searches in a batch run in lockstep so that they can be vectorised. Neighbours are ranked by
maximum inner product; pruning uses distances between unit-normalised vectors.
"""

import numpy as np

NO_NODE = -1

_BATCH = 256
_ENTRY_POINTS = 32


def prepare_points(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, scaled by a common factor so inner products cannot overflow."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def prepare_queries(vectors: np.ndarray) -> np.ndarray:
    """Scale each query vector and convert it to float32. Scaling does not affect its ranking."""
    return (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)


def _normalise_vectors(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=-1, keepdims=True)
    return points / np.maximum(norms, np.finfo(points.dtype).tiny)


def _search_batch(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    num_points = len(points)
    # NO_NODE indexes the extra last column, which is always marked as visited.
    visited = np.zeros((len(queries), num_points + 1), bool)
    visited[:, NO_NODE] = True
    beams = np.full((len(queries), beam_width), NO_NODE, np.int32)
    nodes, scores = beams.copy(), np.full(beams.shape, -np.inf, np.float32)
    frontier_scores, active = scores.copy(), np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(num_points, _ENTRY_POINTS), dtype=np.int32), (len(queries), 1)
    )
    while len(active):
        candidate_scores = (points.take(candidates, axis=0) @ queries[active, :, None])[
            ..., 0
        ]
        flat_indices = active[:, None] * (num_points + 1) + candidates % (
            num_points + 1
        )
        candidate_scores[visited.take(flat_indices)] = -np.inf
        visited.put(flat_indices, True)
        merged_scores = np.hstack([scores, candidate_scores])
        top_indices = np.argpartition(merged_scores, -beam_width, axis=1)[
            :, -beam_width:
        ]
        top_indices += np.arange(len(active))[:, None] * merged_scores.shape[1]
        nodes, scores = np.hstack([nodes, candidates]).take(
            top_indices
        ), merged_scores.take(top_indices)
        frontier_scores = np.hstack([frontier_scores, candidate_scores]).take(
            top_indices
        )

        rows = np.arange(len(active))
        nearest = frontier_scores.argmax(axis=1)
        still_active = frontier_scores[rows, nearest] > -np.inf
        frontier_scores[rows, nearest] = -np.inf
        candidates = edges[nodes[rows, nearest]]
        if not still_active.all():
            beams[active[~still_active]] = np.where(scores > -np.inf, nodes, NO_NODE)[
                ~still_active
            ]
            active, nodes, scores, frontier_scores, candidates = (
                array[still_active]
                for array in (active, nodes, scores, frontier_scores, candidates)
            )
    return beams


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found per query, unordered and padded with NO_NODE.

    Each search uses the first nodes as entry points and repeatedly expands the nearest unexpanded
    node in its beam until none remain.
    """
    batches = np.split(queries, range(_BATCH, len(queries), _BATCH))
    return np.vstack(
        [_search_batch(points, edges, batch, beam_width) for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours for each node from its candidates, nearest first.

    A candidate is pruned if an already selected neighbour is `alpha` times closer to it than the
    node is. This diversifies edge directions, and `alpha` above 1 retains some long-range edges.
    """
    candidates = np.sort(candidates, axis=1)
    is_duplicate = np.diff(candidates, axis=1, prepend=NO_NODE) == 0
    candidate_vectors, rows = points.take(candidates, axis=0), np.arange(len(nodes))

    scores = (candidate_vectors @ points[nodes, :, None])[..., 0]
    scores[is_duplicate | (candidates == nodes[:, None])] = -np.inf
    candidate_vectors = _normalise_vectors(candidate_vectors)

    def cosine_distances(origins: np.ndarray) -> np.ndarray:
        return 1 - (candidate_vectors @ origins[:, :, None])[..., 0]

    node_distances = cosine_distances(_normalise_vectors(points[nodes]))
    neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
    for slot in range(degree):
        nearest = scores.argmax(axis=1)
        has_candidate = scores[rows, nearest] > -np.inf
        if not has_candidate.any():
            break
        neighbours[has_candidate, slot] = candidates[rows, nearest][has_candidate]
        scores[
            alpha**2 * cosine_distances(candidate_vectors[rows, nearest])
            <= node_distances
        ] = -np.inf
        scores[rows, nearest] = -np.inf
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add reverse edges to the new nodes in place, pruning any adjacency lists that overflow."""
    sources, slots = np.nonzero(edges[nodes] != NO_NODE)
    targets = edges[nodes[sources], slots]
    order = np.argsort(targets, kind="stable")
    targets, first_indices, rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    columns = np.arange(len(rows)) - first_indices[rows]
    incoming = np.full((len(targets), columns.max(initial=0) + 1), NO_NODE, np.int32)
    incoming[rows, columns] = nodes[sources[order]]
    merged = -np.sort(-np.hstack([edges[targets], incoming]), axis=1)
    edges[targets] = merged[:, : edges.shape[1]]
    overflow_rows = np.flatnonzero(merged[:, edges.shape[1]] != NO_NODE)
    for batch in np.split(overflow_rows, range(_BATCH, len(overflow_rows), _BATCH)):
        edges[targets[batch]] = NO_NODE
        edges[targets[batch], :degree] = robust_prune(
            points, targets[batch], merged[batch], degree, alpha
        )


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build each point's adjacency list, padded with NO_NODE. Points should be in random order.

    Pruning keeps up to `degree` edges, and a list may grow to 1.5 times that before it is pruned
    again. An extra edge from each point to the next keeps the graph strongly connected.
    """
    num_points = len(points)
    edges = np.full((num_points, degree + degree // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 8 + 1, _BATCH), num_points),
            dtype=np.int32,
        )
        candidates = beam_search(
            points[:num_inserted], edges[:num_inserted], points[nodes], beam_width
        )
        edges[nodes, :degree] = robust_prune(points, nodes, candidates, degree, alpha)
        _add_reverse_edges(points, edges, nodes, degree, alpha)
        num_inserted += len(nodes)
    next_nodes = np.roll(np.arange(num_points, dtype=np.int32), -1)[:, None]
    return np.hstack([np.where(edges == next_nodes, NO_NODE, edges), next_nodes])
