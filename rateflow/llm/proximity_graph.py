"""Build and search a robust-pruned flat graph over one shard of unit vectors (Subramanya et al., "DiskANN", 2019).

A graph is a matrix with one row of neighbours per node, padded with self-loops. Searches process a batch of queries in
lockstep, and only compare a query with the neighbours of nodes that it has visited.
"""

from dataclasses import dataclass

import numpy as np

from rateflow.llm.arrays import bounded_slices, concatenate_ranges
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

QUERY_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 1 << 14
EDGE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Maximum out-degree ``degree``, search width ``beam`` and pruning factor ``alpha`` (above 1 keeps longer edges)."""

    degree: int = 16
    beam: int = 16
    alpha: float = 1.2


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to all vectors."""
    return int((vectors @ vectors.sum(axis=0)).argmax())


def pair_similarities(
    vectors: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, using the dtype of ``vectors``."""
    similarities = np.empty(len(left_indices), vectors.dtype)
    for start in range(0, len(left_indices), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        similarities[batch] = np.einsum(
            "pd,pd->p", vectors[left_indices[batch]], vectors[right_indices[batch]]
        )
    return similarities


def build_adjacency(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph of ``n_nodes`` nodes from an edge list, preserving the order of each node's edges."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    column = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.repeat(np.arange(n_nodes)[:, None], column.max(initial=0) + 1, axis=1)
    graph[sources, column] = targets
    return graph


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph by inserting ``vectors`` in batches of doubling size, then reinserting them all.

    ``vectors`` should be in random order. The second pass links neighbours that were missed because they were inserted
    in the same batch.
    """
    n_nodes = len(vectors)
    entry_points = np.array([find_medoid(vectors)])
    graph = np.repeat(np.arange(n_nodes)[:, None], settings.degree, axis=1)
    fixed_splits = list(range(QUERY_BATCH_SIZE, n_nodes, QUERY_BATCH_SIZE))
    doubling_splits = [
        2**power for power in range((min(n_nodes, QUERY_BATCH_SIZE) - 1).bit_length())
    ]
    for batch in [
        *np.split(np.arange(n_nodes), doubling_splits + fixed_splits),
        *np.split(np.arange(n_nodes), fixed_splits),
    ]:
        _, visited = greedy_search(
            vectors, graph, batch, np.tile(entry_points, (len(batch), 1)), settings.beam
        )
        graph[batch] = robust_prune(
            vectors, batch, np.hstack([visited, graph[batch]]), settings
        )

        sources = np.tile(batch, settings.degree)
        targets = graph[batch].T.ravel()
        neighbours = np.unique(targets)
        incoming = build_adjacency(n_nodes, targets, sources)[
            neighbours, : settings.degree
        ]
        graph[neighbours] = robust_prune(
            vectors, neighbours, np.hstack([graph[neighbours], incoming]), settings
        )
    return graph


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's nearest ``candidates``, pruning those ``alpha`` times closer to an already selected one."""
    candidates = np.sort(candidates, axis=1)
    is_valid = (np.diff(candidates, axis=1, prepend=-1) != 0) & (
        candidates != nodes[:, None]
    )
    # For unit vectors, 1 - similarity is half the squared Euclidean distance.
    distances = np.where(
        is_valid,
        1 - np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes]),
        np.inf,
    )
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)

    points = vectors[candidates]
    occludes = (
        settings.alpha**2 * (1 - points @ points.transpose(0, 2, 1))
        <= distances[:, None, :]
    )
    is_selected = np.isfinite(distances)
    for column in range(candidates.shape[1]):
        is_selected[:, column + 1 :] &= ~(
            is_selected[:, column, None] & occludes[:, column, column + 1 :]
        )
    top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, : settings.degree]
    return np.take_along_axis(
        np.where(is_selected, candidates, nodes[:, None]), top_indices, 1
    )


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search for each query, starting from its row of ``entry_points``.

    The most similar unexpanded node is expanded until all of the top ``beam`` nodes have been. Returns the
    query-by-node similarity matrix (-inf for pairs never compared) and the nodes expanded for each query.
    """
    similarities = np.full((len(queries), len(vectors)), -np.inf, vectors.dtype)
    beam_nodes = np.zeros((len(queries), beam), np.int64)
    scores = np.full(beam_nodes.shape, -np.inf, vectors.dtype)
    is_open = np.zeros(beam_nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = entry_points
    expanded = []
    while len(active):
        candidate_scores = np.einsum(
            "qnd,qd->qn", vectors[candidates], vectors[queries[active]]
        )
        is_new = np.isinf(similarities[active[:, None], candidates])
        similarities[active[:, None], candidates] = candidate_scores
        candidate_scores[~is_new] = -np.inf
        order = np.argsort(
            -np.hstack([scores[active], candidate_scores]), axis=1, kind="stable"
        )[:, :beam]
        for state, new_values in (
            (beam_nodes, candidates),
            (scores, candidate_scores),
            (is_open, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), order, 1
            )

        active = active[is_open[active].any(axis=1)]
        nearest = is_open[active].argmax(axis=1)
        is_open[active, nearest] = False
        expanded.append(queries.copy())
        expanded[-1][active] = beam_nodes[active, nearest]
        candidates = graph[beam_nodes[active, nearest]]
    return similarities, np.column_stack(expanded)


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, node) pairs found with a similarity of at least ``threshold``.

    After `greedy_search`, every node in range is expanded, regardless of the beam width. Edges are traversed in both
    directions here: near-duplicates all point to their original, whose degree limit lets it link back to only a few.
    """
    similarities, _ = greedy_search(vectors, graph, queries, entry_points, beam)
    n_nodes = len(graph)
    node_ids = np.arange(len(graph))[:, None]
    sources, neighbours = np.divmod(
        np.unique([node_ids * n_nodes + graph, graph * n_nodes + node_ids]), n_nodes
    )
    starts = np.searchsorted(sources, node_ids.ravel())
    degrees = np.bincount(sources)

    rows, nodes = np.nonzero(similarities >= threshold)
    while len(rows):
        is_candidate = np.zeros(similarities.shape, bool)
        for batch in bounded_slices(degrees[nodes], EDGE_BATCH_SIZE):
            counts = degrees[nodes[batch]]
            is_candidate[
                np.repeat(rows[batch], counts),
                neighbours[concatenate_ranges(starts[nodes[batch]], counts)],
            ] = True
        rows, nodes = np.nonzero(is_candidate & np.isinf(similarities))
        similarities[rows, nodes] = scores = pair_similarities(
            vectors, queries[rows], nodes
        )
        rows = rows[scores >= threshold]
        nodes = nodes[scores >= threshold]
    rows, nodes = np.nonzero(similarities >= threshold)
    return queries[rows], nodes
