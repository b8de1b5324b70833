"""The numpy steps that run inside tasks, on one Arrow batch or one tile of vectors at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


def extract_ids_and_vectors(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``id`` column, and the ``vector`` column as a matrix with NaN for nulls."""
    values = pc.list_flatten(rows["vector"]).to_numpy(zero_copy_only=False)
    return rows["id"].to_numpy(), values.reshape(rows.num_rows, width)


def find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> pa.Table:
    """For each query, the ``count`` other vectors with the largest dot product; ties go to the smaller id."""
    by_id = np.argsort(ids)
    ids, vectors = ids[by_id], vectors[by_id]
    # Without the rounding, the last bit would depend on the shape of the tile and could break a true tie.
    scores = np.round(queries @ vectors.T, 12)
    scores[query_ids[:, None] == ids] = -np.inf
    best = np.empty((len(queries), count), int)
    similarity = np.empty((len(queries), count))
    each_query = np.arange(len(queries))
    for rank in range(count):
        best[:, rank] = scores.argmax(axis=1)
        similarity[:, rank] = scores[each_query, best[:, rank]]
        scores[each_query, best[:, rank]] = -np.inf
    found = np.isfinite(similarity)
    owners = np.broadcast_to(query_ids[:, None], best.shape)
    return pa.table(
        {
            "id": owners[found],
            "neighbor_id": ids[best][found],
            "similarity": similarity[found],
        }
    )


def correlation_mask(
    left: np.ndarray, right: np.ndarray, threshold: float, min_shared: int
) -> np.ndarray:
    """Whether two rows share ``min_shared`` values whose Pearson correlation, to nine places, reaches ``threshold``."""
    left_known = (~np.isnan(left)).astype(float)
    right_known = (~np.isnan(right)).astype(float)
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    shared = left_known @ right_known.T
    sum_x, sum_y = x @ right_known.T, left_known @ y.T
    square_x = shared * ((x * x) @ right_known.T)
    square_y = shared * (left_known @ (y * y).T)
    spread_x = square_x - sum_x**2
    spread_y = square_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (shared * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            spread_x * spread_y
        )

    # Where a side is nearly constant over the shared months these sums cancel, so such pairs are done directly.
    eligible = (shared >= min_shared) & (square_x > 0) & (square_y > 0)
    for row, column in zip(
        *np.nonzero(
            eligible & ((spread_x < 1e-4 * square_x) | (spread_y < 1e-4 * square_y))
        )
    ):
        both = ~np.isnan(left[row] + right[column])
        pair = np.stack([left[row, both], right[column, both]])
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return eligible & (np.round(correlation, 9) >= threshold)


def build_spanning_edges(first: np.ndarray, second: np.ndarray) -> pa.Table:
    """At most one edge per node, from ``high`` to ``low``, that connect the same nodes as the given edges."""
    nodes, ends = np.unique(np.concatenate([first, second]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[ends[0]] != root[ends[1]]).any():
        np.minimum.at(root, root[ends].max(axis=0), root[ends].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return pa.table({"high": nodes[is_child], "low": nodes[root][is_child]})
