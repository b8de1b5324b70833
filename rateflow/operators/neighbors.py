"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index of k-means cells.

Each vector is indexed in one cell and probes the cells nearest to it. The number of probes is adaptive: it doubles
until the neighbours converge.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF, fits_broadcast
from rateflow.operators.matrices import find_top_k_matches, extract_ids_and_vectors
from rateflow.operators.tiles import TILE_SIDE, apply_to_tiles
from rateflow.session import register_pickle_by_value
from rateflow.storage.parquet import no_rows
from rateflow.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

KMEANS_ROUNDS = 4

_MATCHES_SCHEMA = "id bigint, neighbor_id bigint, similarity double"


def nearest_neighbors(
    vectors: DataFrame,
    k: int,
    cells: int | None = None,
    probes: int = 4,
    tolerance: float = 0.05,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find ``k`` neighbours for each ``id`` and unit ``vector``, with ``rank_no`` by descending cosine ``similarity``.

    The index is trained on all vectors. Its number of ``cells`` defaults to the square root of the vector count.
    The search starts with ``probes`` cells per vector. It stops when every vector has all its neighbours and the
    fraction replaced by the last doubling is at most ``tolerance``.
    """
    vectors, num_vectors, dim = materialize_with_metrics(
        vectors, F.count("*"), F.max(F.size("vector"))
    )
    neighbors = no_rows(vectors.sparkSession, f"{_MATCHES_SCHEMA}, rank_no int")
    if num_vectors < 2:
        return neighbors
    centroids = _train_centroids(vectors, cells or math.isqrt(num_vectors), dim)
    # Among duplicate vectors only the smallest ids can win a tie, so the others need not be indexed.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.sha2(F.to_json("vector"), 256)).orderBy("id")
    )
    searchable = (
        vectors.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    indexed = materialize(_assign_to_cells(searchable, centroids, slice(0, 1)))

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return find_top_k_matches(
            *extract_ids_and_vectors(queries, dim),
            *extract_ids_and_vectors(candidates, dim),
            k,
        )

    cell_ranks, converged = slice(0, probes), False
    while cell_ranks.start < len(centroids) and not converged:
        queries = materialize(_assign_to_cells(vectors, centroids, cell_ranks))
        matches = apply_to_tiles(
            queries, indexed, search_tile, _MATCHES_SCHEMA, tile_side=tile_side
        )
        merged = neighbors.unionByName(
            matches.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        ranked, num_rows, num_new = materialize_with_metrics(
            _top_k_matches(merged, k), F.count("*"), F.count("is_new")
        )
        logger.info(
            "With %d probes, %d of %d neighbours are new",
            cell_ranks.stop,
            num_new,
            num_rows,
        )
        converged = (
            num_rows == num_vectors * min(k, num_vectors - 1)
            and num_new <= tolerance * num_rows
        )
        neighbors = ranked.drop("is_new")
        cell_ranks = slice(cell_ranks.stop, 2 * cell_ranks.stop)
    return neighbors


def _train_centroids(vectors: DataFrame, cells: int, dim: int) -> np.ndarray:
    """Run spherical k-means on all vectors, seeded with up to ``cells`` distinct vectors."""
    if not fits_broadcast(vectors.sparkSession, cells * dim * np.dtype(float).itemsize):
        raise ValueError(
            f"Every task needs the centres of all {cells} cells; use fewer or raise {MAX_BROADCAST_BYTES_CONF}"
        )
    seeds = (
        vectors.groupBy("vector")
        .agg(F.min("id").alias("id"))
        .orderBy(F.xxhash64("id"))
        .limit(cells)
    )
    _, centroids = extract_ids_and_vectors(seeds.toArrow(), dim)
    for _ in range(KMEANS_ROUNDS):
        components = _assign_to_cells(vectors, centroids, slice(0, 1)).select(
            "group", F.posexplode("vector")
        )
        totals = components.groupBy("group", "pos").sum("col").toArrow()
        cell, position, total = (column.to_numpy() for column in totals.columns)
        centroids = centroids.copy()
        centroids[cell, position] = total
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def _assign_to_cells(
    vectors: DataFrame, centroids: np.ndarray, cell_ranks: slice
) -> DataFrame:
    """Rank the cells for each vector, nearest first, and emit one row per cell (``group``) in ``cell_ranks``."""
    chunk_size = max(1, TILE_SIDE**2 // len(centroids))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                similarities = (
                    extract_ids_and_vectors(chunk, centroids.shape[1])[1] @ centroids.T
                )
                cell_ids = np.argsort(-similarities, axis=1, kind="stable")[
                    :, cell_ranks
                ]
                yield chunk.append_column("cells", pa.array(list(cell_ids)))

    assigned = vectors.mapInArrow(
        assign_batches, "id bigint, vector array<double>, cells array<bigint>"
    )
    return assigned.select("id", "vector", F.explode("cells").alias("group"))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbor_id")
    )
    return matches.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)
