"""Partition vectors into overlapping clusters (cells), then into shards that fit in one task.

An oversized cell is split with k-means, and each vector is assigned to its nearest few centroids. At each level, beam
search keeps only a vector's nearest candidate cells, so replication does not grow exponentially with depth.

A cell that does not shrink is a dense cluster of near-duplicates. It is hash-partitioned into blocks, and its core is
marked as a clique: by the triangle inequality, vectors within half the threshold angle of one centroid all match each
other and need not be compared.

Clustering needs only approximate directions, so it shuffles codes quantized to one byte per component.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.arrays import let
from rateflow.operators.joins import Lookup, lookup_join, estimate_row_bytes
from rateflow.session import register_pickle_by_value
from rateflow.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

MAX_CENTRES = 128
KMEANS_ROUNDS = 5
# A cell that retains more than this fraction of its parent's rows is not split again.
STALLED_SPLIT_RATIO = 0.8
# Cell sizes are uneven, so a split targets this fraction of the shard size.
TARGET_FILL_RATIO = 0.7
# Prevents floating-point error from adding a vector to a clique.
_CLIQUE_MARGIN = 1e-9
_MAX_QUANTIZED_VALUE = 127


@dataclass(frozen=True)
class ShardSettings:
    """Cells with more than ``size`` vectors are split, and each vector is assigned to up to ``overlap`` child cells.

    A vector belongs to at most ``beam`` cells per level. Each split fits its centroids on about ``sample`` vectors,
    then assigns all vectors.
    """

    size: int = 1024
    overlap: int = 3
    beam: int = 6
    sample: int = 4096


def normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return ``vectors`` as a float64 matrix of unit rows. They must be finite, non-zero and of equal dimension."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def with_quantized_vectors(nodes: DataFrame) -> DataFrame:
    """Quantize each finite, non-zero ``vector`` to an int8 ``code``, and add a bound on angular error as ``drift``."""
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")
    scaled = let(
        max_abs,
        lambda scale: F.transform(
            "vector", lambda value: value / scale * _MAX_QUANTIZED_VALUE
        ),
    )
    code = F.transform("scaled", lambda value: F.rint(value).cast("tinyint"))
    angular_error = F.asin(
        _l2_norm(F.transform("scaled", lambda value: value - F.rint(value)))
        / _l2_norm(F.col("scaled"))
    )
    return (
        nodes.withColumn("scaled", scaled)
        .withColumns({"code": code, "drift": angular_error})
        .drop("scaled")
    )


def assign_overlapping_shards(
    nodes: DataFrame, threshold: float, settings: ShardSettings
) -> DataFrame:
    """Return one materialized row per node and assigned ``cell``. A shard is one ``block`` of a cell.

    ``nodes`` must come from `with_quantized_vectors` and have a unique ``node``, a random ``order``, and a ``scope``
    within which they are compared. Each output row has the node's ``order``, its nullable ``clique`` and the cell's
    number of ``blocks``, but no code. Blocks numbered ``mixed_blocks`` or higher contain only nodes of a single clique.
    """
    leaves = _build_leaf_cells(nodes, threshold, settings)
    members = materialize(
        leaves.withColumn("clique", F.min("clique").over(Window.partitionBy("node")))
    )

    count, clique = F.col("count"), F.col("clique")
    largest_clique = F.max(F.when(clique.isNotNull(), F.struct(count, clique)))
    clique_size = F.coalesce(largest_clique["count"], F.lit(0))
    block_counts = (
        members.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(
            largest_clique["clique"].alias("main_clique"),
            F.ceil((F.sum(count) - clique_size) / settings.size).alias("mixed_blocks"),
            F.ceil(clique_size / settings.size).alias("clique_blocks"),
        )
    )
    mixed_blocks = F.coalesce("mixed_blocks", F.lit(1))
    clique_blocks = F.coalesce("clique_blocks", F.lit(0))
    block = F.when(
        clique == F.col("main_clique"), mixed_blocks + F.pmod("order", clique_blocks)
    ).otherwise(F.pmod("order", mixed_blocks))
    joined = lookup_join(
        members, block_counts.filter(mixed_blocks + clique_blocks > 1), ["cell"], "left"
    )
    block_columns = [
        block.alias("block"),
        mixed_blocks.alias("mixed_blocks"),
        (mixed_blocks + clique_blocks).alias("blocks"),
    ]
    return joined.select(*members.columns, *block_columns)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda total, value: total + value * value)
    )


def _build_leaf_cells(
    nodes: DataFrame, threshold: float, settings: ShardSettings
) -> DataFrame:
    """Split cells level by level. Only cells that shrink are split again, so depth is logarithmic in the row count."""
    pending = nodes.select(
        "node",
        "order",
        F.col("scope").alias("cell"),
        F.lit(False).alias("is_core"),
        F.lit(math.inf).alias("parent_size"),
    )
    leaves = []
    codes = nodes.select("node", "code", "drift")
    while True:
        is_stalled = F.count("*") > STALLED_SPLIT_RATIO * F.max("parent_size")
        sizes = pending.groupBy("cell").agg(
            F.count("*").alias("size"), is_stalled.alias("is_stuck")
        )
        oversized = sizes.filter(F.col("size") > settings.size)
        oversized, oversized_bytes, num_to_split = materialize_with_metrics(
            oversized,
            F.sum(estimate_row_bytes(oversized)),
            F.count_if(~F.col("is_stuck")),
        )
        with_sizes = lookup_join(
            pending, Lookup(oversized, oversized_bytes), ["cell"], "left"
        )
        clique = F.when(F.col("is_stuck") & F.col("is_core"), F.col("cell")).alias(
            "clique"
        )
        leaves.append(
            with_sizes.filter("size IS NULL OR is_stuck").select(
                "node", "order", "cell", clique
            )
        )
        if not num_to_split:
            return reduce(DataFrame.union, leaves)
        candidates = _split_cells(
            with_sizes.filter("NOT is_stuck").join(codes, "node"), threshold, settings
        )
        pending = materialize(_prune_to_beam(candidates, threshold, settings.beam))


def _prune_to_beam(
    candidates: DataFrame, threshold: float, beam_width: int
) -> DataFrame:
    """Keep each node's ``beam_width`` cells with the nearest centroids, and flag core membership as ``is_core``."""
    similarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "cell")
    )
    is_core = F.col("cosine") >= math.sqrt((1 + threshold) / 2) + _CLIQUE_MARGIN
    top_candidates = candidates.withColumn("nearness", similarity_rank).filter(
        F.col("nearness") <= beam_width
    )
    return top_candidates.select(
        "node", "order", "cell", is_core.alias("is_core"), "parent_size"
    )


def _split_cells(
    members: DataFrame, threshold: float, settings: ShardSettings
) -> DataFrame:
    """Assign each cell's codes to candidate child cells in salted partitions, replicating the centroids to each.

    A candidate's ``cosine`` is a lower bound on the original vector's similarity to the centroid, so cliques stay exact.
    """

    def fit(sample: pa.Table) -> pa.Table:
        num_centroids = math.ceil(
            settings.overlap
            * sample["size"][0].as_py()
            / (TARGET_FILL_RATIO * settings.size)
        )
        centroids = _fit_centroids(
            normalize_vectors(sample.sort_by("order")["code"]),
            min(num_centroids, MAX_CENTRES),
            threshold,
        )
        return (
            sample.select(["cell", "size"])
            .slice(0, 1)
            .append_column("centres", pa.array([centroids.tobytes()]))
        )

    def assign(partition: pa.Table, centroid_table: pa.Table) -> pa.Table:
        row_indices = np.empty(0, np.int64)
        centroid_ids = np.empty(0, np.int64)
        cosines = np.empty(0)
        if len(partition):
            vectors = normalize_vectors(partition["code"])
            centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
                -1, vectors.shape[1]
            )
            row_indices, centroid_ids, cosines = _assign_nearest_centroids(
                vectors @ centroids.T, threshold, settings.overlap
            )
            max_angles = (
                np.arccos(cosines.clip(-1, 1))
                + partition["drift"].to_numpy()[row_indices]
            )
            cosines = np.cos(max_angles.clip(max=math.pi))
        candidates = partition.select(["node", "order", "cell", "size"]).take(
            row_indices
        )
        return candidates.append_column("part", pa.array(centroid_ids)).append_column(
            "cosine", pa.array(cosines)
        )

    num_salts = F.ceil(F.col("size") / settings.size)
    members = members.select(
        "node",
        "order",
        "code",
        "drift",
        "cell",
        "size",
        F.pmod("order", num_salts).alias("portion"),
    )
    sample = members.filter(
        F.pmod(F.xxhash64("order", "cell"), "size") < settings.sample
    )
    centroids = sample.groupBy("cell").applyInArrow(
        fit, "cell string, size bigint, centres binary"
    )
    salted_centroids = centroids.withColumn(
        "portion", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    cogrouped = members.groupBy("cell", "portion").cogroup(
        salted_centroids.groupBy("cell", "portion")
    )
    assigned = cogrouped.applyInArrow(
        assign,
        "node long, order long, cell string, size long, part long, cosine double",
    )
    child_cell = F.concat_ws("/", "cell", "part").alias("cell")
    return assigned.select(
        "node", "order", child_cell, "cosine", F.col("size").alias("parent_size")
    )


def _fit_centroids(
    vectors: np.ndarray, num_centroids: int, threshold: float
) -> np.ndarray:
    """Run spherical k-means, deduplicating centroids at ``threshold`` to avoid splitting near-duplicate clusters."""
    centroids = _deduplicate_centroids(vectors[:num_centroids], threshold)
    for _ in range(KMEANS_ROUNDS):
        sums = centroids.copy()
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = _deduplicate_centroids(
            np.divide(sums, norms, out=centroids.copy(), where=norms > 0), threshold
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]


def _assign_nearest_centroids(
    cosines: np.ndarray, threshold: float, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector index, centroid index and cosine similarity of each assignment.

    A vector that reaches ``threshold`` with its nearest centroid will be compared with its neighbours in that cell. To
    avoid replicating dense clusters at every level, it skips centroids more than twice the threshold angle away.
    """
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
    cosines = np.take_along_axis(cosines, nearest, 1)
    is_assigned = (cosines[:, :1] < threshold) | (cosines >= 2 * threshold**2 - 1)
    return np.nonzero(is_assigned)[0], nearest[is_assigned], cosines[is_assigned]
