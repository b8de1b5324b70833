"""Pairwise matrix operations on two sets of vectors, partitioned into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.operators.joins import Lookup, lookup_join

TILE_SIDE = 1024


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    symmetric: bool = False,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each pair of left and right rows in a ``group`` exactly once.

    Rows are hashed by ``id`` into blocks of about ``tile_side`` rows, and a task holds one block from each side, so
    a large group is distributed over many tasks. The kernel should return a summary rather than all pairs. If both
    sides are the same rows and the kernel is ``symmetric``, only the upper triangle of tiles is processed.
    """
    num_blocks = F.ceil(F.count("*") / tile_side).cast("int")
    block_counts = Lookup.of(
        left.groupBy("group")
        .agg(num_blocks.alias("left_blocks"))
        .join(right.groupBy("group").agg(num_blocks.alias("right_blocks")), "group")
    )

    def to_tiles(df: DataFrame, side: str, other_side: str):
        tiled = lookup_join(df, block_counts, ["group"]).select(
            *df.columns,
            F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks"))
            .cast("int")
            .alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        if symmetric:
            tiled = tiled.filter("left_block <= right_block")
        # New expression IDs avoid ambiguous column references when both sides come from the same DataFrame.
        return tiled.toDF(*tiled.columns).groupBy("group", "left_block", "right_block")

    return (
        to_tiles(left, "left", "right")
        .cogroup(to_tiles(right, "right", "left"))
        .applyInArrow(kernel, schema)
    )
