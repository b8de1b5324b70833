"""Distributed row numbering for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.windows import cumulative_frame
from rateflow.session import get_shuffle_partitions

BUCKETS_PER_TASK = 8


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def with_rank(
    df: DataFrame,
    group_key: Column,
    fraction: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` per ``group_key``, ordered by ``fraction``, then ``tiebreakers``.

    ``fraction`` must be uniformly distributed between 0 and 1. That range is split into buckets, which are ranked
    independently and then offset by the sizes of the preceding buckets. Only the bucket sizes are gathered in one task,
    and the result does not depend on the bucket count. ``df`` is read twice, so it should be materialized.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn(
        "_lane",
        F.struct(
            group_key.alias("group"), F.floor(fraction * num_buckets).alias("number")
        ),
    )
    group_window = Window.partitionBy("_lane.group")
    offsets = (
        bucketed.groupBy("_lane")
        .count()
        .select(
            "_lane",
            (
                F.sum("count").over(
                    cumulative_frame(group_window.orderBy("_lane.number"))
                )
                - F.col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(fraction, *tiebreakers))
        - 1
    )
    return (
        bucketed.join(offsets, "_lane")
        .withColumn("rank", F.col("_before") + rank_in_bucket)
        .drop("_lane", "_before")
    )
