"""Merging of overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.windows import before, cumulative_frame


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, reach: Column
) -> DataFrame:
    """Merge each key's overlapping or nearby intervals into one row per island, summing all other columns.

    An interval joins an island if it starts no later than the ``reach`` of an earlier interval, such as the day
    after its end. All intervals for a key are sorted in one task, so pre-aggregate them by calendar period.
    """
    sum_cols = [name for name in intervals.columns if name not in (*keys, start, end)]
    window = Window.partitionBy(*keys).orderBy(start, end)
    islands_df = intervals.withColumn(
        "_opens", F.col(start) > F.max(reach).over(before(window))
    ).withColumn("_chain", F.count_if("_opens").over(cumulative_frame(window)))
    return (
        islands_df.groupBy(*keys, "_chain")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        .drop("_chain")
    )
