"""Source file lineage for gold metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.dates import month_key, month_start
from rateflow.functions.rates import from_ticks, to_ticks
from rateflow.operators.joins import lookup_join
from rateflow.operators.observations import split_series
from rateflow.schemas import INFLATION, INTEREST
from rateflow.storage.scratch import materialize

_METRIC_KEYS = ("market_id", "month", "series")


def compute_source_lineage(silver: DataFrame) -> DataFrame:
    """Return the rate count, gold rate and leave-one-out rate per market, month, series and source file.

    The leave-one-out mean is derived from the totals and the maximum from the top two values, which avoids a
    pairwise join of files. ``rate_without`` is null if no other file has a rate.
    """
    file_stats_df = materialize(
        split_series(silver)
        .groupBy(
            "market_id", month_start("obs_date").alias("month"), "series", "source_file"
        )
        .agg(
            F.count("rate").alias("rate_count"),
            F.zeroifnull(F.sum(to_ticks(F.col("rate")))).alias("ticks"),
            F.max("rate").alias("largest"),
        )
    )
    totals_df = file_stats_df.groupBy(*_METRIC_KEYS).agg(
        F.sum("rate_count").alias("all_rates"), F.sum("ticks").alias("all_ticks")
    )
    rank = F.row_number().over(
        Window.partitionBy(*_METRIC_KEYS).orderBy(F.desc("largest"))
    )
    top_two_df = (
        file_stats_df.filter(F.col("series") == INFLATION)
        .withColumn("place", rank)
        .filter("place <= 2")
        .groupBy(*_METRIC_KEYS)
        .agg(
            F.max("largest").alias("first"),
            F.max(F.when(F.col("place") == 2, F.col("largest"))).alias("second"),
        )
    )

    is_interest = F.col("series") == INTEREST
    total_ticks = F.col("all_ticks")
    total_count = F.col("all_rates")
    gold_rate = F.when(
        is_interest, _mean_from_ticks(total_ticks, total_count)
    ).otherwise(F.col("first"))
    leave_one_out_rate = (
        F.when(
            is_interest,
            _mean_from_ticks(
                total_ticks - F.col("ticks"), total_count - F.col("rate_count")
            ),
        )
        .when(F.col("largest") == F.col("first"), F.col("second"))
        .otherwise(F.col("first"))
    )
    return lookup_join(
        file_stats_df,
        totals_df.join(top_two_df, list(_METRIC_KEYS), "left"),
        _METRIC_KEYS,
    ).select(
        "market_id",
        month_key("month").alias("month"),
        "series",
        "source_file",
        "rate_count",
        F.zeroifnull(gold_rate).cast("decimal(11,4)").alias("gold_rate"),
        leave_one_out_rate.alias("rate_without"),
    )


def _mean_from_ticks(total_ticks: Column, rate_count: Column) -> Column:
    """Compute the mean rate, rounding to eight decimal places and then to four to match gold."""
    return (
        F.try_divide(from_ticks(total_ticks), rate_count)
        .cast("decimal(14,8)")
        .cast("decimal(11,4)")
    )
