"""Monthly inflation reports: trailing inflation, price indices, a pivot by month and seasonal adjustment."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.dates import month_key
from rateflow.functions.rates import (
    factor_to_percent,
    positive_growth_factor,
    round_rate,
)
from rateflow.operators.monthly import monthly_inflation
from rateflow.operators.windows import (
    before,
    calendar_frame,
    compound_over_window,
    cumulative_frame,
    time_ordered_window,
    trailing_frame,
)


def compute_trailing_inflation(
    silver: DataFrame, horizons: Sequence[int] = (3, 6, 12, 24)
) -> DataFrame:
    """Sum and compound inflation over trailing published months, with one row per market, month and horizon."""
    horizon_summaries = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.count("*").over(trailing_frame(horizon)).cast("int").alias("months_used"),
            F.sum("inflation").over(trailing_frame(horizon)).alias("simple_sum"),
            round_rate(
                compound_over_window(F.col("inflation"), trailing_frame(horizon))
            ).alias("compounded"),
        )
        for horizon in horizons
    ]
    monthly_df = monthly_inflation(silver).withColumn(
        "summaries", F.array(*horizon_summaries)
    )
    return monthly_df.select(
        "market_id", month_key("month").alias("month"), F.inline("summaries")
    )


def compute_price_indices(silver: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100), a year-to-date factor and a factor to each market's latest prices."""
    factor = F.coalesce(positive_growth_factor(F.col("inflation")), F.lit(1.0))
    later_months_window = before(time_ordered_window(order=F.desc("month")))
    index_cols = {
        "price_index": 100
        * F.product(factor).over(cumulative_frame(time_ordered_window())),
        "ytd_factor": F.product(factor).over(
            cumulative_frame(time_ordered_window(["market_id", F.year("month")]))
        ),
        "to_latest_factor": F.coalesce(
            F.product(factor).over(later_months_window), F.lit(1.0)
        ),
    }
    monthly_df = monthly_inflation(silver).withColumns(index_cols)
    return monthly_df.select(
        "market_id", month_key("month").alias("month"), *index_cols
    )


def pivot_inflation_by_month(silver: DataFrame) -> DataFrame:
    """Pivot inflation into columns ``m01`` to ``m12``, with one row per market and year.

    ``year_rate`` is the compounded annual rate, and is null unless all twelve months are valid.
    """
    month_cols = [f"m{month_number:02d}" for month_number in range(1, 13)]
    pivot_exprs = [
        F.max(F.when(F.month("month") == month_number, F.col("inflation"))).alias(name)
        for month_number, name in enumerate(month_cols, start=1)
    ]
    yearly_df = (
        monthly_inflation(silver)
        .groupBy("market_id", F.year("month").alias("obs_year"))
        .agg(*pivot_exprs)
    )
    year_factor = reduce(
        mul, [positive_growth_factor(F.col(name)) for name in month_cols]
    )
    return yearly_df.withColumn("year_rate", round_rate(factor_to_percent(year_factor)))


def compute_seasonal_adjustment(silver: DataFrame) -> DataFrame:
    """Seasonally adjust inflation using classical additive decomposition.

    The trend is a centred 2x12 moving average, and the monthly seasonal effects sum to zero.
    A market is adjusted only if it has a trend value for each of the twelve calendar months.
    """
    inflation = F.col("inflation").cast("double")
    window_13m = calendar_frame(-6, 6)
    window_11m = calendar_frame(-5, 5)
    trend = F.when(
        F.count("*").over(window_13m) == 13,
        (F.sum(inflation).over(window_13m) + F.sum(inflation).over(window_11m)) / 24,
    )

    calendar_month_window = Window.partitionBy("market_id", F.month("month"))
    effect_cols = {
        "effect": F.avg(inflation - F.col("trend")).over(calendar_month_window),
        "stands_for_month": F.col("month")
        == F.min("month").over(calendar_month_window),
    }
    market_window = Window.partitionBy("market_id")
    month_effect = F.when(F.col("stands_for_month"), F.col("effect"))
    seasonal = F.when(
        F.count(month_effect).over(market_window) == 12,
        F.col("effect") - F.avg(month_effect).over(market_window),
    )

    monthly_df = (
        monthly_inflation(silver)
        .withColumn("trend", trend)
        .withColumns(effect_cols)
        .withColumn("seasonal", seasonal)
    )
    return monthly_df.select(
        "market_id",
        month_key("month").alias("month"),
        F.col("inflation").alias("inflation_rate"),
        round_rate(F.col("trend")).alias("trend"),
        round_rate(F.col("seasonal")).alias("seasonal"),
        round_rate(inflation - F.col("seasonal")).alias("adjusted"),
    )
