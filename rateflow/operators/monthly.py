"""Aggregate observations to one value per day or month.

Every report starts with one of these. They are partial aggregations keyed by both time and market, so a repeatedly
downloaded market is reduced map-side before the shuffle and distributed over many tasks after it.
``month`` is the first day of the month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.functions.dates import month_index, month_start, offsets
from rateflow.functions.rates import (
    TICKS_PER_PERCENT,
    exact_mean,
    positive_growth_factor,
    rounded_mean,
    to_ticks,
)
from rateflow.operators.observations import in_series
from rateflow.operators.windows import time_ordered_window
from rateflow.schemas import DAY_KEY, INFLATION, INTEREST, MARKET_KEY


def monthly_mean(
    observations: DataFrame, keys: Sequence[str] = MARKET_KEY, name: str = "rate"
) -> DataFrame:
    """Return the unrounded mean rate per month, ignoring nulls and including duplicates."""
    return observations.groupBy(*keys, _month()).agg(
        exact_mean(F.col("rate")).alias(name)
    )


def monthly_max(
    observations: DataFrame, keys: Sequence[str] = MARKET_KEY, name: str = "rate"
) -> DataFrame:
    """Return the maximum rate per month, which is not necessarily the latest."""
    return observations.groupBy(*keys, _month()).agg(F.max("rate").alias(name))


def align_series(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Full outer join two monthly series on ``keys`` and month.

    For two series in the same table, `monthly_levels` gives the same result with one scan and no join.
    """
    return left.join(right, [*keys, "month"], "full_outer")


def filter_non_null_rates(
    observations: DataFrame, series: str | None = None
) -> DataFrame:
    """Return the observations with a non-null rate, optionally limited to one series."""
    non_null = observations.filter(F.col("rate").isNotNull())
    return (
        non_null if series is None else non_null.filter(in_series(observations, series))
    )


def monthly_inflation(observations: DataFrame) -> DataFrame:
    """Return the maximum ``inflation`` for each market and month with a non-null rate."""
    return monthly_max(filter_non_null_rates(observations, INFLATION), name="inflation")


def daily_interest(observations: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    """Return the mean non-null interest ``rate`` per market and date, rounded to four decimals."""
    grouped = filter_non_null_rates(observations, INTEREST).groupBy(*keys)
    return grouped.agg(rounded_mean(F.col("rate")).alias("rate"))


def monthly_levels(
    observations: DataFrame,
    keys: Sequence[str] = MARKET_KEY,
    interest: str = INTEREST,
    inflation: str = INFLATION,
) -> DataFrame:
    """Return the mean ``interest`` and maximum ``inflation`` for each month present in either series.

    Each is null if its series has no rate that month. ``interest_rows`` and ``inflation_rows`` hold the row counts,
    including rows with a null rate.
    """
    rate = F.col("rate")
    return (
        _flag_series(observations, interest, inflation)
        .groupBy(*keys, _month())
        .agg(
            exact_mean(F.when(F.col("is_interest"), rate)).alias("interest"),
            F.max(F.when(F.col("is_inflation"), rate)).alias("inflation"),
            F.count_if("is_interest").alias("interest_rows"),
            F.count_if("is_inflation").alias("inflation_rows"),
        )
    )


def monthly_accruals(
    observations: DataFrame,
    keys: Sequence[str] = MARKET_KEY,
    interest: str = INTEREST,
    inflation: str = INFLATION,
) -> DataFrame:
    """Aggregate like `monthly_levels`, but compound daily interest to an ``interest_factor`` over ``day_count`` days.

    A day with several observations compounds once, at its mean rate. ``accrual_days`` excludes the days
    skipped for a rate of -100 or less.
    """
    rate = F.col("rate")
    daily_df = (
        _flag_series(observations, interest, inflation)
        .groupBy(*keys, "obs_date")
        .agg(
            (
                F.avg(to_ticks(F.when(F.col("is_interest"), rate))) / TICKS_PER_PERCENT
            ).alias("interest"),
            F.max(F.when(F.col("is_inflation"), rate)).alias("inflation"),
        )
    )
    factor = positive_growth_factor(F.col("interest"))
    return daily_df.groupBy(*keys, _month()).agg(
        F.product(factor).alias("interest_factor"),
        F.count("interest").cast("int").alias("day_count"),
        F.count(factor).cast("int").alias("accrual_days"),
        F.max("inflation").alias("inflation"),
    )


def fill_calendar(monthly_df: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Add a row of nulls for every calendar month missing between a key's first and last month."""
    value_columns = [
        name for name in monthly_df.columns if name not in (*keys, "month")
    ]
    span = F.coalesce(
        month_index(F.lead("month").over(time_ordered_window(keys)))
        - month_index("month"),
        F.lit(1),
    )
    exploded = monthly_df.withColumn("_span", span).withColumn(
        "_offset", F.explode(offsets(F.col("_span")))
    )
    return exploded.select(
        *keys,
        F.add_months("month", F.col("_offset")).alias("month"),
        *[
            F.when(F.col("_offset") == 0, F.col(name)).alias(name)
            for name in value_columns
        ],
    )


def _month() -> Column:
    return month_start("obs_date").alias("month")


def _flag_series(observations: DataFrame, interest: str, inflation: str) -> DataFrame:
    flags = {
        "is_interest": in_series(observations, interest),
        "is_inflation": in_series(observations, inflation),
    }
    return observations.withColumns(flags).filter("is_interest OR is_inflation")
