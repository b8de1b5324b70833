"""Trend estimation for each market's time series."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.analytics.returns import compute_monthly_growth_factors
from rateflow.functions.dates import month_key
from rateflow.functions.rates import from_log_growth, to_percent
from rateflow.models.smoothers import hodrick_prescott, local_level
from rateflow.operators.monthly import fill_calendar, monthly_inflation
from rateflow.operators.windows import trailing_frame
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

MONTHLY_SMOOTHNESS = 14400
Z_SCORE_90_PERCENT = 1.645


def estimate_inflation_trend(
    silver: DataFrame, smoothness: float = MONTHLY_SMOOTHNESS
) -> DataFrame:
    """Estimate the Hodrick-Prescott trend of each market's inflation, interpolating over missing months."""
    valid_df = monthly_inflation(silver).filter(F.col("inflation") > -100)
    trend_df = smooth_by_market(
        valid_df,
        "inflation",
        partial(hodrick_prescott, smoothness=smoothness),
        ["trend"],
        3,
    )
    return trend_df.select(
        "market_id",
        month_key("month").alias("month"),
        F.col("inflation").alias("inflation_rate"),
        "trend",
    )


def estimate_neutral_real_rate(
    silver: DataFrame, min_months: int = 12, stance_months: int = 6
) -> DataFrame:
    """Estimate each market's neutral real rate as the smoothed level of its real rate.

    All rates are annualized percentages, with daily interest compounded. ``neutral_low`` and ``neutral_high`` bound
    a 90% confidence interval. The stance is 'dear' if the median real rate over the last ``stance_months`` is above
    the interval, 'cheap' if below, and 'neutral' if within it. Each month's estimate also uses later data, so it
    is descriptive and not a forecast.
    """
    annualized_df = compute_monthly_growth_factors(silver).withColumn(
        "growth", 12 * F.log("real_factor")
    )
    smoothed_df = smooth_by_market(
        annualized_df, "growth", local_level, ["level", "std_error"], min_months
    )
    level = F.col("level")
    margin = Z_SCORE_90_PERCENT * F.col("std_error")
    recent = F.col("recent")
    stance = F.when(recent > level + margin, "dear").when(
        recent < level - margin, "cheap"
    )
    rates = {
        "real_rate": F.col("growth"),
        "recent_real_rate": recent,
        "neutral_rate": level,
        "neutral_low": level - margin,
        "neutral_high": level + margin,
    }
    return smoothed_df.withColumn(
        "recent", F.percentile("growth", 0.5).over(trailing_frame(stance_months))
    ).select(
        "market_id",
        month_key("month").alias("month"),
        *[
            to_percent(from_log_growth(growth)).alias(name)
            for name, growth in rates.items()
        ],
        stance.when(recent.isNotNull(), "neutral").alias("stance"),
    )


def smooth_by_market(
    monthly_df: DataFrame,
    column: str,
    smoother: Callable[[np.ndarray], dict[str, np.ndarray]],
    output_cols: Sequence[str],
    min_months: int,
) -> DataFrame:
    """Add the ``output_cols`` of ``smoother`` to each calendar month, for markets with at least ``min_months`` values.

    Each market's series is passed to a pandas UDF as one array. Equal-length series in an Arrow batch are
    smoothed together.
    """

    @F.pandas_udf(", ".join(f"{name} array<double>" for name in output_cols))
    def smooth(series: pd.Series) -> pd.DataFrame:
        frames = []
        for _, group in series.groupby(series.map(len)):
            results = smoother(np.column_stack(group.to_list()).astype(float))
            frames.append(
                pd.DataFrame(
                    {name: list(results[name].T) for name in output_cols},
                    index=group.index,
                )
            )
        return pd.concat(frames).loc[series.index]

    packed_df = (
        fill_calendar(monthly_df.select("market_id", "month", column))
        .groupBy("market_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", column))).alias("history"),
            F.count(column).alias("known"),
        )
        .filter(F.col("known") >= min_months)
        .withColumn("smoothed", smooth(F.col("history")[column].cast("array<double>")))
    )
    exploded_df = packed_df.select("market_id", "history", "smoothed.*").select(
        "market_id", F.inline(F.arrays_zip("history", *output_cols))
    )
    return exploded_df.select("market_id", "history.*", *output_cols)
