"""Data profiling: outlier detection and approximate statistics using bounded-memory sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.dates import month_key, month_start, utc_date
from rateflow.functions.day_sets import collect_days, day_set_to_dates
from rateflow.functions.parsing import parse_rate
from rateflow.operators.monthly import filter_non_null_rates
from rateflow.operators.observations import deliveries, split_series
from rateflow.operators.quantiles import with_quantiles
from rateflow.schemas import OBSERVATION_KEY, SERIES_KEY


def rate_outliers(silver: DataFrame, threshold: int = 10) -> DataFrame:
    """Return distinct observations more than ``threshold`` median absolute deviations from their series median.

    Both medians are computed exactly from histograms of the rates and are robust to outliers.
    """
    histogram = (
        split_series(filter_non_null_rates(silver))
        .groupBy(*SERIES_KEY, "rate", month_start("obs_date").alias("month"))
        .agg(collect_days("obs_date").alias("days"))
        .withColumn("count", F.bit_count("days"))
    )
    deviations = with_quantiles(
        histogram, SERIES_KEY, "rate", {"median_rate": 50}
    ).withColumn("distance", F.abs(F.col("rate") - F.col("median_rate")))
    return (
        with_quantiles(deviations, SERIES_KEY, "distance", {"median_deviation": 50})
        .filter(F.col("distance") > F.col("median_deviation") * threshold)
        .withColumn("obs_date", F.explode(day_set_to_dates(F.col("days"), "month")))
        .select(*OBSERVATION_KEY, "rate", "median_rate", "median_deviation")
    )


def rate_quantiles(silver: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th rate percentiles across markets per series and month, within ``rank_error``."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "rate", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        split_series(filter_non_null_rates(silver))
        .groupBy("series", month_start("obs_date").alias("month"))
        .agg(F.count("*").alias("rate_count"), estimates.alias("estimates"))
        .select(
            "series",
            month_key("month").alias("month"),
            "rate_count",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def distinct_observations(bronze: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct observations per series, by ingestion month, by year and overall.

    One HyperLogLog sketch is built per series and month, and these are merged for the longer periods.
    The default sketch size has a standard error of 0.8%.
    """
    monthly_sketches = (
        deliveries(bronze)
        .groupBy("series", month_start(utc_date("ingested_at")).alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("market_id", "obs_date"), sketch_bits).alias(
                "sketch"
            ),
        )
    )
    periods = F.array(month_key("month"), F.date_format("month", "yyyy"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("series", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "distinct_observations"
            ),
        )
    )


def frequent_bad_values(bronze: DataFrame, support: float = 0.01) -> DataFrame:
    """Return the most frequent unparseable raw values.

    Includes every value whose share of the unparseable rows exceeds ``support``, and none below half of that.
    A frequent-items sketch counts them in one pass, so the long tail of unique values is never shuffled.
    """
    # The sketch error is at most 3.5 / max_items_tracked of the total, well within the margin around the threshold.
    top_k = round(2 / support)
    max_items_tracked = round(50 / support)
    raw_value = F.col("raw_value")
    summary = bronze.filter(raw_value.isNotNull() & parse_rate(raw_value).isNull()).agg(
        F.call_function(
            "approx_top_k", raw_value, F.lit(top_k), F.lit(max_items_tracked)
        ).alias("frequent"),
        F.count("*").alias("total_bad"),
    )
    return summary.select(
        F.inline("frequent").alias("raw_value", "estimated_count"), "total_bad"
    ).filter(F.col("estimated_count") >= F.col("total_bad") * (0.75 * support))
