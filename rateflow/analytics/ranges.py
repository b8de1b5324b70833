"""Date range queries that avoid joining each request to every day it covers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.dates import month_start
from rateflow.functions.paths import path_matches
from rateflow.functions.rates import TICKS_PER_PERCENT, log_growth, to_ticks
from rateflow.operators.intervals import merge_intervals
from rateflow.operators.joins import lookup_join, salted_join
from rateflow.operators.monthly import filter_non_null_rates
from rateflow.operators.observations import split_series
from rateflow.operators.windows import cumulative_frame
from rateflow.schemas import INTEREST, MARKET_KEY, OBSERVATION_KEY, SERIES_KEY


def requested_ranges(requests: DataFrame) -> DataFrame:
    """Merge each series' requests into disjoint ranges, counting retries once and ignoring reversed ranges."""
    valid_df = requests.filter(F.col("start_date") <= F.col("end_date"))
    intervals_df = valid_df.groupBy(
        *SERIES_KEY, F.col("start_date").alias("range_start")
    ).agg(
        F.max("end_date").alias("range_end"),
        F.count_distinct("request_id").alias("request_count"),
    )
    return merge_intervals(
        intervals_df,
        SERIES_KEY,
        "range_start",
        "range_end",
        reach=F.date_add("range_end", 1),
    )


def get_requested_rates(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the maximum stored rate per date for each requested market and series, over its overall date span.

    The series string is matched verbatim against source paths, so it need not be one of the two standard series.
    """
    bounds_df = requests.groupBy(*SERIES_KEY).agg(
        F.min("start_date").alias("first"), F.max("end_date").alias("last")
    )
    join_condition = path_matches(F.col("source_file"), F.col("series")) & F.col(
        "obs_date"
    ).between(F.col("first"), F.col("last"))
    matched_df = lookup_join(
        filter_non_null_rates(silver), bounds_df, MARKET_KEY, condition=join_condition
    )
    return matched_df.groupBy(*OBSERVATION_KEY).agg(F.max("rate").alias("rate"))


def plan_backfill_ranges(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the `requested_ranges`, each with a count of the dates that already have a stored rate."""
    stored_dates_df = (
        get_requested_rates(requests, silver)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list("obs_date").alias("dates"))
    )
    dates_in_range = F.filter(
        "dates", lambda day: day.between(F.col("range_start"), F.col("range_end"))
    )
    return (
        requested_ranges(requests)
        .join(stored_dates_df, list(SERIES_KEY), "left")
        .withColumn(
            "stored_dates",
            F.coalesce(F.array_size(dates_in_range), F.lit(0)).cast("bigint"),
        )
        .drop("dates")
    )


def compound_rates_over_ranges(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Compound daily interest or monthly inflation over each request's date range.

    Prefix sums of log growth are looked up at both endpoints, so the cost is independent of the range length.
    """
    endpoints_df = requests.select(
        "request_id",
        *SERIES_KEY,
        F.posexplode(F.array(F.date_sub("start_date", 1), "end_date")).alias(
            "side", "day"
        )
    )
    # Deduplicate endpoints so each series' timeline is bounded by the number of days, regardless of request count.
    distinct_endpoints_df = endpoints_df.select(*SERIES_KEY, "day").distinct()
    is_endpoint = F.col("growth").isNull()
    observation_day = F.when(~is_endpoint, F.col("day"))
    series_window = Window.partitionBy(*SERIES_KEY)
    prefix_frame = cumulative_frame(series_window.orderBy("day", is_endpoint))
    suffix_frame = cumulative_frame(
        series_window.orderBy(F.desc("day"), is_endpoint.desc())
    )
    running_totals = F.struct(
        F.count("growth").over(prefix_frame).alias("periods"),
        F.coalesce(F.sum("growth").over(prefix_frame), F.lit(0.0)).alias("growth"),
        F.max(observation_day).over(prefix_frame).alias("last_day"),
        F.min(observation_day).over(suffix_frame).alias("next_day"),
    )
    timelines_df = _log_growth_by_date(silver).unionByName(
        distinct_endpoints_df, allowMissingColumns=True
    )
    endpoint_totals_df = timelines_df.withColumn("totals", running_totals).filter(
        is_endpoint
    )

    request_totals_df = (
        salted_join(endpoints_df, endpoint_totals_df, [*SERIES_KEY, "day"])
        .groupBy("request_id")
        .agg(
            F.min_by("totals", "side").alias("opening"),
            F.max_by("totals", "side").alias("closing"),
        )
    )
    period_count = F.col("closing.periods") - F.col("opening.periods")
    return request_totals_df.select(
        "request_id",
        F.greatest(period_count, F.lit(0)).cast("int").alias("period_count"),
        F.when(period_count > 0, F.col("opening.next_day")).alias("first_date"),
        F.when(period_count > 0, F.col("closing.last_day")).alias("last_date"),
        F.when(
            period_count > 0, F.exp(F.col("closing.growth") - F.col("opening.growth"))
        ).alias("growth_factor"),
    )


def _log_growth_by_date(silver: DataFrame) -> DataFrame:
    """Compute log growth per day for interest, and per month (dated the first) for inflation."""
    is_interest = F.col("series") == INTEREST
    day = F.when(is_interest, F.col("obs_date")).otherwise(month_start("obs_date"))
    rate = F.when(
        is_interest, F.avg(to_ticks(F.col("rate"))) / TICKS_PER_PERCENT
    ).otherwise(F.max("rate"))
    return (
        split_series(filter_non_null_rates(silver))
        .groupBy(*SERIES_KEY, day.alias("day"))
        .agg(log_growth(rate).alias("growth"))
        .filter(F.col("growth").isNotNull())
    )
