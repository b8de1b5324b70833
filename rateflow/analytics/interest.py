"""Interest rate reports: daily rates, volatility, rate cycles and comparisons with inflation."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rateflow.functions.dates import month_key, offsets, utc_date
from rateflow.functions.rates import TICKS_PER_PERCENT, positive_growth_factor, to_ticks
from rateflow.operators.gathering import reduce_by_key, estimate_task_count
from rateflow.operators.joins import as_of_join
from rateflow.operators.merge import get_latest_records
from rateflow.operators.monthly import (
    daily_interest,
    fill_calendar,
    filter_non_null_rates,
    monthly_levels,
    monthly_mean,
)
from rateflow.operators.observations import deliveries, in_series
from rateflow.operators.windows import (
    cumulative_frame,
    time_ordered_window,
    with_partial_window_aggregates,
)
from rateflow.schemas import DAY_KEY, INFLATION, INTEREST, MARKET_KEY

MIN_RATE_CHANGE = Decimal("0.0005")


def classify_rate_change(
    change: Column, min_change: Decimal = MIN_RATE_CHANGE
) -> Column:
    """Return 'up' or 'down' if the monthly rate changed by at least ``min_change``, otherwise null."""
    return F.when(change >= min_change, "up").when(change <= -min_change, "down")


def forward_fill_daily_rates(silver: DataFrame) -> DataFrame:
    """Forward-fill rates to every calendar day and add an index that accrues only on days with a published rate."""
    date_window = time_ordered_window(order="obs_date")
    factor = F.coalesce(positive_growth_factor(F.col("rate")), F.lit(1.0))
    daily_df = daily_interest(silver).withColumns(
        {
            "accrual_index": F.product(factor).over(cumulative_frame(date_window)),
            "days_in_force": F.coalesce(
                F.datediff(F.lead("obs_date").over(date_window), "obs_date"), F.lit(1)
            ),
        }
    )
    return daily_df.withColumn(
        "offset", F.explode(offsets(F.col("days_in_force")))
    ).select(
        "market_id",
        F.date_add("obs_date", F.col("offset")).alias("calendar_date"),
        F.col("obs_date").alias("rate_date"),
        "rate",
        "accrual_index",
    )


def with_point_in_time_inflation(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """As-of join daily interest to the inflation rate of the latest month ingested before the start of that day."""
    inflation_df = deliveries(
        bronze.filter(in_series(bronze, INFLATION)), need_rate=True
    ).select(
        "market_id",
        F.date_add(utc_date("ingested_at"), 1).alias("known_from"),
        F.col("obs_date").alias("inflation_date"),
        "ingested_at",
        F.col("rate").alias("inflation_rate"),
    )
    latest_per_day_df = get_latest_records(
        inflation_df,
        ["market_id", "known_from"],
        ["inflation_date", "ingested_at", "inflation_rate"],
    )
    as_of_df = latest_per_day_df.withColumnRenamed("known_from", "obs_date")
    return as_of_join(daily_interest(silver), as_of_df, MARKET_KEY, "obs_date").select(
        "market_id",
        "obs_date",
        "rate",
        "inflation_date",
        "inflation_rate",
        "ingested_at",
    )


def compute_rolling_volatility(silver: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the daily rate's min, max and standard deviation of changes over the trailing ``window_days``."""

    def window_stats(frame: WindowSpec) -> Column:
        measures = {
            "days": F.count("*"),
            "low": F.min("rate"),
            "high": F.max("rate"),
            "changes": F.count("change"),
            "mean": F.avg("change"),
            "variance": F.var_pop("change"),
        }
        return F.struct(
            *[measure.over(frame).alias(name) for name, measure in measures.items()]
        )

    rates_df = filter_non_null_rates(silver, INTEREST)
    # Size partitions by row count, since a daily row takes 40x its shuffle size during window evaluation.
    daily_df = reduce_by_key(rates_df, DAY_KEY, daily_interest)
    partitioned_df = daily_df.repartition(
        estimate_task_count(silver.sparkSession, rates_df.count()), *MARKET_KEY
    )
    # Use integer ticks so that equal changes have exactly equal means and a volatility of exactly 0.
    ticks = to_ticks(F.col("rate"))
    changes_df = partitioned_df.withColumn(
        "change", ticks - F.lag(ticks).over(time_ordered_window(order="obs_date"))
    )
    older, newer = F.col("older"), F.col("newer")

    def sum_partials(measure: Callable[[Column], Column]) -> Column:
        return F.zeroifnull(measure(older)) + F.zeroifnull(measure(newer))

    change_count = sum_partials(lambda stats: stats["changes"])
    mean_diff = older["mean"] - newer["mean"]
    sum_squares_between = F.zeroifnull(
        F.try_divide(
            mean_diff * mean_diff * older["changes"] * newer["changes"], change_count
        )
    )
    sum_squares = (
        sum_partials(lambda stats: stats["changes"] * stats["variance"])
        + sum_squares_between
    )
    return with_partial_window_aggregates(changes_df, window_days, window_stats).select(
        "market_id",
        "obs_date",
        sum_partials(lambda stats: stats["days"]).cast("int").alias("day_count"),
        F.least(older["low"], newer["low"]).alias("min_rate"),
        F.greatest(older["high"], newer["high"]).alias("max_rate"),
        F.when(
            change_count > 1,
            F.sqrt(sum_squares / (change_count - 1)) / TICKS_PER_PERCENT,
        ).alias("volatility"),
    )


def detect_rate_cycles(
    silver: DataFrame, min_change: Decimal = MIN_RATE_CHANGE
) -> DataFrame:
    """Group successive monthly rate changes in the same direction into cycles. Flat months do not end a cycle."""
    month_window = time_ordered_window()
    monthly_df = monthly_mean(filter_non_null_rates(silver, INTEREST)).withColumn(
        "rate", F.col("rate").cast("decimal(10,4)")
    )
    changes_df = (
        monthly_df.withColumn("previous", F.lag("rate").over(month_window))
        .withColumn(
            "direction",
            classify_rate_change(F.col("rate") - F.col("previous"), min_change),
        )
        .filter(F.col("direction").isNotNull())
        .withColumn(
            "turns",
            ~F.col("direction").eqNullSafe(F.lag("direction").over(month_window)),
        )
        .withColumn(
            "cycle_no",
            F.count_if("turns").over(cumulative_frame(month_window)).cast("int"),
        )
    )
    return changes_df.groupBy("market_id", "cycle_no", "direction").agg(
        month_key(F.min("month")).alias("start_month"),
        month_key(F.max("month")).alias("end_month"),
        F.count("*").cast("int").alias("move_count"),
        F.min_by("previous", "month").alias("from_rate"),
        F.max_by("rate", "month").alias("to_rate"),
    )


def compute_lead_lag_correlation(
    silver: DataFrame, max_lag: int = 12, min_pairs: int = 12
) -> DataFrame:
    """Correlate interest with inflation ``lag_months`` earlier. A positive lag means inflation leads.

    Filling calendar gaps makes every lag a row offset, so one window replaces a self-join per lag.
    """
    monthly_df = monthly_levels(filter_non_null_rates(silver)).select(
        "market_id",
        "month",
        F.round("interest", 8).cast("double").alias("interest"),
        F.col("inflation").cast("double"),
    )
    lagged_inflation = F.array(
        *[
            F.lag("inflation", lag).over(time_ordered_window())
            for lag in range(-max_lag, max_lag + 1)
        ]
    )
    pairs_df = (
        fill_calendar(monthly_df)
        .select("market_id", "interest", lagged_inflation.alias("shifted"))
        .select(
            "market_id", "interest", F.posexplode("shifted").alias("place", "inflation")
        )
        .dropna()
    )
    stddev_product = F.stddev_pop("interest") * F.stddev_pop("inflation")
    both_non_constant = (F.min("interest") < F.max("interest")) & (
        F.min("inflation") < F.max("inflation")
    )
    return (
        pairs_df.groupBy("market_id", (F.col("place") - max_lag).alias("lag_months"))
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            F.when(
                both_non_constant,
                F.try_divide(F.covar_pop("interest", "inflation"), stddev_product),
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )
