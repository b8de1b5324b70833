"""Freshness and completeness reports: stale series, missing days and missing months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.analytics.ranges import requested_ranges
from rateflow.functions.dates import month_index, month_key, month_start
from rateflow.functions.day_sets import (
    collect_days,
    common,
    day_set_to_dates,
    days_before,
    weekdays,
    exclude_days,
)
from rateflow.operators.joins import lookup_join
from rateflow.operators.monthly import (
    fill_calendar,
    filter_non_null_rates,
    monthly_inflation,
    monthly_levels,
)
from rateflow.operators.observations import deliveries, split_series
from rateflow.operators.windows import before, time_ordered_window
from rateflow.quality.gates import get_expected_series
from rateflow.schemas import FILE_KEY, INFLATION, INTEREST, MARKET_KEY, SERIES_KEY
from rateflow.storage.scratch import materialize


def series_freshness(
    markets: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report how many days each registered series in silver lags behind bronze and behind the freshest market."""
    keys = list(SERIES_KEY)
    silver_dates = (
        split_series(filter_non_null_rates(silver))
        .groupBy(keys)
        .agg(F.max("obs_date").alias("silver_date"))
    )
    bronze_dates = (
        deliveries(bronze, need_rate=True)
        .groupBy(keys)
        .agg(F.max("obs_date").alias("bronze_date"))
    )
    latest_dates = materialize(
        get_expected_series(markets)
        .join(silver_dates, keys, "left")
        .join(bronze_dates, keys, "left")
    )
    # Safe to broadcast: one row per series.
    freshest_dates = F.broadcast(
        latest_dates.groupBy("series").agg(F.max("silver_date").alias("freshest"))
    )
    return latest_dates.join(freshest_dates, "series").select(
        *keys,
        "silver_date",
        "bronze_date",
        F.datediff("bronze_date", "silver_date").alias("merge_lag_days"),
        F.datediff("freshest", "silver_date").alias("days_behind"),
    )


def zero_filled_months(silver: DataFrame) -> DataFrame:
    """Report the months in which gold zero-fills a series, with the reason and the last month that had a rate."""
    months = monthly_levels(silver)
    findings = []
    for series, rate_col in {INTEREST: "interest", INFLATION: "inflation"}.items():
        last_rate_month = F.max(
            F.when(F.col(rate_col).isNotNull(), F.col("month"))
        ).over(before(time_ordered_window()))
        reason = F.when(F.col(f"{rate_col}_rows") == 0, "no_rows").when(
            F.col(rate_col).isNull(), "only_nulls"
        )
        findings.append(
            F.struct(
                F.lit(series).alias("series"),
                reason.alias("reason"),
                last_rate_month.alias("last_rated"),
            )
        )
    return (
        months.select("market_id", "month", F.array(*findings).alias("findings"))
        .select("market_id", "month", F.inline("findings"))
        .filter(F.col("reason").isNotNull())
        .select(
            "market_id",
            month_key("month").alias("month"),
            "series",
            "reason",
            month_key("last_rated").alias("last_month_with_rate"),
        )
    )


def missing_observation_gaps(
    silver: DataFrame, markets: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find gaps within each series' date range: consecutive business days for interest, and months for inflation."""
    interest_gaps = _find_business_day_gaps(silver, markets, holidays).withColumn(
        "series", F.lit(INTEREST)
    )
    inflation_gaps = _find_month_gaps(silver).withColumn("series", F.lit(INFLATION))
    return interest_gaps.unionByName(inflation_gaps).select(
        *SERIES_KEY, "gap_start", "gap_end", F.col("missing_count").cast("int")
    )


def off_calendar_observations(
    silver: DataFrame, markets: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Report, per file, interest dated on a weekend or holiday and inflation not dated on the first of the month.

    Such interest would accrue on a non-trading day, which usually indicates an incorrect calendar.
    """
    is_interest = F.col("series") == INTEREST
    days = F.col("days")
    findings = {
        "weekend": F.when(is_interest, exclude_days(days, weekdays("month"))),
        "holiday": F.when(
            is_interest,
            exclude_days(common(days, weekdays("month")), F.col("business_days")),
        ),
        "not_first_of_month": F.when(
            ~is_interest, exclude_days(days, days_before(F.date_add("month", 1)))
        ),
    }
    days_by_problem = F.map_from_arrays(
        F.lit(list(findings)), F.array(*findings.values())
    )
    return (
        _with_business_days(
            split_series(
                _collect_days_by_month(filter_non_null_rates(silver), FILE_KEY)
            ),
            markets,
            holidays,
        )
        .select(*FILE_KEY, "month", F.explode(days_by_problem).alias("problem", "days"))
        .filter(days != 0)
        .withColumn("day", F.explode(day_set_to_dates(days, "month")))
        .groupBy(*FILE_KEY, "problem")
        .agg(
            F.count("*").cast("int").alias("date_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def unrequested_gaps(gaps: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `missing_observation_gaps` not fully covered by the combined ranges of the download ``requests``."""
    is_covered = (F.col("range_start") <= F.col("gap_start")) & (
        F.col("gap_end") <= F.col("range_end")
    )
    return lookup_join(
        gaps, requested_ranges(requests), SERIES_KEY, "left_anti", is_covered
    )


def _find_month_gaps(silver: DataFrame) -> DataFrame:
    months = monthly_inflation(silver).withColumn(
        "previous", F.lag("month").over(time_ordered_window())
    )
    return months.select(
        "market_id",
        F.add_months("previous", 1).alias("gap_start"),
        F.add_months("month", -1).alias("gap_end"),
        (month_index("month") - month_index("previous") - 1).alias("missing_count"),
    ).filter(F.col("missing_count") > 0)


def _find_business_day_gaps(
    silver: DataFrame, markets: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Group missing business days into gaps by the running count of observed business days (gaps and islands)."""
    days = F.col("days")
    business_days = F.col("business_days")
    present_days = common(days, business_days)
    months = fill_calendar(
        _collect_days_by_month(filter_non_null_rates(silver, INTEREST), MARKET_KEY)
    ).fillna({"days": 0})
    monthly_coverage = _with_business_days(months, markets, holidays).withColumns(
        {
            "absent": exclude_days(business_days, days),
            "present_earlier": F.coalesce(
                F.sum(F.bit_count(present_days)).over(before(time_ordered_window())),
                F.lit(0),
            ),
            "has_earlier": F.lag("month").over(time_ordered_window()).isNotNull(),
            "has_later": F.lead("month").over(time_ordered_window()).isNotNull(),
        }
    )
    earlier_days = days_before("day")
    is_after_start = F.col("has_earlier") | (common(days, earlier_days) != 0)
    is_before_end = F.col("has_later") | (exclude_days(days, earlier_days) != 0)
    gap_no = F.col("present_earlier") + F.bit_count(common(present_days, earlier_days))
    return (
        monthly_coverage.filter(F.col("absent") != 0)
        .withColumn("day", F.explode(day_set_to_dates(F.col("absent"), "month")))
        .filter(is_after_start & is_before_end)
        .groupBy("market_id", gap_no.alias("gap_no"))
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("missing_count"),
        )
        .drop("gap_no")
    )


def _collect_days_by_month(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "obs_date",
    output_col: str = "days",
) -> DataFrame:
    return df.groupBy(*keys, month_start(date_col).alias("month")).agg(
        collect_days(date_col).alias(output_col)
    )


def _with_business_days(
    months: DataFrame, markets: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add ``business_days`` for each market and month, defaulting to all weekdays if the calendar is unknown."""
    monthly_holidays = _collect_days_by_month(
        holidays, ["calendar_code"], "holiday_date", "holidays"
    )
    with_calendar = months.join(
        markets.select("market_id", "calendar_code"), "market_id", "left"
    )
    return lookup_join(
        with_calendar, monthly_holidays, ["calendar_code", "month"], "left"
    ).withColumn("business_days", exclude_days(weekdays("month"), F.col("holidays")))
