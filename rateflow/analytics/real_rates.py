"""Gold measures: monthly interest, inflation, real rate and trailing 12-month inflation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.dates import month_key
from rateflow.functions.rates import (
    factor_to_percent,
    positive_growth_factor,
    real_rate,
    round_rate,
    to_percent,
)
from rateflow.operators.merge import INSERT, UPDATE, get_latest_records
from rateflow.operators.monthly import (
    fill_calendar,
    filter_non_null_rates,
    monthly_accruals,
    monthly_levels,
)
from rateflow.operators.observations import fill_missing
from rateflow.operators.windows import (
    calendar_frame,
    compound_over_window,
    trailing_frame,
)
from rateflow.schemas import GOLD_KEY, GOLD_MEASURES, INFLATION, INTEREST, MARKET_KEY


def compute_monthly_real_rates(
    observations: DataFrame,
    keys: Sequence[str] = MARKET_KEY,
    *,
    nominal: str = INTEREST,
    inflation: str = INFLATION,
    nominal_agg: str = "mean",
    fill: float | None = 0,
    frame: str = "rows",
    min_periods: int = 1,
) -> DataFrame:
    """Build the gold table, with one row per key and month in which either series has a row.

    ``keys=()`` treats all observations as one pair of series. The defaults define the standard gold table:

    - ``nominal_agg="mean"`` averages the daily interest rates. ``"compound"`` compounds them over the month,
      which puts interest in the same unit as inflation.
    - ``fill=0`` fills a missing series with zero. ``None`` keeps the null.
    - ``frame="rows"`` compounds inflation over twelve rows, regardless of gaps. ``"calendar"`` uses twelve
      calendar months. With fewer than ``min_periods`` valid months the result is null.
    """
    if nominal_agg == "mean":
        levels_df = monthly_levels(observations, keys, nominal, inflation)
    elif nominal_agg == "compound":
        accruals_df = monthly_accruals(observations, keys, nominal, inflation)
        levels_df = accruals_df.withColumn(
            "interest", factor_to_percent(F.col("interest_factor"))
        )
    else:
        raise ValueError(
            f"nominal_agg must be 'mean' or 'compound', not {nominal_agg!r}"
        )
    monthly_df = _with_trailing_inflation(
        _with_monthly_measures(levels_df, fill), keys, frame, min_periods
    )
    return monthly_df.select(*keys, month_key("month").alias("month"), *GOLD_MEASURES)


def recompute_gold_months(
    existing_gold: DataFrame,
    observations: DataFrame,
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Return ``existing_gold`` with the affected months recomputed and the previous measures in an ``old`` struct.

    ``observations`` must contain all rows for those months, and ``existing_gold`` all gold rows for their markets.
    Trailing inflation for later months is derived from the existing rows, without reading their observations.
    ``affected_keys`` restricts the markets and months to recompute if ``observations`` also contains others.
    """
    monthly_measures = GOLD_MEASURES[:-1]
    levels_df = monthly_levels(observations)
    if affected_keys is not None:
        levels_df = levels_df.join(
            affected_keys.hint("merge"), list(GOLD_KEY), "left_semi"
        )
    recomputed_df = _with_monthly_measures(levels_df).select(
        "market_id",
        month_key("month").alias("month"),
        F.struct(*monthly_measures).alias("new"),
    )
    joined_df = existing_gold.select(
        *GOLD_KEY, F.struct(*GOLD_MEASURES).alias("old")
    ).join(recomputed_df, list(GOLD_KEY), "full")
    old, new = F.col("old"), F.col("new")
    merged_df = joined_df.withColumns(
        {
            name: F.when(new.isNull(), old[name]).otherwise(new[name])
            for name in monthly_measures
        }
    )
    return _with_trailing_inflation(merged_df).select(*GOLD_KEY, *GOLD_MEASURES, "old")


def compute_gold_changes(
    existing_gold: DataFrame,
    observations: DataFrame,
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the inserted and updated rows from `recompute_gold_months` as a change feed."""
    old = F.col("old")
    return (
        recompute_gold_months(existing_gold, observations, affected_keys)
        .filter(~old.eqNullSafe(F.struct(*GOLD_MEASURES)))
        .select(
            *GOLD_KEY,
            F.when(old.isNull(), INSERT).otherwise(UPDATE).alias("change"),
            *GOLD_MEASURES,
            old["real_rate"].alias("old_real_rate"),
            old["inflation_12m"].alias("old_inflation_12m"),
        )
    )


def compute_compounded_real_rates(silver: DataFrame) -> DataFrame:
    """Compute each month's real rate, compounding daily interest to a monthly rate."""
    monthly_df = monthly_accruals(filter_non_null_rates(silver)).fillna(
        {"interest_factor": 1, "inflation": 0}
    )
    nominal = factor_to_percent(F.col("interest_factor"))
    return monthly_df.select(
        "market_id",
        month_key("month").alias("month"),
        "day_count",
        round_rate(nominal).alias("nominal_rate"),
        F.col("inflation").alias("inflation_rate"),
        round_rate(to_percent(real_rate(nominal, F.col("inflation")))).alias(
            "real_rate"
        ),
    )


def compute_strict_calendar_rates(silver: DataFrame) -> DataFrame:
    """Compute gold measures for every calendar month without filling nulls.

    Trailing 12-month inflation requires twelve valid months.
    """
    monthly_df = _with_monthly_measures(
        fill_calendar(monthly_levels(filter_non_null_rates(silver))), fill=None
    )
    valid_month_count = F.count(positive_growth_factor(F.col("inflation_rate"))).over(
        trailing_frame(12)
    )
    return (
        _with_trailing_inflation(monthly_df, min_periods=12)
        .withColumn("months_in_window", valid_month_count.cast("int"))
        .select(
            "market_id",
            month_key("month").alias("month"),
            *GOLD_MEASURES,
            "months_in_window",
        )
    )


def get_latest_snapshot(silver: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each registered market's latest gold month with both series, plus its prior-year 12-month inflation."""
    gold_df = _with_trailing_inflation(_with_monthly_measures(monthly_levels(silver)))
    prior_year_inflation = F.max("inflation_12m").over(calendar_frame(-12, -12))
    complete_df = gold_df.withColumn(
        "inflation_12m_year_ago", prior_year_inflation
    ).dropna(subset=["interest", "inflation"])
    latest_df = get_latest_records(
        complete_df.select(*GOLD_KEY, *GOLD_MEASURES, "inflation_12m_year_ago"),
        MARKET_KEY,
        ["month"],
    )
    return markets.select("market_id", "market_name").join(
        latest_df.withColumn("month", month_key("month")), "market_id", "left"
    )


def rank_markets_by_real_rate(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` highest and lowest markets by real rate, breaking ties by the smaller id.

    Spark applies the rank limit in every task before the shuffle, so no task has to gather all of a month's markets.
    """
    eligible_df = monthly_levels(filter_non_null_rates(silver)).filter(
        F.col("interest").isNotNull() & (F.col("inflation") > -100)
    )
    candidates_df = _with_monthly_measures(eligible_df).withColumn(
        "side", F.explode(F.lit(["high", "low"]))
    )
    sort_key = F.when(F.col("side") == "high", -F.col("real_rate")).otherwise(
        F.col("real_rate")
    )
    rank = F.row_number().over(
        Window.partitionBy("month", "side").orderBy(sort_key, "market_id")
    )
    return (
        candidates_df.withColumn("rank_no", rank)
        .filter(F.col("rank_no") <= top_n)
        .select(
            month_key("month").alias("month"),
            "side",
            "rank_no",
            "market_id",
            "real_rate",
        )
    )


def _with_monthly_measures(levels_df: DataFrame, fill: float | None = 0) -> DataFrame:
    """Add the monthly nominal, inflation and real rates. The real rate uses interest at eight decimal places."""
    input_cols = {
        "nominal_rate": F.col("interest").try_cast("decimal(14,8)"),
        "inflation_rate": F.col("inflation"),
    }
    nominal = F.col("nominal_rate")
    return fill_missing(
        levels_df.withColumns(input_cols), input_cols, fill
    ).withColumns(
        {
            "nominal_rate": nominal.cast("decimal(11,4)"),
            "real_rate": _rounded_real_rate(nominal, F.col("inflation_rate")),
        }
    )


def _rounded_real_rate(nominal: Column, inflation: Column) -> Column:
    return round_rate(to_percent(real_rate(nominal, inflation))).cast("decimal(25,4)")


def _with_trailing_inflation(
    monthly_df: DataFrame,
    keys: Sequence[str] = MARKET_KEY,
    frame: str = "rows",
    min_periods: int = 1,
) -> DataFrame:
    compounded = compound_over_window(
        F.col("inflation_rate"), trailing_frame(12, keys, frame), min_periods
    )
    return monthly_df.withColumn("inflation_12m", round_rate(compounded))
