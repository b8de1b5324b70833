"""Nominal and inflation-adjusted returns on cash invested at the interest rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.functions.dates import month_index, month_key
from rateflow.functions.rates import (
    factor_to_percent,
    positive_growth_factor,
    round_rate,
)
from rateflow.operators.monthly import filter_non_null_rates, monthly_accruals
from rateflow.operators.windows import (
    calendar_frame,
    cumulative_frame,
    time_ordered_window,
)


def compute_monthly_growth_factors(silver: DataFrame) -> DataFrame:
    """Compute interest, inflation and real growth factors for each month in which both series are valid."""
    return (
        monthly_accruals(filter_non_null_rates(silver))
        .withColumn("inflation_factor", positive_growth_factor(F.col("inflation")))
        .dropna(subset=["interest_factor", "inflation_factor"])
        .withColumn("real_factor", F.col("interest_factor") / F.col("inflation_factor"))
    )


def compute_period_returns(silver: DataFrame) -> DataFrame:
    """Compound the factors from `compute_monthly_growth_factors` by quarter, by year and over a market's history."""
    year = F.date_format("month", "yyyy")
    period_labels = F.array(
        F.concat(year, F.lit("-Q"), F.quarter("month")), year, F.lit("all")
    )
    return (
        compute_monthly_growth_factors(silver)
        .withColumn("period", F.explode(period_labels))
        .groupBy("market_id", "period")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.sum("accrual_days").cast("int").alias("day_count"),
            *[
                F.product(name).alias(name)
                for name in ("interest_factor", "inflation_factor", "real_factor")
            ],
        )
    )


def compute_annual_real_rates(silver: DataFrame, business_days: int = 252) -> DataFrame:
    """Compute rates in percent per year, the standard unit for quoting and comparing them.

    ``annualized_interest`` annualizes the month's daily rates over a year of ``business_days``. The other three
    rates compound the last twelve calendar months, and are null unless both series cover all twelve.
    """
    window_12m = calendar_frame(-11, 0)

    def compound_12m(factor_col: str) -> Column:
        return F.when(
            F.count("*").over(window_12m) == 12, F.product(factor_col).over(window_12m)
        )

    annual_factors = {
        "annualized_interest": F.pow(
            "interest_factor", business_days / F.col("accrual_days")
        ),
        "interest_12m": compound_12m("interest_factor"),
        "inflation_12m": compound_12m("inflation_factor"),
        "real_rate_12m": compound_12m("real_factor"),
    }
    monthly_df = compute_monthly_growth_factors(silver).withColumns(
        {
            name: round_rate(factor_to_percent(factor))
            for name, factor in annual_factors.items()
        }
    )
    return monthly_df.select(
        "market_id", month_key("month").alias("month"), *annual_factors
    )


def find_negative_real_rate_periods(silver: DataFrame) -> DataFrame:
    """Find periods of consecutive calendar months with a negative real rate, and the worst month of each."""
    negative_rates_df = (
        compute_monthly_growth_factors(silver)
        .withColumn("real_rate", round_rate(factor_to_percent(F.col("real_factor"))))
        .filter(F.col("real_rate") < 0)
    )
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    period_id = month_index("month") - F.row_number().over(time_ordered_window())
    return (
        negative_rates_df.withColumn("spell", period_id)
        .groupBy("market_id", "spell")
        .agg(
            month_key(F.min("month")).alias("start_month"),
            month_key(F.max("month")).alias("end_month"),
            F.count("*").cast("int").alias("month_count"),
            F.min("real_rate").alias("worst_rate"),
            month_key(F.min(F.struct("real_rate", "month"))["month"]).alias(
                "worst_month"
            ),
        )
        .drop("spell")
    )


def compute_real_value_drawdown(silver: DataFrame) -> DataFrame:
    """Compute the final real value of one invested unit and its maximum drawdown for each market.

    Values are accumulated in log space, so the ratio to the peak stays finite even under hyperinflation.
    """
    cumulative_window = cumulative_frame(time_ordered_window())
    log_peak = F.greatest(F.max("log_value").over(cumulative_window), F.lit(0.0))
    ratios_df = (
        compute_monthly_growth_factors(silver)
        .withColumn("log_value", F.sum(F.log("real_factor")).over(cumulative_window))
        .withColumn("ratio", F.exp(F.col("log_value") - log_peak))
    )
    rounded_ratio = F.round("ratio", 9)
    return ratios_df.groupBy("market_id").agg(
        F.exp(F.max_by("log_value", "month")).alias("final_value"),
        F.min("ratio").alias("worst_ratio"),
        month_key(F.min(F.struct(rounded_ratio, "month"))["month"]).alias(
            "trough_month"
        ),
        F.count_if(rounded_ratio < 1).cast("int").alias("months_below_peak"),
    )
