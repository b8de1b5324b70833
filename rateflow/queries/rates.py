"""Reports on interest, inflation and real rates per market."""

from pyspark.sql import DataFrame, SparkSession

from rateflow.analytics import inflation, interest, lineage, real_rates, returns
from rateflow.sources.datasets import Dataset


def gold_compounded_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly real rate, compounding daily interest so that both series use the same unit."""
    return real_rates.compute_compounded_real_rates(Dataset(spark, data_dir).silver)


def gold_calendar_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold over a complete monthly calendar, leaving missing values null."""
    return real_rates.compute_strict_calendar_rates(Dataset(spark, data_dir).silver)


def gold_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold month's interest and inflation to their source files, with a leave-one-out value per file."""
    return lineage.compute_source_lineage(Dataset(spark, data_dir).silver)


def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered market's latest complete gold month, with its inflation a year earlier."""
    dataset = Dataset(spark, data_dir)
    return real_rates.get_latest_snapshot(dataset.silver, dataset.markets)


def real_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten markets by real rate for each month."""
    return real_rates.rank_markets_by_real_rate(Dataset(spark, data_dir).silver)


def trailing_inflation_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and compound inflation over trailing windows of 3, 6, 12 and 24 observations."""
    return inflation.compute_trailing_inflation(Dataset(spark, data_dir).silver)


def price_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index, a year-to-date factor, and the factor that converts amounts to the latest prices."""
    return inflation.compute_price_indices(Dataset(spark, data_dir).silver)


def inflation_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot inflation to one row per market and year, with a column per month and the compounded annual rate."""
    return inflation.pivot_inflation_by_month(Dataset(spark, data_dir).silver)


def inflation_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted inflation by removing each market's calendar-month effects."""
    return inflation.compute_seasonal_adjustment(Dataset(spark, data_dir).silver)


def daily_rate_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the interest rate to every calendar day and add an accrual index, for joining to amounts by date."""
    return interest.forward_fill_daily_rates(Dataset(spark, data_dir).silver)


def daily_rate_with_known_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily interest rate to the latest inflation value known as of that day, avoiding look-ahead bias."""
    dataset = Dataset(spark, data_dir)
    return interest.with_point_in_time_inflation(dataset.silver, dataset.bronze)


def rolling_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day range of the daily interest rate and the volatility of its changes."""
    return interest.compute_rolling_volatility(Dataset(spark, data_dir).silver)


def interest_rate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each market's tightening and easing cycles."""
    return interest.detect_rate_cycles(Dataset(spark, data_dir).silver)


def interest_inflation_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate interest with inflation at leads and lags of up to a year, to show which series leads."""
    return interest.compute_lead_lag_correlation(Dataset(spark, data_dir).silver)


def period_real_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compounded interest, inflation and real returns per quarter, per year and over the full history."""
    return returns.compute_period_returns(Dataset(spark, data_dir).silver)


def annual_real_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised interest, plus trailing 12-month interest, inflation and real rates."""
    return returns.compute_annual_real_rates(Dataset(spark, data_dir).silver)


def negative_real_rate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive months in which compounded interest was below inflation."""
    return returns.find_negative_real_rate_periods(Dataset(spark, data_dir).silver)


def real_value_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown in the real value of a balance earning the interest rate."""
    return returns.compute_real_value_drawdown(Dataset(spark, data_dir).silver)
