"""Model reports. Predictive models train on the years before `TEST_YEAR` and return predictions with actuals."""

from pyspark.sql import DataFrame, SparkSession

from rateflow.models import forecasts, policy, regimes, trends
from rateflow.sources.datasets import Dataset

TEST_YEAR = 2024


def inflation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's smoothed inflation trend, interpolating over missing months."""
    return trends.estimate_inflation_trend(Dataset(spark, data_dir).silver)


def neutral_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's slowly varying neutral real rate, its 90% interval and the monetary policy stance."""
    return trends.estimate_neutral_real_rate(Dataset(spark, data_dir).silver)


def inflation_forecast(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Forecast each market's inflation twelve months ahead."""
    return forecasts.forecast_inflation(Dataset(spark, data_dir).silver, year)


def inflation_nowcast(
    spark: SparkSession, data_dir: str, from_year: int = TEST_YEAR
) -> DataFrame:
    """Nowcast inflation for months whose interest rate is already known."""
    dataset = Dataset(spark, data_dir)
    return forecasts.nowcast_inflation(dataset.silver, dataset.markets, from_year)


def interest_reaction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each market's interest rate as a function of the previous month's interest and inflation."""
    return policy.fit_reaction_function(Dataset(spark, data_dir).silver)


def rate_move_classifier(
    spark: SparkSession, data_dir: str, from_year: int = TEST_YEAR
) -> DataFrame:
    """Predict the probability that the interest rate rises, holds or falls in the next month."""
    return policy.predict_move_probabilities(Dataset(spark, data_dir).silver, from_year)


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into four monetary regimes by inflation level, inflation dispersion and interest level."""
    return regimes.cluster_markets_by_regime(Dataset(spark, data_dir).silver)
