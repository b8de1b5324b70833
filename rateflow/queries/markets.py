"""Reports that aggregate or compare markets."""

from pyspark.sql import DataFrame, SparkSession

from rateflow.analytics import markets
from rateflow.sources.datasets import Dataset


def area_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size-weighted interest and inflation per currency area and month."""
    dataset = Dataset(spark, data_dir)
    return markets.compute_area_weighted_rates(dataset.silver, dataset.markets)


def hierarchy_inflation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up size-weighted inflation through the market hierarchy, handling arbitrary depth and cycles."""
    dataset = Dataset(spark, data_dir)
    return markets.roll_up_inflation(dataset.silver, dataset.markets)


def comoving_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of markets with highly correlated inflation within each currency area."""
    dataset = Dataset(spark, data_dir)
    return markets.find_correlated_market_groups(dataset.silver, dataset.markets)


def approx_similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's five approximate nearest neighbours by inflation movements, across all currency areas."""
    return markets.find_similar_markets(Dataset(spark, data_dir).silver)
