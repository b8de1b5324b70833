"""Queries over the date ranges in download and backfill requests."""

from pyspark.sql import DataFrame, SparkSession

from rateflow.analytics import ranges
from rateflow.plans.extracts import read_extracts, write_extracts
from rateflow.sources.datasets import Dataset
from rateflow.sources.lakehouse import Lakehouse


def range_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested range as a JSON file in the landing format, and read the extracts back."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    write_extracts(
        dataset.requests, dataset.silver, lake.path("extracts"), lake.refused_requests
    )
    return read_extracts(spark, lake.path("extracts"))


def range_accumulated_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound interest or inflation rates over each requested range."""
    dataset = Dataset(spark, data_dir)
    return ranges.compound_rates_over_ranges(dataset.requests, dataset.silver)


def backfill_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping requests into disjoint ranges and report each range's existing coverage in silver."""
    dataset = Dataset(spark, data_dir)
    return ranges.plan_backfill_ranges(dataset.requests, dataset.silver)
