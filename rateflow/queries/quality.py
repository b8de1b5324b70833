"""Data quality audits and profiles for the landing directory, bronze and silver."""

from pyspark.sql import DataFrame, SparkSession

from rateflow.operators import counts
from rateflow.quality import coverage, landing, layers, profiles
from rateflow.sources.datasets import Dataset
from rateflow.sources.landing import list_landing, write_landing_files
from rateflow.storage.scratch import new_scratch_path


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads to a landing directory, list its files, and flag those not ingested into bronze."""
    dataset = Dataset(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    write_landing_files(dataset.uploads, landing_dir)
    return landing.landing_inventory(
        list_landing(spark, landing_dir), dataset.bronze, dataset.uploads
    )


def payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's layout and record count; use `gates.require_payloads` to raise on failure."""
    return landing.payload_report(Dataset(spark, data_dir).uploads)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the payloads, including those that the fixed schema ignores."""
    return landing.schema_drift(Dataset(spark, data_dir).uploads)


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate another file's records under a new name and would be double-counted."""
    return landing.duplicate_payloads(Dataset(spark, data_dir).uploads)


def hidden_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files whose new or revised values will never be ingested because the path was already processed."""
    dataset = Dataset(spark, data_dir)
    return landing.hidden_overwrites(dataset.uploads, dataset.bronze)


def series_presence_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected series missing from landing or silver; use `landing.require_series_presence` to raise."""
    dataset = Dataset(spark, data_dir)
    return landing.series_presence(dataset.markets, dataset.uploads, dataset.silver)


def layer_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's first failed quality gate; use `layers.require_layer_gates` to raise on failure."""
    dataset = Dataset(spark, data_dir)
    return layers.layer_gate_report(dataset.markets, dataset.bronze, dataset.silver)


def rows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows and loads per source file."""
    return counts.count_rows_per_source(Dataset(spark, data_dir).bronze)


def duplicate_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate merge keys in bronze; use `gates.require_unique_keys` to raise on failure."""
    return layers.duplicate_merge_keys(Dataset(spark, data_dir).bronze)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the silver merge and return change counts per file."""
    dataset = Dataset(spark, data_dir)
    return layers.merge_preview(dataset.bronze, dataset.silver)


def series_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver source files whose path matches both series, neither, or one only through a directory name."""
    return layers.series_routing_audit(Dataset(spark, data_dir).silver)


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each silver series lags behind bronze and the most up-to-date market."""
    dataset = Dataset(spark, data_dir)
    return coverage.series_freshness(dataset.markets, dataset.bronze, dataset.silver)


def zero_filled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold months in which a missing series is filled with zero."""
    return coverage.zero_filled_months(Dataset(spark, data_dir).silver)


def missing_observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business days and months missing from each silver series as ranges to backfill."""
    dataset = Dataset(spark, data_dir)
    return coverage.missing_observation_gaps(
        dataset.silver, dataset.markets, dataset.holidays
    )


def unrequested_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the silver series that no download request covers."""
    return coverage.unrequested_gaps(
        missing_observation_gaps(spark, data_dir), Dataset(spark, data_dir).requests
    )


def off_calendar_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver source files with rates on dates outside the expected calendar."""
    dataset = Dataset(spark, data_dir)
    return coverage.off_calendar_observations(
        dataset.silver, dataset.markets, dataset.holidays
    )


def overlap_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gold months distorted by overlapping or revised files, and the size of the distortion."""
    return layers.overlap_distortion(Dataset(spark, data_dir).silver)


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each silver series, such as unit errors and missing-data sentinel values."""
    return profiles.rate_outliers(Dataset(spark, data_dir).silver)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of silver rates across markets, per series and month."""
    return profiles.rate_quantiles(Dataset(spark, data_dir).silver)


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with estimated distinct observations per ingestion period to measure duplication in bronze."""
    return profiles.distinct_observations(Dataset(spark, data_dir).bronze)


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw values that silently parse to null rates."""
    return profiles.frequent_bad_values(Dataset(spark, data_dir).bronze)
