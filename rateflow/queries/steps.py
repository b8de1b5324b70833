"""Individual steps of the bronze, silver and gold stages, run in isolation to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.analytics import real_rates
from rateflow.functions import dates, parsing, paths, rates
from rateflow.functions.payloads import parse_payload
from rateflow.operators import counts, merge, monthly, observations, windows
from rateflow.plans.backfill import filter_requested_ranges
from rateflow.quality import gates
from rateflow.schemas import (
    FILE_KEY,
    GOLD_KEY,
    INFLATION,
    INTEREST,
    LOAD_ORDER,
    MARKET_KEY,
    SILVER_KEY,
)
from rateflow.sources import landing, merging
from rateflow.sources.datasets import Dataset
from rateflow.sources.lakehouse import Lakehouse
from rateflow.storage.files import write_files
from rateflow.storage.metastore import scratch_namespace
from rateflow.storage.scratch import materialize, new_scratch_path
from rateflow.streaming.sinks import append_sink


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write well-formed uploads to files and read them with Spark's JSON reader, as JSON arrays or JSON Lines."""
    uploads = Dataset(spark, data_dir).uploads
    files = materialize(
        uploads.select(
            F.col("upload_id").cast("string").alias("name"),
            "content",
            parse_payload(F.col("content"))["status"].alias("layout"),
        )
    )

    def scan_layout(layout: str) -> DataFrame:
        scratch_dir = new_scratch_path(spark, layout)
        write_files(files.filter(F.col("layout") == layout), scratch_dir)
        return observations.with_source_file(
            landing.json_scan(spark, scratch_dir, multiline=layout == "array")
        )

    records = (
        scan_layout("array")
        .unionByName(scan_layout("lines"))
        .toDF("raw_date", "raw_value", "source_file")
    )
    upload_id = paths.file_name(F.col("source_file")).cast("bigint")
    return records.select(upload_id.alias("upload_id"), "raw_date", "raw_value")


def file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing directory to an append sink, and return each file's key and size."""
    lake = Lakehouse.scratch(spark)
    landing.write_landing_files(Dataset(spark, data_dir).uploads, lake.landing)
    files = landing.file_stream(spark, lake.landing, lake.progress("files")).select(
        *landing.UPLOAD_KEY,
        F.octet_length("content").cast("bigint").alias("size_bytes")
    )
    append_sink(files, lake.path("files"), lake.progress("files"))
    return spark.read.schema(files.schema).parquet(lake.path("files"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a partitioned copy of silver and read it back by path."""
    table = Lakehouse.scratch(spark).silver
    table.overwrite(Dataset(spark, data_dir).silver)
    return table.read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of silver with the bronze rows that have valid dates, and read it back from the catalog."""
    with scratch_namespace(spark) as namespace:
        dataset = Dataset(spark, data_dir)
        table = Lakehouse.scratch(spark, namespace=namespace).silver
        table.overwrite(dataset.silver)
        table.overwrite(_dated(dataset))
        return materialize(table.read())


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key in bronze or silver by the change that a merge would apply."""
    dataset = Dataset(spark, data_dir)
    return merge.classify_changes(
        dataset.silver, _dated(dataset), SILVER_KEY, LOAD_ORDER
    ).drop("source_rows")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze rows with valid dates into silver, without running quality gates or writing the result."""
    dataset = Dataset(spark, data_dir)
    return merge.upsert(dataset.silver, _dated(dataset), SILVER_KEY, LOAD_ORDER)


def create_or_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from bronze rows with valid dates, then upsert the same rows, which resolves duplicate keys."""
    source = _dated(Dataset(spark, data_dir))
    table = Lakehouse.scratch(spark).silver
    merging.create_or_upsert(source, table, SILVER_KEY, LOAD_ORDER)
    merging.create_or_upsert(source, table, SILVER_KEY, LOAD_ORDER)
    return table.read()


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date in bronze with its row count and parsed date."""
    date_counts = counts.row_count(Dataset(spark, data_dir).bronze, ["raw_date"])
    return date_counts.withColumn("obs_date", parsing.parse_date(F.col("raw_date")))


def parse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in bronze with its row count and parsed rate."""
    value_counts = counts.row_count(Dataset(spark, data_dir).bronze, ["raw_value"])
    return value_counts.withColumn("rate", parsing.parse_rate(F.col("raw_value")))


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with parsed date and rate columns alongside the raw strings."""
    return _typed(Dataset(spark, data_dir))


def drop_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze and drop the raw columns as for silver, without running quality gates."""
    return observations.drop_raw_columns(_typed(Dataset(spark, data_dir)))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows without a valid date."""
    return observations.filter_null_keys(_typed(Dataset(spark, data_dir)))


def path_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each silver source file's path matches the interest series and the inflation series."""
    files = Dataset(spark, data_dir).silver.select(*FILE_KEY).distinct()
    flags = {"is_interest": INTEREST, "is_inflation": INFLATION}
    return files.withColumns(
        {
            flag: paths.path_matches(F.col("source_file"), series)
            for flag, series in flags.items()
        }
    )


def split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row once per series that its source path matches."""
    return observations.split_series(Dataset(spark, data_dir).silver)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter silver to the date ranges requested for each market and series."""
    dataset = Dataset(spark, data_dir)
    return filter_requested_ranges(
        observations.split_series(dataset.silver), dataset.requests
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per market."""
    return counts.row_count(Dataset(spark, data_dir).silver, MARKET_KEY)


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows without a valid date per market."""
    return counts.count_null_keys(_typed(Dataset(spark, data_dir)), keys=MARKET_KEY)


def check_bronze_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row count and whether it passes the non-empty check."""
    return gates.check_not_empty(Dataset(spark, data_dir).bronze)


def check_silver_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver row count and whether it passes the non-empty check."""
    return gates.check_not_empty(Dataset(spark, data_dir).silver)


def check_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that would fail a strict run, with their null date counts."""
    return gates.check_keys_not_null(_typed(Dataset(spark, data_dir)), keys=FILE_KEY)


def check_series_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected series missing from bronze for each registered market."""
    dataset = Dataset(spark, data_dir)
    return gates.check_series_present(dataset.bronze, dataset.markets)


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per market and month."""
    silver_with_month = Dataset(spark, data_dir).silver.withColumn(
        "month", dates.month_key("obs_date")
    )
    return counts.row_count(silver_with_month, GOLD_KEY)


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily interest rate per market and month, to eight decimal places."""
    return _formatted(_interest(Dataset(spark, data_dir).silver))


def monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum inflation rate per market and month."""
    return _formatted(_inflation(Dataset(spark, data_dir).silver))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join monthly interest and inflation, leaving nulls where a series has no value for the month."""
    silver = Dataset(spark, data_dir).silver
    return _formatted(monthly.align_series(_interest(silver), _inflation(silver)))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the aligned series with zero."""
    return observations.fill_missing(
        align_series(spark, data_dir), ["interest", "inflation"]
    )


def rate_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly inflation to a growth factor, to log growth and back to a fraction, and compute the real rate."""
    inflation = F.col("inflation")
    real_rate = rates.to_percent(rates.real_rate(F.col("interest"), inflation))
    return fill_missing(spark, data_dir).select(
        "market_id",
        "month",
        rates.growth_factor(inflation).alias("growth_factor"),
        rates.log_growth(inflation).alias("log_growth"),
        rates.from_log_growth(rates.log_growth(inflation)).alias("fraction"),
        rates.round_rate(real_rate).cast("decimal(25,4)").alias("real_rate"),
    )


def trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each market's inflation over a trailing 12-row window."""
    return windows.trailing_sum(monthly_max(spark, data_dir), "inflation")


def rolling_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each market's inflation over a trailing 12-row window, without rounding."""
    return windows.rolling_compound(monthly_max(spark, data_dir), "inflation")


def monthly_real_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold measures without writing them, sorted by descending month within each market."""
    return windows.sort_latest_first(
        real_rates.compute_monthly_real_rates(Dataset(spark, data_dir).silver)
    )


def _typed(dataset: Dataset) -> DataFrame:
    return observations.parse_observations(dataset.bronze)


def _dated(dataset: Dataset) -> DataFrame:
    return observations.parse_valid_observations(dataset.bronze)


def _interest(silver: DataFrame) -> DataFrame:
    monthly_means = monthly.monthly_mean(
        silver.filter(observations.in_series(silver, INTEREST)), name="interest"
    )
    return monthly_means.withColumn("interest", F.col("interest").cast("decimal(14,8)"))


def _inflation(silver: DataFrame) -> DataFrame:
    return monthly.monthly_max(
        silver.filter(observations.in_series(silver, INFLATION)), name="inflation"
    )


def _formatted(monthly_rates: DataFrame) -> DataFrame:
    return monthly_rates.withColumn("month", dates.month_key("month"))
