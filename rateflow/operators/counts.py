"""Row counts for data quality checks and lineage audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.operators.observations import any_null
from rateflow.schemas import FILE_KEY


def row_count(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` per key, or overall if ``keys`` is empty."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def count_null_keys(
    df: DataFrame, columns: Sequence[str] = ("obs_date",), keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows with a null in any of ``columns`` as ``null_keys``, per key or overall."""
    return df.groupBy(*keys).agg(F.count_if(any_null(columns)).alias("null_keys"))


def count_parse_failures(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the parsed rows, null dates and null rates per key."""
    return parsed_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count("obs_date")).alias("null_dates"),
        (F.count("*") - F.count("rate")).alias("null_rates"),
    )


def count_rows_per_source(bronze: DataFrame) -> DataFrame:
    """Return the row count, load count and first and last ingestion times for each source file in bronze."""
    loads = row_count(bronze, (*FILE_KEY, "ingested_at"))
    return loads.groupBy(*FILE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("load_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
