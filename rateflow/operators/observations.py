"""Row-level transformations from raw records to typed observations of a series. None of them shuffles."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.functions.parsing import parse_date, parse_rate
from rateflow.functions.paths import path_matches, series_in_path
from rateflow.schemas import DATE_FORMAT, SERIES


def with_ingest_time(records: DataFrame) -> DataFrame:
    """Add ``ingested_at``, the processing time, which is constant within a query or micro-batch."""
    return records.withColumn("ingested_at", F.current_timestamp())


def with_source_file(records: DataFrame) -> DataFrame:
    """Add ``source_file``, the full path of each row's file. The input must come directly from a file reader."""
    return records.withColumn("source_file", F.col("_metadata.file_path"))


def parse_observations(
    bronze: DataFrame,
    date_format: str = DATE_FORMAT,
    precision: int = 10,
    scale: int = 4,
) -> DataFrame:
    """Parse the raw strings into ``obs_date`` and ``rate``. Invalid values become null."""
    return bronze.withColumns(
        {
            "obs_date": parse_date(F.col("raw_date"), date_format),
            "rate": parse_rate(F.col("raw_value"), precision, scale),
        }
    )


def drop_raw_columns(df: DataFrame) -> DataFrame:
    """Drop the bronze columns that silver does not store."""
    return df.drop("raw_date", "raw_value", "ingested_at")


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of ``columns`` is null."""
    return reduce(or_, [F.col(name).isNull() for name in columns])


def filter_null_keys(
    df: DataFrame, columns: Sequence[str] = ("obs_date",)
) -> DataFrame:
    """Return the rows in which any of ``columns`` is null."""
    return df.filter(any_null(columns))


def filter_date_range(
    df: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Return the observations from ``start`` to ``end``, inclusive."""
    return df.filter(F.col("obs_date").between(start, end))


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: float | None = 0
) -> DataFrame:
    """Replace nulls in ``columns`` and keep their types. ``None`` leaves them null."""
    return df if value is None else df.fillna(value, subset=list(columns))


def in_series(df: DataFrame, name: str) -> Column:
    """Return a predicate for one series, using the ``series`` column if present and the file path otherwise."""
    if "series" in df.columns:
        return F.col("series") == name
    return path_matches(F.col("source_file"), name)


def split_series(df: DataFrame, names: Sequence[str] = SERIES) -> DataFrame:
    """Add ``series``, emitting one row per series name in the file path. Rows without a match are dropped."""
    matched_series = series_in_path(F.col("source_file"), names)
    return df.withColumn("series", F.explode(matched_series)).filter(
        F.col("series").isNotNull()
    )


def parse_valid_observations(bronze: DataFrame, need_rate: bool = False) -> DataFrame:
    """Parse raw rows, keep those with a valid date (and rate, if ``need_rate``), and drop the raw string columns."""
    is_valid = ~any_null(("obs_date", "rate") if need_rate else ("obs_date",))
    # Predicate pushdown would move a filter below the projection and parse every row twice. A generator avoids this.
    explode_if_valid = F.explode(F.when(is_valid, F.lit([True])))
    return (
        parse_observations(bronze)
        .withColumn("_valid", explode_if_valid)
        .drop("_valid", "raw_date", "raw_value")
    )


def deliveries(bronze: DataFrame, need_rate: bool = False) -> DataFrame:
    """Return the `parse_valid_observations` of the raw log, labelled by series and not deduplicated."""
    return split_series(parse_valid_observations(bronze, need_rate))
