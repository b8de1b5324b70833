"""Data quality reports for bronze and silver, including a dry run of the merge between them."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.dates import month_key, month_start
from rateflow.functions.parsing import parse_failure_reason
from rateflow.functions.paths import file_name, path_matches
from rateflow.functions.rates import TICKS_PER_PERCENT, round_rate, to_ticks
from rateflow.operators import merge
from rateflow.operators.counts import count_parse_failures, row_count
from rateflow.operators.gathering import reduce_by_key
from rateflow.operators.monthly import filter_non_null_rates
from rateflow.operators.observations import (
    filter_null_keys,
    split_series,
    parse_observations,
    parse_valid_observations,
)
from rateflow.quality.gates import require_no_violations
from rateflow.schemas import (
    FILE_KEY,
    INTEREST,
    LOAD_ORDER,
    MARKET_KEY,
    OBSERVATION_KEY,
    SERIES,
    SILVER_KEY,
)

LAYER_GATES = ("bronze_empty", "null_key", "silver_empty")


def layer_gate_report(
    markets: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report row counts, parse failures and the first failed gate for each market in any of the input tables."""
    bronze_counts = count_parse_failures(parse_observations(bronze), MARKET_KEY)
    counts = (
        markets.select("market_id")
        .join(
            bronze_counts.withColumnRenamed("row_count", "bronze_rows"),
            "market_id",
            "full_outer",
        )
        .join(
            row_count(silver, MARKET_KEY).withColumnRenamed("row_count", "silver_rows"),
            "market_id",
            "full_outer",
        )
        .fillna(0)
    )
    failure_conditions = (
        F.col("bronze_rows") == 0,
        F.col("null_dates") > 0,
        F.col("silver_rows") == 0,
    )
    return counts.withColumn(
        "failed_gate", F.coalesce(*map(F.when, failure_conditions, LAYER_GATES))
    )


def require_layer_gates(
    report: DataFrame, gates: tuple[str, ...] = LAYER_GATES
) -> None:
    """Raise with the market count if any ``failed_gate`` in a `layer_gate_report` is one of ``gates``."""
    require_no_violations(
        report.filter(F.col("failed_gate").isin(*gates)),
        f"markets fail {' or '.join(gates)}",
    )


def bad_rows(
    bronze: DataFrame, columns: tuple[str, ...] = ("obs_date", "rate")
) -> DataFrame:
    """Return rows where any of the parsed ``columns`` is null, annotated by `with_parse_errors`."""
    return with_parse_errors(filter_null_keys(parse_observations(bronze), columns))


def with_parse_errors(parsed: DataFrame) -> DataFrame:
    """Replace the parsed columns with their failure reasons, ``date_problem`` and ``value_problem``."""
    error_cols = {
        "date_problem": parse_failure_reason(F.col("raw_date"), F.col("obs_date")),
        "value_problem": parse_failure_reason(F.col("raw_value"), F.col("rate")),
    }
    return parsed.withColumns(error_cols).drop("obs_date", "rate")


def duplicate_merge_keys(bronze: DataFrame) -> DataFrame:
    """Report duplicate merge keys, flagging those with conflicting rates in their latest load as ``is_ambiguous``.

    Nearly all keys are unique, so they are filtered out before counting distinct loads and rates.
    """

    def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        versions = df.groupBy(*keys, *LOAD_ORDER).agg(F.count("*").alias("copies"))
        return versions.withColumn(
            "key_rows", F.sum("copies").over(Window.partitionBy(*keys))
        ).filter("key_rows > 1")

    key_stats = (
        reduce_by_key(parse_valid_observations(bronze), SILVER_KEY, find_duplicates)
        .groupBy(*SILVER_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_distinct("ingested_at").alias("load_count"),
            # Wrap the rate in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("rate")).alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.max(F.struct("ingested_at", "rate"))["rate"].alias("last_high"),
            F.min(F.struct(-F.unix_micros("ingested_at"), "rate"))["rate"].alias(
                "last_low"
            ),
        )
    )
    is_ambiguous = ~F.col("last_high").eqNullSafe(F.col("last_low"))
    return key_stats.withColumn("is_ambiguous", is_ambiguous).drop(
        "last_high", "last_low"
    )


def merge_preview(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Dry-run the silver merge, counting inserted, updated, unchanged and kept keys and null-date rows per file."""
    classified = merge.classify_changes(
        silver, parse_observations(bronze), SILVER_KEY, LOAD_ORDER
    )
    change = F.col("change")
    return classified.groupBy(*FILE_KEY).agg(
        F.count_if(change == merge.INSERT).alias("inserted"),
        F.count_if(change == merge.UPDATE).alias("updated"),
        F.count_if(change == merge.UNCHANGED).alias("unchanged"),
        F.count_if(change == merge.KEEP).alias("kept"),
        F.sum(
            F.when(change == merge.NULL_KEY, F.col("source_rows")).otherwise(0)
        ).alias("null_keys"),
    )


def overlap_distortion(silver: DataFrame) -> DataFrame:
    """Find months whose gold values are affected by duplicate or conflicting rows for the same date.

    Silver keeps every file's copy of a date, so gold's ``nominal_rate`` weights each day by its row count, whereas
    ``even_nominal_rate`` weights all days equally. If a month has several inflation rates, gold uses the maximum.
    """
    is_interest = F.col("series") == INTEREST
    daily_stats = (
        split_series(filter_non_null_rates(silver))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.sum(to_ticks(F.col("rate"))) / TICKS_PER_PERCENT).alias("total"),
            F.min("rate").alias("lowest"),
            F.max("rate").alias("highest"),
        )
    )
    interest_count = F.when(is_interest, F.col("copies"))
    interest_sum = F.when(is_interest, F.col("total"))
    return (
        daily_stats.groupBy("market_id", month_start("obs_date").alias("month"))
        .agg(
            F.count_if(interest_count > 1).cast("int").alias("repeated_days"),
            round_rate(F.sum(interest_sum) / F.sum(interest_count)).alias(
                "nominal_rate"
            ),
            round_rate(F.avg(interest_sum / interest_count)).alias("even_nominal_rate"),
            F.max(F.when(~is_interest, F.col("highest"))).alias("inflation_rate"),
            F.min(F.when(~is_interest, F.col("lowest"))).alias("lowest_inflation_rate"),
        )
        .filter(
            "nominal_rate <> even_nominal_rate OR inflation_rate <> lowest_inflation_rate"
        )
        .withColumn("month", month_key("month"))
    )


def series_routing_audit(silver: DataFrame) -> DataFrame:
    """Report source files in silver whose path matches both series, neither, or one only in a directory name."""

    def count_series_matches(text: Column) -> Column:
        return sum(path_matches(text, name).cast("int") for name in SERIES)

    path = F.col("source_file")
    match_count = count_series_matches(path)
    lowercase_match_count = count_series_matches(
        F.translate(path, ascii_uppercase, ascii_lowercase)
    )
    problem = (
        F.when(match_count > 1, "both")
        .when(
            match_count == 0,
            F.when(lowercase_match_count > 0, "wrong_case").otherwise("neither"),
        )
        .when(count_series_matches(file_name(path)) == 0, "folder_only")
    )
    return (
        silver.filter(problem.isNotNull())
        .groupBy(*FILE_KEY)
        .agg(
            problem.alias("problem"),
            F.count("*").alias("row_count"),
            F.count_distinct(month_start("obs_date")).alias("month_count"),
        )
    )
