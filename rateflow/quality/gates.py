"""Data quality gates. ``check_`` functions return results as a DataFrame; ``require_`` functions raise on failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.payloads import parse_payload
from rateflow.operators.counts import count_null_keys, row_count
from rateflow.operators.observations import split_series
from rateflow.schemas import FILE_KEY, SERIES, SERIES_KEY
from rateflow.storage.scratch import materialize_with_metrics

MAX_ROWS_IN_MESSAGE = 20


class GateError(ValueError):
    """Raised when a quality gate fails. ``count`` is the number of violations; ``violations``, if set, lists them."""

    def __init__(
        self, message: str, count: int = 0, violations: DataFrame | None = None
    ):
        super().__init__(message)
        self.count = count
        self.violations = violations


def require_no_violations(
    violations: DataFrame, description: str, weight: str | None = None
) -> DataFrame:
    """Raise with the violation count (or the sum of the ``weight`` column) if nonzero; else return ``violations``."""
    violations, count = materialize_with_metrics(
        violations, F.sum(weight) if weight else F.count("*")
    )
    if count:
        raise GateError(
            f"{count} {description}: {format_sample_rows(violations)}",
            count,
            violations,
        )
    return violations


def format_sample_rows(df: DataFrame) -> str:
    """Format the first `MAX_ROWS_IN_MESSAGE` rows, in sorted order, for a log or error message."""
    sample_rows = df.orderBy(*df.columns).take(MAX_ROWS_IN_MESSAGE + 1)
    formatted = [
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in sample_rows
    ]
    return "; ".join(formatted[:MAX_ROWS_IN_MESSAGE]) + (
        "; ..." if len(formatted) > MAX_ROWS_IN_MESSAGE else ""
    )


def check_not_empty(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and a ``passed`` flag."""
    return row_count(df).withColumn("passed", F.col("row_count") > 0)


def require_rows(df: DataFrame, layer: str) -> None:
    """Raise if a layer is empty. The scan stops at the first row found."""
    if df.isEmpty():
        raise GateError(f"The {layer} layer is absent or has 0 rows")


def check_keys_not_null(
    df: DataFrame, columns: Sequence[str] = ("obs_date",), keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keys`` groups that have nulls in ``columns``, with the affected row count as ``null_keys``."""
    return count_null_keys(df, columns, keys).filter(F.col("null_keys") > 0)


def require_keys_not_null(
    df: DataFrame, columns: Sequence[str] = ("obs_date",), keys: Sequence[str] = ()
) -> None:
    """Raise if any of ``columns`` contains nulls, reporting the affected row count."""
    require_no_violations(
        check_keys_not_null(df, columns, keys),
        f"rows have a null {' or '.join(columns)}",
        "null_keys",
    )


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their row counts."""
    return row_count(df, keys).filter(F.col("row_count") > 1).dropna(subset=list(keys))


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if a merge source contains duplicate keys."""
    require_no_violations(check_unique_keys(df, keys), "merge keys are repeated")


def check_payloads(files: DataFrame) -> DataFrame:
    """Replace each file's content with its parse ``status``, ``record_count`` and ``passed`` (at least one record)."""
    metadata_cols = [name for name in files.columns if name != "content"]
    parsed = files.select(
        *metadata_cols, F.inline(F.array(parse_payload(F.col("content"))))
    )
    record_count = F.coalesce(F.array_size("records"), F.lit(0)).cast("bigint")
    return parsed.select(
        *metadata_cols,
        "status",
        record_count.alias("record_count"),
        (record_count > 0).alias("passed"),
    )


def require_payloads(files: DataFrame) -> None:
    """Raise if any files are empty or unparseable, listing them in the error."""
    rejected = (
        check_payloads(files)
        .filter(~F.col("passed"))
        .select("market_id", "file_path", "status")
    )
    require_no_violations(rejected, "landed files hold no records")


def get_expected_series(
    markets: DataFrame, expected: Sequence[str] = SERIES
) -> DataFrame:
    """Return one row per market and expected series."""
    return markets.select("market_id", F.explode(F.lit(list(expected))).alias("series"))


def get_present_series(df: DataFrame, expected: Sequence[str] = SERIES) -> DataFrame:
    """Return the distinct market and series pairs in ``df``, deriving the series from ``source_file``."""
    return split_series(df.select(*FILE_KEY), expected).select(*SERIES_KEY).distinct()


def check_series_present(
    df: DataFrame, markets: DataFrame, expected: Sequence[str] = SERIES
) -> DataFrame:
    """Return each registered market's expected series that are missing from ``df``."""
    return get_expected_series(markets, expected).join(
        get_present_series(df, expected), list(SERIES_KEY), "left_anti"
    )


def require_series_present(
    df: DataFrame, markets: DataFrame, expected: Sequence[str] = SERIES
) -> None:
    """Raise if any expected series are missing, listing them in the error."""
    require_no_violations(
        check_series_present(df, markets, expected), "expected series are missing"
    )
