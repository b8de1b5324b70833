"""Builders for small test tables. All markets, files and rates are synthetic."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateflow.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from rateflow.sources.datasets import INPUT_SCHEMAS
from rateflow.sources.tables import PARTITION_COLUMN, Table


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. Dates and UTC timestamps may be ISO strings, and decimals may be any numeric type."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: _to_arrow_value(value, field.type)
            for field, value in zip(fields, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def frame(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame, filling omitted trailing columns with nulls."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def bronze(*rows: Sequence) -> DataFrame:
    """Build a bronze DataFrame from (market, raw date, raw value, ingestion time, file) rows."""
    return frame(BRONZE_SCHEMA, rows)


def silver(*rows: Sequence) -> DataFrame:
    """Build a silver DataFrame from (market, file, date, rate) rows."""
    return frame(SILVER_SCHEMA, rows)


def markets(*rows: Sequence) -> DataFrame:
    """Build a markets DataFrame from (ID, name, area, parent, weight, calendar) rows."""
    return frame(INPUT_SCHEMAS["markets"], rows)


def uploads(*rows: Sequence) -> DataFrame:
    """Build a landing files DataFrame from (market, path, upload time, content) rows, assigning sequential IDs."""
    return frame(
        INPUT_SCHEMAS["landing_files"],
        [(index, *row) for index, row in enumerate(rows)],
    )


def requests(*rows: Sequence) -> DataFrame:
    """Build an extract requests DataFrame from (ID, market, series, start date, end date) rows."""
    return frame(INPUT_SCHEMAS["extract_requests"], rows)


def month_after(months: int, year: int = 2020) -> date:
    """Return the first day of the month that is ``months`` after January of ``year``."""
    return date(year + months // 12, months % 12 + 1, 1)


def monthly(
    market_id: int, series: str, rates: Iterable[float | None], year: int = 2020
) -> list[tuple]:
    """Build silver rows for consecutive months, skipping months whose rate is None."""
    return [
        (market_id, f"{series}.json", month_after(offset, year), round(float(rate), 4))
        for offset, rate in enumerate(rates)
        if rate is not None
    ]


def make_payload(*records: tuple[str | None, str | None]) -> str:
    """Build the JSON content of a downloaded file from (date, value) records."""
    return json.dumps(
        [{"data": day, "valor": value} for day, value in records], indent=2
    )


def write_landing_file(folder: str, path: str, content: str) -> Path:
    file = Path(folder, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(content, encoding="utf-8")
    return file


def list_table_files(table: Table) -> set[Path]:
    return set(Path(table.path).glob(f"{PARTITION_COLUMN}=*/*.parquet"))


def partitions_rewritten_since(files_before: set[Path], table: Table) -> list[int]:
    """Return the partitions in which any of ``files_before`` no longer exists."""
    return sorted(
        {
            int(file.parent.name.partition("=")[2])
            for file in files_before - list_table_files(table)
        }
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls first, converting decimals to floats and dates and timestamps to ISO strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    function: Callable[[Column], Column], values: Sequence, data_type: str = "string"
) -> list:
    """Apply the column function to each value and return the results in input order."""
    result_df = frame(f"place int, value {data_type}", enumerate(values)).select(
        "place", function(F.col("value"))
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def _to_arrow_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M")
    return value.isoformat() if isinstance(value, date) else value
