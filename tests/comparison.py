"""Compare a Spark result with the result of a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rateflow.sources.datasets import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = actual_df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = (
            table[field.name].to_numpy(zero_copy_only=False)
            for table in (actual, expected)
        )
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(left, right, rtol=1e-9, atol=1e-11, equal_nan=True)
        else:
            is_equal = (left == right) | ((left != left) & (right != right))
        mismatches = np.flatnonzero(~is_equal)
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, "
            f"such as {actual.take(mismatches[:2]).to_pylist()} instead of {expected.take(mismatches[:2]).to_pylist()}"
        )
        assert actual[field.name].null_count == expected[field.name].null_count


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    type_names = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, type_names))
