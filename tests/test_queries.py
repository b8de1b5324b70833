"""Tests that queries expressible in SQL match their reference SQL on typical and edge-case data."""

import pytest

from rateflow.catalog import discover_queries
from rateflow.queries.sql import statement
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_bronze_ingest_loads_all_records_with_one_timestamp_per_file(spark, data_dir):
    ingested_df = discover_queries()["bronze_ingest"](spark, data_dir)
    reference_sql = f"WITH {statement('shared/folder')} SELECT market_id, raw_date, raw_value, source_file FROM landed"
    assert_same_rows(ingested_df.drop("ingested_at"), run_sql(reference_sql, data_dir))
    files_df = ingested_df.select("market_id", "source_file", "ingested_at").distinct()
    assert files_df.dropna().count() == files_df.drop("ingested_at").distinct().count()
