"""Tests for partition-level merges, with large batches simulated by lowering the broadcast threshold."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rateflow.operators.gathering import ROWS_PER_TASK_CONF, repartition_for_write
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from rateflow.operators.merge import compute_changes, merge_with_change_flags, upsert
from rateflow.schemas import LOAD_ORDER, SILVER_KEY, TIMESTAMPED_SILVER_SCHEMA
from rateflow.sources.merging import create_or_upsert, merge_into
from rateflow.streaming.layers import maintain_gold, upsert_silver
from tests.builders import (
    bronze,
    list_table_files,
    frame,
    partitions_rewritten_since,
    collect_sorted_rows,
    silver,
)
from tests.test_scaling import get_query_plan

MARKETS = range(30)
KEY = (1, "a", "2020-01-01")


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure(MAX_BROADCAST_BYTES_CONF, 0)


@pytest.fixture
def shuffles(monkeypatch):
    """Record the observation-level shuffles in the query plan of every DataFrame a test writes."""
    exchanges = []
    original_init = DataFrameWriter.__init__

    def record_shuffles(writer, df):
        exchanges.extend(
            re.findall(
                r"^\(\d+\) Exchange\nInput .*obs_date#.*",
                get_query_plan(df),
                re.MULTILINE,
            )
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffles)
    return exchanges


def load(markets, day, value, ingested_at):
    return bronze(
        *[(market, day, value, ingested_at, "selic.json") for market in markets]
    )


def run_job_with_revision(lake, job, shuffles):
    """Run ``job`` on January, then on a revision, a stale row and February. Return the table and its first-run files."""
    lake.bronze.append(load(MARKETS, "31/01/2020", "1", "2020-03-02"))
    files_before = list_table_files(job(lake))
    late_df = load([0], "31/01/2020", "2", "2020-03-03").union(
        load([1], "31/01/2020", "9", "2020-03-01")
    )
    lake.bronze.append(late_df.union(load(MARKETS, "28/02/2020", "3", "2020-03-03")))
    shuffles.clear()
    return job(lake), files_before


def expected_revised_rates():
    return [(market, rate) for market in MARKETS for rate in (1 + (market == 0), 3)]


def test_large_silver_upsert_shuffles_once(lake, shuffles):
    table, files_before = run_job_with_revision(lake, upsert_silver, shuffles)
    assert (
        collect_sorted_rows(table.read(), "market_id", "rate")
        == expected_revised_rates()
    )
    assert partitions_rewritten_since(files_before, table) == [202001]
    assert len(shuffles) == 1


def test_repartition_splits_skewed_partition_and_limits_partitions_per_task(
    spark, configure
):
    configure(ROWS_PER_TASK_CONF, 500)
    period = F.greatest(F.floor(F.col("id") / 500), F.lit(5))
    df, _ = repartition_for_write(spark.range(5_000), ["id"], period)
    grouped_by_task = df.select(
        F.spark_partition_id().alias("task"), period.alias("period")
    ).groupBy("task")
    task_stats = collect_sorted_rows(
        grouped_by_task.agg(F.count("*"), F.count_distinct("period"))
    )
    assert len(task_stats) == 10
    assert all(
        400 < row_count < 600 and period_count <= 2
        for _, row_count, period_count in task_stats
    )


def test_hot_key_is_merged_without_window_function(lake, configure):
    configure(ROWS_PER_TASK_CONF, 20)
    lake.silver.overwrite(silver((*KEY, 1)))
    source_df = silver(*[(*KEY, rate) for rate in range(100)])
    assert (
        merge_with_change_flags(
            lake.silver.read(), source_df, SILVER_KEY, lake.silver.partition, ["rate"]
        )
        is None
    )
    merge_into(source_df, lake.silver, SILVER_KEY, ["rate"])
    assert collect_sorted_rows(lake.silver.read()) == [(*KEY, 99)]


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ([(*KEY, 5), (*KEY, 6)], "Repeated merge key"),
        ([(1, "a", None, 5)], "Null merge key"),
    ],
)
def test_large_merge_with_duplicate_or_null_keys_fails_without_writing(
    lake, source, message
):
    lake.silver.overwrite(silver((*KEY, 1)))
    with pytest.raises(Exception, match=message):
        merge_into(silver(*source), lake.silver, SILVER_KEY)
    assert collect_sorted_rows(lake.silver.read()) == [(*KEY, 1)]


def test_compression_defaults_to_zstd_unless_session_sets_codec(lake, configure):
    lake.silver.overwrite(silver((*KEY, 1)))
    assert [file.suffixes[-2] for file in list_table_files(lake.silver)] == [".zstd"]
    configure("spark.sql.parquet.compression.codec", "snappy")
    lake.silver.overwrite(silver((*KEY, 1)))
    assert [file.suffixes[-2] for file in list_table_files(lake.silver)] == [".snappy"]


def test_large_gold_update_shuffles_observations_once(lake, shuffles):
    gold_table, _ = run_job_with_revision(lake, maintain_gold, shuffles)
    assert (
        collect_sorted_rows(gold_table.read(), "market_id", "nominal_rate")
        == expected_revised_rates()
    )
    assert len(shuffles) == 1


def test_upsert_handles_initial_load_duplicates_in_one_shuffle(lake, shuffles):
    rates = [(), (None,), (1,), (2,), (1, 1), (1, 2), (None, 2, 3)]
    cases = list(
        enumerate(
            (target_rates, source_rates)
            for target_rates in rates
            for source_rates in rates
        )
    )
    initial_df = silver(
        *[
            (market, *KEY[1:], rate)
            for market, (target_rates, _) in cases
            for rate in target_rates
        ]
    )
    initial_df = initial_df.union(
        silver(
            (None, "a", "2020-01-01", 4),
            (None, "a", "2020-01-01", 5),
            (1, None, "2020-01-01", 6),
        )
    )
    source_rows = [
        (market, *KEY[1:], rate, "2020-02-01")
        for market, (_, source_rates) in cases
        for rate in source_rates
    ]
    source_df = frame(TIMESTAMPED_SILVER_SCHEMA, source_rows)

    create_or_upsert(initial_df, lake.silver, SILVER_KEY, LOAD_ORDER)
    shuffles.clear()
    changes_df = create_or_upsert(source_df, lake.silver, SILVER_KEY, LOAD_ORDER)
    assert len(shuffles) == 1
    assert collect_sorted_rows(changes_df) == collect_sorted_rows(
        compute_changes(initial_df, source_df, SILVER_KEY, LOAD_ORDER)
    )
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(
        upsert(initial_df, source_df, SILVER_KEY, LOAD_ORDER)
    )
