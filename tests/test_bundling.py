"""Tests for shuffle volume in initial loads and large merges, and for lossless row packing."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rateflow.operators import gathering
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from rateflow.schemas import SILVER_KEY, TIMESTAMPED_SILVER_SCHEMA
from rateflow.sources.merging import create_or_upsert, prune_target
from rateflow.storage.scratch import materialize
from tests.builders import frame, collect_sorted_rows, silver
from tests.test_scaling import get_query_plan

MARKET_MONTHS = [(market, f"2020-0{month}") for market in range(5) for month in (1, 2)]


def make_daily_rates(rate):
    rows = [
        (market, "selic.json", f"{month}-{day:02}", rate)
        for market, month in MARKET_MONTHS
        for day in range(1, 21)
    ]
    return materialize(silver(*rows).coalesce(1))


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a list that collects a row-count Observation for each pre-write shuffle."""
    observations = []
    dataframe_cls = type(spark.range(0))

    def with_row_count(shuffle_fn):
        def wrapper(df, *args):
            observations.append(Observation())
            return shuffle_fn(
                df.observe(observations[-1], F.count("*").alias("rows")), *args
            )

        return wrapper

    for method_name in ("hint", "repartitionById"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            with_row_count(getattr(dataframe_cls, method_name)),
        )
    return observations


def test_initial_load_shuffles_one_row_per_series_month(lake, shuffled):
    create_or_upsert(make_daily_rates(1), lake.silver, SILVER_KEY)
    assert [observation.get["rows"] for observation in shuffled] == [len(MARKET_MONTHS)]
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(
        make_daily_rates(1)
    )


def test_large_merge_shuffles_one_row_per_series_month_from_each_side(
    lake, configure, shuffled
):
    configure(MAX_BROADCAST_BYTES_CONF, 0)
    lake.silver.overwrite(make_daily_rates(1))
    shuffled.clear()
    create_or_upsert(make_daily_rates(2), lake.silver, SILVER_KEY)
    assert [observation.get["rows"] for observation in shuffled] == [
        2 * len(MARKET_MONTHS)
    ]
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(
        make_daily_rates(2)
    )


def test_batch_above_broadcast_threshold_does_not_materialize_lookup(
    lake, configure, monkeypatch
):
    configure(MAX_BROADCAST_BYTES_CONF, 100)
    batch_df = make_daily_rates(1)
    lake.silver.overwrite(batch_df.union(silver((1, "selic.json", "2019-12-31", 7))))
    monkeypatch.setattr(
        "rateflow.storage.scratch.write_parquet",
        lambda *_: pytest.fail("A lookup was stored"),
    )
    assert collect_sorted_rows(
        prune_target(batch_df, lake.silver, SILVER_KEY)
    ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_packing_preserves_nulls_and_duplicates_across_arrow_batch_sizes(
    configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    series_keys = [
        (market, name)
        for market in (None, 0, 2**62 + 1)
        for name in (None, "", "preço.json")
    ]
    observations = [
        (day, rate)
        for day in (None, "1500-03-01", "2020-01-01")
        for rate in (None, 0, -1.5, -1.5)
    ]
    df = frame(
        TIMESTAMPED_SILVER_SCHEMA,
        [
            (*key, *obs, ts)
            for key in series_keys
            for obs in observations
            for ts in (None, "2020-02-01")
        ],
    )
    df = df.withColumn(
        "ratio",
        F.when(F.col("rate") == 0, float("nan")).otherwise(
            F.col("rate").cast("double")
        ),
    )

    def shuffle_by_market(input_df):
        return gathering.shuffle_packed_rows(
            input_df, lambda packed_df: packed_df.repartition("market_id")
        )

    assert "MapInArrow" in get_query_plan(shuffle_by_market(df))
    assert shuffle_by_market(df).dtypes == df.dtypes
    assert sorted(map(repr, shuffle_by_market(df).collect())) == sorted(
        map(repr, df.collect())
    )
    assert shuffle_by_market(df.limit(0)).isEmpty()


def test_rows_with_nested_columns_are_shuffled_without_packing():
    df = make_daily_rates(1).withColumn("notes", F.array("source_file"))
    shuffled_df = gathering.shuffle_packed_rows(
        df, lambda input_df: input_df.repartition("market_id")
    )
    assert "MapInArrow" not in get_query_plan(shuffled_df)
    assert sorted(shuffled_df.collect()) == sorted(df.collect())
