"""Tests for jobs on large tables, simulated by lowering the broadcast threshold and the rows-per-task limit."""

import re

import pytest
from pyspark.sql import functions as F

from rateflow.analytics.interest import compute_rolling_volatility
from rateflow.operators import joins
from rateflow.operators.gathering import ROWS_PER_TASK_CONF
from rateflow.operators.merge import upsert
from rateflow.plans.gold import read_gold_source, rebuild_gold, refresh_gold
from rateflow.plans.quarantine import reprocess_bad_rows
from rateflow.quality.layers import duplicate_merge_keys
from rateflow.schemas import SILVER_KEY
from rateflow.storage.parquet import parquet_write_settings
from rateflow.streaming.values import alert_on_revisions
from tests.builders import bronze, frame, collect_sorted_rows, silver
from tests.test_scaling import get_query_plan

MARKETS = range(400)
MARKET_SUBSET = range(20)


@pytest.fixture
def stored():
    return silver(*[(market, "selic.json", "2020-01-31", 1) for market in MARKETS])


@pytest.fixture
def shuffled_facts(configure, monkeypatch):
    """Return a list that collects the fact-side row count of each non-broadcast join."""
    configure(joins.MAX_BROADCAST_BYTES_CONF, 600)
    row_counts = []
    original_salted_join = joins.salted_join

    def salted_join_spy(facts_df, *args):
        row_counts.append(facts_df.count())
        return original_salted_join(facts_df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    return row_counts


def load(markets, value, day):
    return bronze(
        *[(market, "31/01/2020", value, day, "selic.json") for market in markets]
    )


def get_shuffle_partition_counts(df):
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(.*, (\d+)\)", get_query_plan(df)
        )
    ]


def test_rolling_volatility_scales_shuffle_partitions_with_row_count(configure, stored):
    configure(ROWS_PER_TASK_CONF, 20)
    volatility_df = compute_rolling_volatility(stored)
    assert get_shuffle_partition_counts(volatility_df) == [20, 20]
    assert collect_sorted_rows(volatility_df) == [
        (market, "2020-01-31", 1, 1, 1, None) for market in MARKETS
    ]


def test_detects_duplicate_merge_keys_without_self_join(shuffled_facts):
    bronze_df = load(MARKETS, "1", "2020-02-01").union(
        load(range(50), "2", "2020-02-02")
    )
    duplicates = collect_sorted_rows(
        duplicate_merge_keys(bronze_df).drop("source_file", "obs_date")
    )
    assert duplicates == [(market, 2, 2, 2, 1, 2, False) for market in range(50)]
    assert not shuffled_facts


def test_upsert_shuffle_size_is_proportional_to_updated_rows(stored, shuffled_facts):
    source_df = silver(
        *[(market, "selic.json", "2020-01-31", 2) for market in MARKET_SUBSET]
    )
    merged_rows = collect_sorted_rows(
        upsert(stored, source_df, SILVER_KEY), "market_id", "rate"
    )
    assert merged_rows == [
        (market, 1 + (market in MARKET_SUBSET)) for market in MARKETS
    ]
    assert len(MARKET_SUBSET) <= sum(shuffled_facts) < 2 * len(MARKET_SUBSET)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_standard_join_when_filter_is_saturated(configure, how):
    configure(joins.MAX_BROADCAST_BYTES_CONF, 0)
    facts_df = frame(
        "key bigint, value int",
        [(key, value) for key in [None, *MARKETS] for value in (1, 1, 5)],
    )
    lookup_df = frame(
        "key int, least int",
        [(key, min_value) for key in [None, *MARKET_SUBSET] for min_value in (2, 3)],
    )
    condition = F.col("value") >= F.col("least")
    expected_df = facts_df.join(
        lookup_df.toDF("other", "least"),
        (F.col("key") == F.col("other")) & condition,
        how,
    )
    assert collect_sorted_rows(
        joins.sparse_join(facts_df, lookup_df, ["key"], how, condition)
    ) == collect_sorted_rows(expected_df.drop("other"))


def test_large_gold_refresh_shuffles_no_observations_and_preserves_other_months(
    lake, stored, shuffled_facts
):
    two_months_df = stored.union(
        stored.withColumn("obs_date", F.date_add("obs_date", 1))
    )
    rebuild_gold(lake.gold, two_months_df)
    lake.silver.overwrite(two_months_df.withColumn("rate", F.lit(2)))
    changes_df = refresh_gold(
        lake.gold, lake.silver, stored.filter(F.col("market_id") < len(MARKET_SUBSET))
    )
    assert collect_sorted_rows(changes_df, "market_id", "month", "nominal_rate") == [
        (market, "2020-01", 2) for market in MARKET_SUBSET
    ]
    assert shuffled_facts == [changes_df.count()]


def test_large_backfill_shuffles_only_affected_months(lake, stored, shuffled_facts):
    lake.silver.overwrite(stored.union(silver((0, "selic.json", "2020-01-01", 7))))
    lake.backfilled.overwrite(
        frame(
            lake.backfilled.schema,
            [(market, "selic", "2020-01-31", 2) for market in MARKET_SUBSET],
        )
    )
    expected = sorted(
        [(0, 7), *[(market, 1 + (market in MARKET_SUBSET)) for market in MARKETS]]
    )
    assert collect_sorted_rows(read_gold_source(lake), "market_id", "rate") == expected
    assert len(MARKET_SUBSET) < sum(shuffled_facts) < 2 * len(MARKET_SUBSET)


def test_large_alert_batch_joins_only_changed_observations(lake, shuffled_facts):
    lake.bronze.append(load(MARKETS, "1", "2020-02-02"))
    alert_on_revisions(lake)
    lake.bronze.append(
        load(MARKET_SUBSET, "2", "2020-02-01").union(
            load(MARKET_SUBSET, "1", "2020-02-03")
        )
    )
    alerts_df = alert_on_revisions(lake).read().drop("series", "obs_date")
    assert collect_sorted_rows(alerts_df) == [
        (market, 2, 2, 1, "2020-02-02 00:00") for market in MARKET_SUBSET
    ]
    assert sum(shuffled_facts) < 2 * len(MARKET_SUBSET)


def test_write_settings_use_small_input_splits_unless_set_in_session(spark, configure):
    conf_key = "spark.sql.files.maxPartitionBytes"
    configure(conf_key, "64m")
    with parquet_write_settings(spark):
        assert spark.conf.get(conf_key) == "64m"
    spark.conf.unset(conf_key)
    with parquet_write_settings(spark):
        assert spark.conf.get(conf_key) == "16m"


def test_reprocessed_rows_are_looked_up_without_shuffling_silver(
    lake, stored, shuffled_facts
):
    lake.silver.overwrite(stored)
    outcomes_df = reprocess_bad_rows(lake, load(MARKET_SUBSET, "0,5", "2020-02-01"))
    assert collect_sorted_rows(outcomes_df, "market_id", "stored_rate") == [
        (market, 0.5) for market in MARKET_SUBSET
    ]
    assert max(shuffled_facts) < 2 * len(MARKET_SUBSET)
