"""Scalability tests for query plans and the storage location of intermediate results."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from rateflow.operators.graphs import connected_components
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF, lookup_join, salted_join
from rateflow.queries import layers, quality, steps
from rateflow.schemas import SILVER_KEY
from rateflow.session import TUNING_SETTINGS, temporary_settings
from rateflow.sources.datasets import Dataset
from rateflow.sources.merging import prune_target
from rateflow.storage.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from tests.builders import bronze, collect_sorted_rows, silver


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame written during a test, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_gold_scans_silver_once_and_shuffles_only_monthly_aggregates(spark, odd_data):
    plan = get_query_plan(steps.monthly_real_rates(spark, odd_data))
    operators = re.findall(
        r"^\(\d+\) (Scan|HashAggregate|Exchange|Window|\w*Join)", plan, re.MULTILINE
    )
    assert operators == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "Window",
    ]


@pytest.mark.parametrize(
    "query",
    [quality.payload_gate, quality.duplicate_payloads, quality.landing_inventory],
)
def test_file_contents_are_never_shuffled(spark, odd_data, written_plans, query):
    plans = [get_query_plan(query(spark, odd_data)), *written_plans]
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", "".join(plans), re.MULTILINE
    )
    assert (
        shuffle_inputs
        and "content#" in "".join(plans)
        and "content#" not in "".join(shuffle_inputs)
    )
    assert not re.search("partial_(max|min).*content#", "".join(plans))


def test_queries_do_not_modify_session_config(spark, odd_data):
    with temporary_settings(spark, TUNING_SETTINGS):
        for key in TUNING_SETTINGS:
            spark.conf.unset(key)
        conf_before = spark.conf.getAll
        layers.gold_monthly_rates(spark, odd_data).collect()
        assert spark.conf.getAll == conf_before


def test_lookup_join_uses_sort_merge_join_above_broadcast_threshold(
    spark, odd_data, configure
):
    dataset = Dataset(spark, odd_data)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "SortMergeJoin" not in get_query_plan(
        lookup_join(dataset.silver, dataset.markets, ["market_id"])
    )
    configure(MAX_BROADCAST_BYTES_CONF, 100)
    assert "SortMergeJoin" in get_query_plan(
        lookup_join(dataset.silver, dataset.markets, ["market_id"])
    )


def test_salted_join_sorts_before_salting_for_deterministic_retries(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    plan = get_query_plan(
        salted_join(
            dataset.silver.filter("market_id = 1"), dataset.markets, ["market_id"]
        )
    )
    assert re.search(r"\) Sort\n.*monotonically_increasing_id", plan, re.DOTALL)


def test_small_merge_prunes_target_despite_mismatched_key_types(lake):
    file_keys = [(market, name) for market in (1, 2) for name in "ab"]
    lake.silver.overwrite(
        silver(
            *[
                (*key, day, 1)
                for key in file_keys
                for day in ("2020-01-01", "2020-02-01")
            ]
        )
    )
    source = silver((1, "a", "2020-01-02", 2)).withColumn(
        "market_id", F.col("market_id").cast("int")
    )
    assert (
        prune_target(source, lake.silver, SILVER_KEY).collect()
        == silver((1, "a", "2020-01-01", 1)).collect()
    )


def test_connected_components_salts_skewed_join_keys(spark, configure, written_plans):
    configure(MAX_BROADCAST_BYTES_CONF, 0)
    star_edges = spark.range(1, 3_000).select(
        F.col("id").alias("high"), (F.col("id") > 1).cast("bigint").alias("low")
    )
    assert collect_sorted_rows(connected_components(star_edges)) == [
        (node, 0) for node in range(1, 3_000)
    ]
    assert re.search(r"keys \[2\]: \[low#\w+, _salt#", "".join(written_plans))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(spark, "rows")
