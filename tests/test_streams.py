"""Tests that streaming jobs produce the same tables when batches arrive out of order or are replayed."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rateflow.analytics.real_rates import compute_monthly_real_rates
from rateflow.plans.bronze import ingest_bronze
from rateflow.queries.sql import statement
from rateflow.sources.datasets import Dataset
from rateflow.sources.lakehouse import Lakehouse
from rateflow.storage import folders
from rateflow.streaming import layers, monitors, values
from tests.builders import (
    bronze,
    list_table_files,
    write_landing_file,
    make_payload,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql

JOBS = {
    "stream_silver_upsert": layers.upsert_silver,
    "stream_gold_refresh": layers.maintain_gold,
    "stream_distinct_observations": values.emit_distinct_values,
    "stream_revision_alerts": values.alert_on_revisions,
    "stream_ingest_health": monitors.track_ingest_health,
    "stream_load_sessions": monitors.track_load_sessions,
    "stream_series_pairing": monitors.track_series_pairing,
}


def delete_checkpoint_commits(lake):
    for commit in Path(lake.path("progress")).glob("*/commits/*"):
        commit.unlink()


def load(ingested_at, path="ipca.json", value="1", day="01/01/2020"):
    return (1, day, value, ingested_at, path)


def collect_results_per_batch(lake, job, batches, *columns):
    results = []
    for batch in batches:
        lake.bronze.append(bronze(*batch))
        results.append(collect_sorted_rows(job(lake).read(), *columns))
    return results


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, lake, odd_data, name
):
    dataset = Dataset(spark, odd_data)
    job = (
        partial(JOBS[name], markets=dataset.markets)
        if name == "stream_ingest_health"
        else JOBS[name]
    )
    in_first_batch = F.xxhash64(*dataset.bronze.columns) > 0
    lake.bronze.append(dataset.bronze.filter(in_first_batch))
    job(lake)
    delete_checkpoint_commits(lake)
    lake.bronze.append(dataset.bronze.filter(~in_first_batch))
    assert_same_rows(job(lake).read(), run_sql(statement(name), odd_data))


def test_downstream_job_processes_rows_appended_by_ingestion_stream(lake):
    for i, value in enumerate(["0.9", "0.2"]):
        write_landing_file(
            lake.landing, f"ipca_{i}.json", make_payload(("01/01/2020", value))
        )
        ingest_bronze(lake)
        assert collect_sorted_rows(
            layers.maintain_gold(lake).read(), "inflation_rate"
        ) == [(float(value),)]


@pytest.mark.parametrize(
    "job",
    [layers.maintain_gold, values.alert_on_revisions, values.emit_distinct_values],
)
def test_batch_of_duplicates_writes_no_output(lake, job):
    lake.bronze.append(bronze(load("2020-02-01"), load("2020-03-01", value="2")))
    files_before = list_table_files(job(lake))
    lake.bronze.append(
        bronze(
            load("2020-03-01", value="2"), load("2020-04-01", "again/ipca.json", "2.0")
        )
    )
    assert files_before and list_table_files(job(lake)) == files_before


def test_uncommitted_bulk_load_is_not_visible_to_streams(lake, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "rename", raise_connection_error)
        lake.bronze.append(bronze(load("2020-02-01")), tag="january")
    for _ in range(2):
        lake.bronze.append(bronze(load("2020-02-01")), tag="january")
    assert collect_sorted_rows(
        monitors.track_ingest_health(lake).read(), "area", "row_count"
    ) == [("unknown", 1)]


def test_stream_rejects_lakehouse_with_external_history(spark, tmp_path):
    with pytest.raises(ValueError, match="history"):
        layers.maintain_gold(
            Lakehouse(spark, str(tmp_path), history=bronze(load("2020-02-01")))
        )


def test_rows_with_invalid_dates_are_quarantined_exactly_once(lake):
    lake.bronze.append(bronze(load("2020-02-01"), load("2020-02-01", day="soon")))
    layers.upsert_silver(lake)
    delete_checkpoint_commits(lake)
    assert layers.upsert_silver(lake).count() == 1
    assert collect_sorted_rows(
        layers.undated_rows(lake).read(), "raw_date", "date_problem"
    ) == [("soon", "invalid")]


def test_values_are_deduplicated_regardless_of_numeric_format(lake):
    batches = [
        [load("2020-02-01", value="0.5")],
        [load("2024-02-01", "new/ipca.json", "0.50"), load("2024-02-01")],
    ]
    assert collect_results_per_batch(
        lake, values.emit_distinct_values, batches, "rate"
    ) == [[(0.5,)], [(0.5,), (1.0,)]]


def test_late_arriving_older_record_sets_alert_first_rate(lake):
    batches = [
        [load("2020-03-01", value="2")],
        [load("2020-02-01"), load("2020-04-01")],
    ]
    alerts = collect_results_per_batch(
        lake,
        values.alert_on_revisions,
        batches,
        "first_rate",
        "latest_rate",
        "first_changed_at",
    )
    assert alerts == [[], [(1, 1, "2020-03-01 00:00")]]


def test_late_arriving_record_merges_sessions_across_year_boundary(lake):
    batches = [
        [load("2020-12-31 23:30"), load("2021-01-01 00:30")],
        [load("2021-01-01 00:00")],
    ]
    assert collect_results_per_batch(
        lake, monitors.track_load_sessions, batches, "session_start", "row_count"
    ) == [
        [("2020-12-31 23:30", 1), ("2021-01-01 00:30", 1)],
        [("2020-12-31 23:30", 3)],
    ]


def test_unmatched_load_is_paired_when_matching_series_arrives(lake):
    batches = [
        [load("2020-12-31 23:30")],
        [load("2021-01-01 00:30", "selic.json")],
        [load("2021-06-01")],
    ]
    assert collect_results_per_batch(
        lake, monitors.track_series_pairing, batches, "status"
    ) == [
        [("inflation_only",)],
        [("paired",)],
        [("inflation_only",), ("paired",)],
    ]
