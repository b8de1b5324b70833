"""Tests for the medallion layers across pipeline runs: reruns, new files, failures, backfills and extracts."""

import json
from datetime import date

import pytest

from rateflow.analytics.real_rates import compute_monthly_real_rates
from rateflow.plans.backfill import backfill, backfill_folder
from rateflow.plans.bronze import ingest_bronze
from rateflow.plans.extracts import write_extracts
from rateflow.plans.gold import rebuild_gold, refresh_gold
from rateflow.plans.medallion import RunReport, run_medallion
from rateflow.plans.quarantine import (
    quarantine_bad_files,
    quarantine_bad_rows,
    reprocess_bad_rows,
)
from rateflow.plans.restart import get_run_journal, run_with_quarantine
from rateflow.plans.silver import upsert_silver_incremental, upsert_silver
from rateflow.quality.gates import GateError
from rateflow.sources.datasets import Dataset
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import create_or_upsert
from rateflow.storage import folders
from tests.builders import (
    bronze,
    list_table_files,
    write_landing_file,
    monthly,
    make_payload,
    requests,
    partitions_rewritten_since,
    collect_sorted_rows,
    silver,
    uploads,
)

VALID_ROW = (1, "01/01/2020", "0.5", "2020-02-01", "ipca.json")
INVALID_DATE_ROW = (2, "2020-01-01", "0.5", "2020-02-01", "ipca.json")


def test_rerun_is_idempotent_and_new_file_updates_all_layers(lake):
    write_landing_file(
        lake.landing,
        "selic.json",
        make_payload(("02/01/2030", "0.04"), ("03/01/2030", "0.06")),
    )
    write_landing_file(lake.landing, "ipca.json", make_payload(("01/01/2030", "0.50")))
    assert run_medallion(lake) == run_medallion(lake) == RunReport(3, 3, 1, 0)
    write_landing_file(
        lake.landing, "ipca_february.json", make_payload(("01/02/2030", "-0.20"))
    )
    assert run_medallion(lake) == RunReport(4, 4, 2, 0)
    assert collect_sorted_rows(lake.gold.read()) == [
        (0, "2030-01", 0.05, 0.5, -0.4478, 0.5),
        (0, "2030-02", 0, -0.2, 0.2004, 0.299),
    ]


def test_run_without_new_data_skips_merge_and_rebuild(lake, monkeypatch):
    lake.bronze.append(bronze(VALID_ROW))
    report = run_medallion(lake)
    for step in ("silver.accepted_rows", "gold.rebuild_gold"):
        monkeypatch.setattr(
            f"rateflow.plans.{step}", lambda *_: pytest.fail("there was nothing to do")
        )
    assert run_medallion(lake) == report


def test_empty_landing_folder_fails_bronze_quality_gate(lake):
    with pytest.raises(GateError, match="bronze"):
        run_medallion(lake)
    assert not lake.silver.exists() and not lake.gold.exists()


def test_corrupt_file_rejects_only_its_own_market(lake):
    write_landing_file(lake.landing, "1/ipca.json", make_payload(("01/01/2020", "0.5")))
    write_landing_file(lake.landing, "2/ipca.json", make_payload(("01/01/2020", "0.5")))
    # Truncate the JSON to simulate a corrupt file.
    write_landing_file(
        lake.landing, "2/selic.json", make_payload(("01/01/2020", "0.5"))[:-5]
    )
    assert run_medallion(lake) == RunReport(3, 1, 1, 1)
    assert collect_sorted_rows(lake.refused_markets.read()) == [(2, 1)]


def test_strict_mode_fails_on_null_date_but_allows_null_rate(lake):
    upsert_silver(
        lake, bronze((1, "01/01/2020", "n/a", "2020-02-01", "ipca.json")), strict=True
    )
    with pytest.raises(GateError, match="2 rows have a null date") as exc_info:
        upsert_silver(
            lake, bronze(VALID_ROW, INVALID_DATE_ROW, INVALID_DATE_ROW), strict=True
        )
    assert exc_info.value.count == 2
    assert collect_sorted_rows(lake.silver.read()) == [
        (1, "ipca.json", "2020-01-01", None)
    ]


def test_empty_silver_table_leaves_gold_unchanged(lake):
    assert rebuild_gold(lake.gold, silver(*monthly(1, "ipca", [1, 2]))) == 2
    with pytest.raises(GateError, match="silver"):
        rebuild_gold(lake.gold, lake.silver.read())
    assert [row["month"] for row in lake.gold.read().collect()] == [
        "2020-02",
        "2020-01",
    ]


def test_interrupted_merge_is_atomic_and_succeeds_on_retry(lake, monkeypatch):
    existing_rows = monthly(1, "ipca", [1, 2])
    lake.silver.overwrite(silver(*existing_rows))
    lake.bronze.append(
        bronze(VALID_ROW, (1, "01/01/2021", "3", "2021-02-01", "ipca.json"))
    )
    original_publish_text = folders.publish_text

    def fail_before_silver_commit(spark, path, text):
        if path.startswith(lake.silver.path):
            raise ConnectionError
        original_publish_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "publish_text", fail_before_silver_commit)
        upsert_silver_incremental(lake)
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(
        silver(*existing_rows)
    )
    upsert_silver_incremental(lake)
    assert collect_sorted_rows(lake.silver.read(), "rate") == [(0.5,), (2,), (3,)]


def test_retry_reprocesses_only_failed_batch_without_double_counting(lake, monkeypatch):
    for month in ("02", "03"):
        lake.bronze.append(
            bronze((1, f"01/{month}/2020", "1", f"2020-{month}-15", "ipca.json"))
        )
        upsert_silver_incremental(lake)
    lake.silver.compact()
    lake.bronze.append(
        bronze(
            (1, "01/04/2020", "1", "2020-05-01", "ipca.json"),
            (2, None, "1", "2020-05-01", "x"),
        )
    )
    batch_sizes = []

    def fail_after_first_merge(source_df, *args):
        batch_sizes.append(source_df.count())
        changes_df = create_or_upsert(source_df, *args)
        if len(batch_sizes) == 1:
            raise ConnectionError
        return changes_df

    monkeypatch.setattr(
        "rateflow.plans.silver.create_or_upsert", fail_after_first_merge
    )
    with pytest.raises(ConnectionError):
        upsert_silver_incremental(lake)
    assert upsert_silver_incremental(lake).rows == 3
    assert (batch_sizes, collect_sorted_rows(lake.refused_markets.read())) == (
        [1, 1],
        [(2, 1)],
    )


def test_incremental_upsert_matches_full_reprocessing(spark, lake, tmp_path):
    reference_lake = Lakehouse(spark, str(tmp_path / "whole"))
    batches = {
        "with a repeated key": [
            VALID_ROW,
            (1, "01/01/2020", "0.7", "2020-02-01", "ipca.json"),
            INVALID_DATE_ROW,
        ],
        "of another market": [(3, "01/01/2020", "1", "2020-03-01", "ipca.json")],
        "of a refused market": [(2, "01/02/2020", "1", "2020-04-01", "ipca.json")],
        "with a revision": [(3, "01/01/2020", "2", "2020-05-01", "ipca.json")],
        "dated before it": [(3, "01/01/2020", "9", "2020-01-01", "ipca.json")],
    }
    for rows in batches.values():
        lake.bronze.append(bronze(*rows))
        upsert_silver_incremental(lake)
        upsert_silver(reference_lake, lake.bronze.read())
        assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(
            reference_lake.silver.read()
        )
        assert collect_sorted_rows(lake.refused_markets.read()) == [(2, 1)]


def test_revised_month_updates_twelve_gold_rows_and_matches_full_rebuild(lake):
    lake.silver.overwrite(
        silver(*monthly(1, "ipca", [1] * 20), *monthly(2, "ipca", [1] * 20))
    )
    rebuild_gold(lake.gold, lake.silver.read())
    files_before = {
        table: list_table_files(table) for table in (lake.silver, lake.gold)
    }
    change_feed_df = refresh_gold(
        lake.gold, lake.silver, upsert_silver(lake, bronze(VALID_ROW)).changes
    )
    assert collect_sorted_rows(change_feed_df, "market_id", "month", "change") == [
        (1, f"2020-{n:02d}", "update") for n in range(1, 13)
    ]
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        compute_monthly_real_rates(lake.silver.read())
    )
    assert [len(table.partitions()) for table in files_before] == [20, 2]
    assert [
        partitions_rewritten_since(files, table)
        for table, files in files_before.items()
    ] == [[202001], [202001]]


def test_run_resumes_at_failed_stage_after_quarantining_bad_file(lake):
    valid_row_in_bad_file = (2, "01/02/2020", "0.5", "2020-02-01", "ipca.json")
    lake.bronze.append(bronze(VALID_ROW, INVALID_DATE_ROW, valid_row_in_bad_file))
    assert run_with_quarantine(lake, "monthly")
    assert collect_sorted_rows(get_run_journal(lake, "monthly").read()) == [
        (1, "bronze", "ok", 3, 0),
        (1, "gold", "blocked", 0, 0),
        (1, "silver", "failed", 0, 1),
        (2, "bronze", "reused", 3, 0),
        (2, "gold", "ok", 1, 0),
        (2, "silver", "ok", 1, 0),
    ]
    assert collect_sorted_rows(lake.quarantine.read(), "date_problem") == [
        (None,),
        ("invalid",),
    ]


def test_every_raw_row_is_either_clean_or_quarantined(spark, lake, odd_data):
    bronze_df = Dataset(spark, odd_data).bronze
    clean, quarantined = quarantine_bad_rows(lake, bronze_df)
    assert (
        clean.count()
        == clean.read().dropna().count()
        == bronze_df.count() - quarantined.count()
    )


def test_reprocessing_releases_repairable_rows_and_keeps_latest_record(lake):
    bronze_df = bronze(
        (1, " 2020-01-01", "0,7 %", "2020-03-01", "ipca.json"),
        (1, "1/2/2020", "0.2", "2020-03-01", "ipca.json"),
        (1, "01/02/2020", "0.3", "2020-04-01", "ipca.json"),
        (1, "01/01/2020", "1%%", "2020-05-01", "ipca.json"),
        (1, "2020-1-1", "1", "2020-05-01", "ipca.json"),
        VALID_ROW,
    )
    for _ in range(2):
        assert collect_sorted_rows(
            reprocess_bad_rows(lake, bronze_df),
            "obs_date",
            "rate",
            "is_released",
            "stored_rate",
        ) == [
            (None, 1, False, None),
            ("2020-01-01", None, False, None),
            ("2020-01-01", 0.7, True, 0.7),
            ("2020-02-01", 0.2, True, 0.3),
        ]
        assert collect_sorted_rows(lake.gold.read(), "month", "inflation_rate") == [
            ("2020-01", 0.7),
            ("2020-02", 0.3),
        ]
        assert collect_sorted_rows(
            lake.spark.read.parquet(lake.path("bad_rows")), "raw_value"
        ) == [("1",), ("1%%",)]


def test_backfill_overwrites_requested_ranges_and_is_idempotent(lake):
    history_df = bronze(VALID_ROW, (1, "01/02/2020", "0.6", "2020-03-01", "ipca.json"))
    lake.bronze.append(history_df)
    uploads_df = uploads(
        (
            1,
            "ipca_v3.json",
            "2025-01-02",
            make_payload(
                ("01/12/2019", "0.1"), ("01/01/2020", "0.2"), ("01/02/2020", "9")
            ),
        ),
        (1, "ipca_v2.json", "2025-01-01", make_payload(("01/01/2020", "7"))),
    )
    for _ in range(2):
        backfill(
            lake,
            "revisions",
            uploads_df,
            requests((1, 1, "ipca", "2019-12-01", "2020-01-01")),
        )
        assert collect_sorted_rows(lake.gold.read(), "month", "inflation_rate") == [
            ("2019-12", 0.1),
            ("2020-01", 0.2),
            ("2020-02", 0.6),
        ]
        assert (
            lake.bronze.read().exceptAll(history_df).count()
            == lake.bronze.read().count() - 2
            == 4
        )


def test_load_then_backfill_matches_single_load_of_final_data(spark, lake, tmp_path):
    final_payload = make_payload(("01/12/2019", "0.1"), ("01/01/2020", "0.2"))
    write_landing_file(lake.landing, "ipca.json", make_payload(("01/01/2020", "0.9")))
    run_medallion(lake)
    write_landing_file(str(tmp_path / "revised"), "ipca.json", final_payload)
    backfill_folder(
        lake, "revised", str(tmp_path / "revised"), date(2019, 1, 1), date(2020, 12, 31)
    )

    reference_lake = Lakehouse(
        spark, str(tmp_path / "direct"), {"landing": str(tmp_path / "revised")}
    )
    run_medallion(reference_lake)
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        reference_lake.gold.read()
    )


def test_interleaved_runs_and_backfills_do_not_lose_updates(lake):
    write_landing_file(lake.landing, "1/ipca.json", make_payload(("01/01/2020", "0.9")))
    run_medallion(lake)
    january_request_df = requests((1, 1, "ipca", "2020-01-01", "2020-01-31"))
    uploads_df = uploads(
        (
            1,
            "ipca_v2.json",
            "2025-01-01",
            make_payload(("01/01/2020", "0.2"), ("01/06/2020", "7")),
        )
    )
    backfill(lake, "first", uploads_df, january_request_df)

    write_landing_file(
        lake.landing, "1/ipca_february.json", make_payload(("01/02/2020", "0.3"))
    )
    run_medallion(lake)
    assert collect_sorted_rows(lake.gold.read(), "month", "inflation_rate") == [
        ("2020-01", 0.2),
        ("2020-02", 0.3),
    ]

    write_landing_file(
        lake.landing, "1/ipca_march.json", make_payload(("01/03/2020", "0.4"))
    )
    ingest_bronze(lake)
    backfill(
        lake,
        "second",
        uploads((1, "ipca_v3.json", "2025-01-02", make_payload(("01/01/2020", "0.1")))),
        january_request_df,
    )
    assert collect_sorted_rows(lake.gold.read(), "inflation_rate") == [
        (0.1,),
        (0.3,),
        (0.4,),
    ]


def test_runs_after_backfill_still_apply_silver_upsert_and_quality_gates(lake):
    lake.silver.overwrite(silver(*monthly(3, "ipca", [3])))
    write_landing_file(lake.landing, "1/ipca.json", make_payload(("01/01/2020", "0.9")))
    write_landing_file(
        lake.landing, "4/ipca.json", make_payload(("01/01/2020", "4"), ("soon", "4"))
    )
    run_medallion(lake)
    quarantine_bad_files(lake)
    payload = make_payload(("01/01/2020", "0.2"), ("01/06/2020", "7"), ("soon", "7"))
    uploads_df = uploads((1, "ipca_v2.json", "2025-01-01", payload))
    backfill(
        lake, "first", uploads_df, requests((1, 1, "ipca", "2020-01-01", "2020-01-31"))
    )

    write_landing_file(
        lake.landing,
        "1/ipca_v3.json",
        make_payload(("01/01/2020", "8"), ("01/02/2020", "0.3")),
    )
    write_landing_file(
        lake.landing, "2/ipca.json", make_payload(("01/01/2020", "2"), ("soon", "2"))
    )
    run_medallion(lake)
    assert collect_sorted_rows(lake.refused_markets.read()) == [(2, 1)]
    assert collect_sorted_rows(lake.gold.read(), "market_id", "inflation_rate") == [
        (1, 0.2),
        (1, 0.3),
        (3, 3),
    ]


def test_reused_backfill_name_appends_changed_files_to_bronze(lake):
    for value in ("0.2", "0.3", "0.3"):
        uploads_df = uploads(
            (1, "ipca.json", "2025-01-01", make_payload(("01/01/2020", value)))
        )
        backfill(
            lake,
            "monthly",
            uploads_df,
            requests((1, 1, "ipca", "2020-01-01", "2020-01-31")),
        )
    assert collect_sorted_rows(lake.bronze.read(), "raw_value") == [("0.2",), ("0.3",)]
    assert collect_sorted_rows(lake.gold.read(), "inflation_rate") == [(0.3,)]


def test_run_extends_existing_bronze_history_without_modifying_its_files(
    spark, tmp_path
):
    history_dir = tmp_path / "earlier"
    bronze(VALID_ROW).write.parquet(str(history_dir))
    files_before = sorted(history_dir.iterdir())
    lake = Lakehouse(
        spark, str(tmp_path / "lake"), history=spark.read.parquet(str(history_dir))
    )
    write_landing_file(lake.landing, "1/ipca.json", make_payload(("01/01/2020", "9")))
    write_landing_file(
        lake.landing, "1/ipca_february.json", make_payload(("01/02/2020", "0.3"))
    )
    assert run_medallion(lake) == RunReport(2, 2, 2, 0)
    assert collect_sorted_rows(lake.gold.read(), "inflation_rate") == [(0.3,), (0.5,)]
    assert sorted(history_dir.iterdir()) == files_before


def test_extracts_are_indented_json_arrays_and_empty_extracts_are_rejected(
    lake, tmp_path
):
    silver_df = silver(
        *monthly(1, "ipca", [-0.045, 12, 3]), (1, "old/ipca.json", "2020-02-01", 11)
    )
    reversed_ranges = [
        (request_id, 1, "ipca", "2020-02-01", "2020-01-01")
        for request_id in range(8, 58)
    ]
    requests_df = requests((7, 1, "ipca", "2020-01-01", "2020-02-01"), *reversed_ranges)
    write_extracts(
        requests_df, silver_df, str(tmp_path / "extracts"), lake.refused_requests
    )
    assert collect_sorted_rows(lake.refused_requests.read()) == [
        (request_id,) for request_id in range(8, 58)
    ]
    (file,) = (tmp_path / "extracts").iterdir()
    assert (file.name, file.read_text()) == (
        "7.json",
        make_payload(("01/01/2020", "-0.0450"), ("01/02/2020", "12.0000")),
    )
    assert len(json.loads(file.read_text())) == 2
