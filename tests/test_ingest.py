import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rateflow.operators.observations import with_source_file
from rateflow.plans.bronze import compare_logs, ingest_bronze
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.landing import (
    DEFAULT_MARKET,
    json_scan,
    list_landing,
    write_landing_files,
    read_landing,
)
from rateflow.sources.raw_log import INGEST_PREFIX, RawLog
from rateflow.storage import folders
from rateflow.streaming.ingest import replay_ingest, resume_ingest
from rateflow.streaming.sinks import append_sink, for_each_batch
from tests.builders import (
    bronze,
    write_landing_file,
    make_payload,
    collect_sorted_rows,
    uploads,
)
from tests.odd_tables import EDGE_CASE_PATHS


def records(count):
    return make_payload(*[(f"{day:02d}/01/2020", "0.5") for day in range(1, count + 1)])


def test_each_path_is_ingested_once_unless_replayed(spark, lake):
    write_landing_file(lake.landing, "a.json", records(3))
    assert [ingest_bronze(lake), ingest_bronze(lake)] == [3, 3]
    write_landing_file(lake.landing, "a.json", records(6))
    assert ingest_bronze(lake) == 3
    write_landing_file(lake.landing, "b.json", records(3))
    assert ingest_bronze(lake) == 6

    replayed_log = RawLog(spark, lake.path("replayed"))
    replay_ingest(lake.landing, replayed_log, lake.progress("replayed"))
    assert collect_sorted_rows(
        compare_logs(lake.bronze.read(), replayed_log.read())
    ) == [
        (DEFAULT_MARKET, "a.json", 3, 6, 3, 0),
        (DEFAULT_MARKET, "b.json", 3, 3, 0, 0),
    ]


def test_table_and_checkpoint_must_be_reset_together(spark, lake):
    write_landing_file(lake.landing, "a.json", records(3))
    ingest_bronze(lake)
    mismatches = [
        (lake.bronze, lake.progress("new")),
        (RawLog(spark, lake.path("new")), lake.progress("bronze")),
    ]
    for table, checkpoint_dir in mismatches:
        with pytest.raises(ValueError, match="renew both together"):
            resume_ingest(lake.landing, table, checkpoint_dir)
        with pytest.raises(ValueError, match="needs a new table and a new checkpoint"):
            replay_ingest(lake.landing, table, checkpoint_dir)


def test_crash_between_write_and_checkpoint_commit_creates_no_duplicates(lake):
    write_landing_file(lake.landing, "a.json", records(3))
    ingest_bronze(lake)
    for commit in Path(lake.progress("bronze"), "commits").iterdir():
        commit.unlink()
    write_landing_file(lake.landing, "b.json", records(2))
    ingest_bronze(lake)
    assert collect_sorted_rows(lake.bronze.read().groupBy("source_file").count()) == [
        ("a.json", 3),
        ("b.json", 2),
    ]


def test_uncommitted_files_from_failed_batch_are_never_read(spark, lake, monkeypatch):
    lake = Lakehouse(spark, lake.root, names={"bronze": "named_bronze"})
    write_landing_file(lake.landing, "a.json", records(3))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(folders, "rename", lambda *_: 1 / 0)
        ingest_bronze(lake)
    ingest_bronze(lake)
    lake.bronze.append(
        bronze((5, "01/01/2019", "1", "2019-02-01", "b.json")), tag="by hand: 1/2"
    )
    append_sink(lake.bronze.follow(), lake.path("followed"), lake.progress("followed"))
    parquet_dfs = [
        spark.read.parquet(path) for path in (lake.bronze.path, lake.path("followed"))
    ]
    assert [
        df.count()
        for df in (lake.bronze.read(), spark.table("named_bronze"), *parquet_dfs)
    ] == [4] * 4


def test_skips_underscore_prefixed_directories(lake):
    for path in (
        "1/a.json",
        "1/_metadata/a.json",
        "1/_common_metadata/a.json",
        "_metadata_old/a.json",
        "1/_x/a.json",
    ):
        write_landing_file(lake.landing, path, records(1))
    ingest_bronze(lake)
    assert collect_sorted_rows(lake.bronze.read(), "market_id", "source_file") == [
        (1, "a.json")
    ]


def test_ingests_new_file_with_old_modification_time(lake):
    write_landing_file(lake.landing, "a.json", records(1))
    ingest_bronze(lake)
    os.utime(write_landing_file(lake.landing, "archive.json", records(2)), (1e9, 1e9))
    assert ingest_bronze(lake) == 3


def test_skips_previously_bulk_loaded_files(lake):
    lake.bronze.append(bronze((5, "01/01/2019", "1", "2019-02-01", "a.json")))
    for path in ("5/a.json", "6/a.json"):
        write_landing_file(lake.landing, path, records(2))
    ingest_bronze(lake)
    assert collect_sorted_rows(lake.bronze.read().groupBy("market_id").count()) == [
        (5, 1),
        (6, 2),
    ]


def test_checkpoint_source_log_does_not_grow_with_file_count(lake):
    for index in range(200):
        write_landing_file(lake.landing, f"{index % 4}/selic_{index}.json", records(1))
    assert ingest_bronze(lake) == 200
    assert (
        len(Path(lake.progress("bronze"), "sources/0/0").read_text().splitlines()) < 20
    )


def test_marks_zero_byte_files_as_ingested_and_skips_in_progress_copies(lake):
    for path, content in {
        "a.json": records(1),
        "empty.json": "",
        "b.json._COPYING_": "[",
    }.items():
        write_landing_file(lake.landing, path, content)
    assert ingest_bronze(lake) == 1
    write_landing_file(lake.landing, "empty.json", records(5))
    write_landing_file(lake.landing, "b.json", records(2))
    assert ingest_bronze(lake) == 3


def test_resuming_checkpoint_without_index_creates_no_duplicates(spark, lake):
    write_landing_file(lake.landing, "5/a.json", records(1))
    bronze_df = bronze((5, "01/01/2020", "0.5", "2020-02-01", "a.json"))
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_stream = spark.readStream.load(
        lake.landing, "binaryFile", schema, recursiveFileLookup=True
    )
    for_each_batch(
        file_stream,
        lake.progress("bronze"),
        lambda _, tag: lake.bronze.append(bronze_df, f"{INGEST_PREFIX}{tag}"),
    )
    write_landing_file(lake.landing, "5/b.json", records(2))
    assert [ingest_bronze(lake), ingest_bronze(lake)] == [3, 3]


def test_source_file_excludes_landing_directory_name(spark, tmp_path):
    lake = Lakehouse(
        spark, str(tmp_path), {"landing": str(tmp_path / "ipca drop 100%")}
    )
    write_landing_file(lake.landing, "12/daily/selic.json", records(1))
    ingest_bronze(lake)
    assert collect_sorted_rows(lake.bronze.read(), "market_id", "source_file") == [
        (12, "daily/selic.json")
    ]


def test_edge_case_paths_round_trip_without_escaping_landing_directory(spark, tmp_path):
    data_paths = [path for path in EDGE_CASE_PATHS if "/_" not in f"/{path}"]
    write_landing_files(
        uploads(*[(1, path, "2025-01-01", path) for path in EDGE_CASE_PATHS]),
        str(tmp_path / "landing"),
    )
    landing_df = read_landing(spark, str(tmp_path / "landing"))
    assert collect_sorted_rows(landing_df, "file_path", "content") == sorted(
        (path, path) for path in data_paths
    )
    assert [entry.name for entry in (tmp_path / "landing").iterdir()] == ["1"]


def test_listing_includes_zero_byte_files_and_excludes_hidden_files(spark, lake):
    for path, content in {
        "3/a/b/empty.json": "",
        "é.json": "é",
        "3/_state/0": "x",
        "3/.partial": "x",
    }.items():
        write_landing_file(lake.landing, path, content)
    listed_files = collect_sorted_rows(
        list_landing(spark, lake.landing), "market_id", "file_path", "size_bytes"
    )
    assert listed_files == [(DEFAULT_MARKET, "é.json", 2), (3, "a/b/empty.json", 0)]


def test_listing_is_parallelized_within_a_single_market(spark, lake):
    for day in range(40):
        write_landing_file(lake.landing, f"1/{day}/selic.json", "")
    listing_df = list_landing(spark, lake.landing)
    assert listing_df.count() == 40
    assert listing_df.select(F.input_file_name()).distinct().count() > 4


@pytest.mark.parametrize(
    ("content", "multiline"),
    [(records(2), True), ('{"valor": "0.5"}\n{"valor": "0.5"}', False)],
)
def test_json_scan_respects_multiline_option(spark, tmp_path, content, multiline):
    file_path = write_landing_file(str(tmp_path), "a.json", content)
    scanned_rows = collect_sorted_rows(
        with_source_file(json_scan(spark, str(tmp_path), multiline=multiline)),
        "valor",
        "source_file",
    )
    assert [(value, path.endswith(str(file_path))) for value, path in scanned_rows] == [
        ("0.5", True)
    ] * 2
