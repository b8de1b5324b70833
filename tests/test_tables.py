from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from rateflow.operators.merge import classify_changes, upsert
from rateflow.schemas import (
    LOAD_ORDER,
    SILVER_SCHEMA,
    SILVER_KEY,
    TIMESTAMPED_SILVER_SCHEMA,
)
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import create_or_upsert, merge_into
from rateflow.sources.tables import Layout, Table
from rateflow.storage.metastore import scratch_namespace
from tests.builders import (
    list_table_files,
    frame,
    partitions_rewritten_since,
    collect_sorted_rows,
    silver,
)

OLD, JANUARY, FEBRUARY, MARCH = (
    (1, "a", day) for day in ("2019-06-01", "2020-01-01", "2020-02-01", "2020-03-01")
)
EXISTING_ROWS = [(*JANUARY, 1.0), (*FEBRUARY, 2.0)]

keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([JANUARY, FEBRUARY, MARCH]), st.sampled_from([None, -1.0, 2.0])
    )
)


def make_timestamped_silver(*rows):
    return frame(TIMESTAMPED_SILVER_SCHEMA, rows)


def test_upsert_updates_inserts_and_never_deletes():
    merged = upsert(
        silver(*EXISTING_ROWS), silver((*FEBRUARY, 5), (*MARCH, 3)), SILVER_KEY
    )
    assert collect_sorted_rows(merged) == [(*JANUARY, 1), (*FEBRUARY, 5), (*MARCH, 3)]


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ([(*FEBRUARY, 5), (*FEBRUARY, 6)], "Repeated merge key"),
        ([(1, "a", None, 5)], "Null merge key"),
    ],
)
def test_merge_rejects_duplicate_or_null_keys_without_writing(lake, source, message):
    lake.silver.overwrite(silver(*EXISTING_ROWS))
    with pytest.raises(Exception, match=message):
        merge_into(silver(*source), lake.silver, SILVER_KEY)
    assert collect_sorted_rows(lake.silver.read()) == EXISTING_ROWS


def test_upsert_keeps_latest_record_even_if_rate_is_null():
    source = make_timestamped_silver(
        (*JANUARY, 9, "2021-01-01"), (*JANUARY, None, "2021-01-02")
    )
    assert collect_sorted_rows(
        upsert(silver(*EXISTING_ROWS), source, SILVER_KEY, LOAD_ORDER)
    ) == [(*JANUARY, None), (*FEBRUARY, 2)]


def test_timestamped_target_ignores_stale_source_rows():
    target = make_timestamped_silver(
        (*JANUARY, 1, "2021-01-02"),
        (*FEBRUARY, 2, "2021-01-02"),
        (*OLD, 0, "2021-01-02"),
    )
    source = make_timestamped_silver(
        (*JANUARY, 9, "2021-01-01"),
        (*FEBRUARY, 2, "2021-01-03"),
        (*MARCH, 3, "2020-01-01"),
    )
    changes = collect_sorted_rows(
        classify_changes(target, source, SILVER_KEY, LOAD_ORDER, only_newer=True),
        "obs_date",
        "change",
    )
    assert [change for _, change in changes] == [
        "keep",
        "unchanged",
        "update",
        "insert",
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(keyed_rows, keyed_rows)
def test_upsert_matches_reference_and_is_idempotent(target_rows, source_rows):
    max_rate_by_key = dict(
        sorted(source_rows, key=lambda row: (row[1] is not None, row[1]))
    )
    expected = [(*key, max_rate_by_key.get(key, rate)) for key, rate in target_rows]
    expected += [
        (*key, rate)
        for key, rate in max_rate_by_key.items()
        if key not in dict(target_rows)
    ]

    target, source = (
        silver(*[(*key, rate) for key, rate in rows])
        for rows in (target_rows, source_rows)
    )
    merged_rows = collect_sorted_rows(upsert(target, source, SILVER_KEY, ["rate"]))
    assert merged_rows == collect_sorted_rows(silver(*expected))
    assert (
        collect_sorted_rows(upsert(silver(*merged_rows), source, SILVER_KEY, ["rate"]))
        == merged_rows
    )


def test_initial_load_keeps_duplicate_keys_and_merge_updates_all_matches(lake):
    source = make_timestamped_silver(
        (*JANUARY, 1, "2021-01-01"), (*JANUARY, 2, "2021-01-01")
    )
    create_or_upsert(source, lake.silver, SILVER_KEY, LOAD_ORDER)
    assert collect_sorted_rows(lake.silver.read(), "rate") == [(1,), (2,)]
    create_or_upsert(source, lake.silver, SILVER_KEY, LOAD_ORDER)
    assert collect_sorted_rows(lake.silver.read(), "rate") == [(2,), (2,)]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1_000_000])
def test_merge_rewrites_only_partitions_with_updates(lake, configure, broadcast_bytes):
    configure(MAX_BROADCAST_BYTES_CONF, broadcast_bytes)
    table = lake.silver
    table.overwrite(silver((*OLD, 7), *EXISTING_ROWS))
    files_before = list_table_files(table)
    merge_into(
        silver((*OLD, 7), (1, "b", "2019-06-01", 8), (*FEBRUARY, 5)), table, SILVER_KEY
    )
    assert partitions_rewritten_since(files_before, table) == [202002]
    assert collect_sorted_rows(table.read(), "rate") == [(1,), (5,), (7,), (8,)]


def test_merge_rewrites_only_affected_market_bucket(spark, tmp_path):
    table = Lakehouse(
        spark, str(tmp_path), layout=Layout(months=1, market_buckets=4)
    ).silver
    table.overwrite(
        silver(
            *[
                (market, "a", f"2020-0{month}-01", 1)
                for market in range(40)
                for month in (1, 2)
            ]
        )
    )
    files_before = list_table_files(table)
    merge_into(silver((7, "a", "2020-02-01", 3)), table, SILVER_KEY)
    assert (
        len(table.partitions()),
        len(partitions_rewritten_since(files_before, table)),
    ) == (8, 1)
    assert collect_sorted_rows(table.read().groupBy("rate").count()) == [
        (1, 79),
        (3, 1),
    ]


def test_table_preserves_original_partition_layout(spark, lake):
    Lakehouse(spark, lake.root, layout=Layout(months=12)).silver.overwrite(
        silver(*EXISTING_ROWS)
    )
    merge_into(silver((*FEBRUARY, 5)), lake.silver, SILVER_KEY)
    assert (lake.silver.partitions(), collect_sorted_rows(lake.silver.read())) == (
        [202001],
        [(*JANUARY, 1), (*FEBRUARY, 5)],
    )


def test_compaction_rewrites_only_fragmented_partitions(lake):
    rows = [*EXISTING_ROWS, (1, "b", "2020-02-03", 3)]
    for row in rows:
        lake.silver.append(silver(row))
    assert [lake.silver.compact(), lake.silver.compact()] == [2, 0]
    assert (
        len(list_table_files(lake.silver)),
        collect_sorted_rows(lake.silver.read()),
    ) == (2, rows)


def test_noop_merge_writes_no_files(lake):
    lake.silver.overwrite(silver(*EXISTING_ROWS))
    files_before = list_table_files(lake.silver)
    for source in (silver(*EXISTING_ROWS), silver()):
        assert merge_into(source, lake.silver, SILVER_KEY).isEmpty()
    assert list_table_files(lake.silver) == files_before


def test_failed_write_leaves_table_unchanged(lake):
    lake.silver.overwrite(silver(*EXISTING_ROWS))
    failing_df = lake.silver.read().withColumn(
        "rate", F.when(F.col("rate") == 2, F.raise_error("lost")).otherwise(0)
    )
    with pytest.raises(Exception, match="lost"):
        lake.silver.overwrite(failing_df)
    assert collect_sorted_rows(lake.silver.read()) == EXISTING_ROWS
    lake.silver.append(silver((*MARCH, 3)))
    assert collect_sorted_rows(lake.silver.read()) == [*EXISTING_ROWS, (*MARCH, 3)]


def test_next_merge_recovers_partition_lost_during_commit(lake, monkeypatch):
    unmatched_row = (1, "b", "2020-02-03", 3)
    lake.silver.overwrite(silver(*EXISTING_ROWS, unmatched_row))

    def truncate_partition_and_fail(table, *_):
        silver().write.mode("overwrite").parquet(f"{table.path}/period=202002")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", truncate_partition_and_fail)
        merge_into(silver((*FEBRUARY, 5)), lake.silver, SILVER_KEY)
    assert lake.silver.count() == 1
    for rate in (5, 6, 6):
        merge_into(silver((*FEBRUARY, rate)), lake.silver, SILVER_KEY)
        assert collect_sorted_rows(lake.silver.read()) == [
            (*JANUARY, 1),
            (*FEBRUARY, rate),
            unmatched_row,
        ]


def test_write_batch_is_idempotent(lake):
    table = lake.table("batches", SILVER_SCHEMA, "obs_date", by_batch=True)
    for tag in ("load 1/2", "load 1/2", "load 2/2"):
        assert sorted(table.write_batch(silver(*EXISTING_ROWS), tag)) == [
            202001,
            202002,
        ]
    assert table.count() == 4


def test_externally_written_directory_can_be_read_but_not_overwritten(lake):
    silver(*EXISTING_ROWS).write.parquet(lake.silver.path)
    with pytest.raises(ValueError, match="other data"):
        lake.silver.overwrite(silver())
    assert collect_sorted_rows(lake.silver.read()) == EXISTING_ROWS


def test_missing_table_reads_as_empty(lake):
    assert not lake.silver.exists()
    assert (lake.silver.read().dtypes, lake.silver.count()) == (silver().dtypes, 0)


def test_reads_by_name_path_and_existing_view_return_current_rows(spark, tmp_path):
    with scratch_namespace(spark) as namespace:
        table = Lakehouse(spark, str(tmp_path / "a lake"), namespace=namespace).silver
        table.overwrite(silver((*OLD, 7)))
        spark.sql(
            f"CREATE VIEW {namespace}.dashboard AS SELECT * FROM {namespace}.silver"
        )
        other_handle = Lakehouse(
            spark, str(tmp_path / "another"), namespace=namespace
        ).silver
        other_handle.overwrite(silver(*EXISTING_ROWS))
        merge_into(silver((*FEBRUARY, 5), (*MARCH, 3)), other_handle, SILVER_KEY)
        for df in (
            spark.table(table.name),
            spark.table(f"{namespace}.dashboard"),
            spark.read.parquet(table.path),
        ):
            assert collect_sorted_rows(df, *table.columns) == [
                (*JANUARY, 1),
                (*FEBRUARY, 5),
                (*MARCH, 3),
            ]
        assert set(Path(table.path).rglob("*.parquet")) == list_table_files(table)
