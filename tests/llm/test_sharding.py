import zlib
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from rateflow.llm import queries
from rateflow.llm.ranking import seeded_fraction, with_rank
from rateflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)


def assert_balanced(rows, shard_count):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(shard_count)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_distributed_rank_matches_single_window_row_number(spark):
    df = spark.range(2_000).withColumn(
        "kind", F.when(F.col("id") % 3 > 0, F.col("id") % 5)
    )
    fraction = seeded_fraction(1, "id")
    expected_rank = (
        F.row_number().over(Window.partitionBy("kind").orderBy(fraction)) - 1
    )
    ranked_df = with_rank(df, F.col("kind"), fraction, ["id"])
    assert dict(ranked_df.select("id", "rank").collect()) == dict(
        df.select("id", expected_rank).collect()
    )


def test_shards_are_stratified_by_source():
    sources = ["hot"] * 1_000 + ["mid"] * 333 + [None] * 200 + ["rare"] * 14
    rows = assign_shards(
        documents((doc_id, "", None, source) for doc_id, source in enumerate(sources)),
        7,
    ).collect()
    assert_balanced(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, total in Counter(sources).items():
        assert all(abs(counts[shard, source] - total / 7) < 2 for shard in range(7))


def test_singleton_sources_are_spread_across_shards():
    docs_df = documents(
        (doc_id, "", None, "large" if doc_id % 4 else f"single {doc_id}")
        for doc_id in range(2_000)
    )
    singleton_counts = Counter(
        row.shard
        for row in assign_shards(docs_df, 5).collect()
        if row.source != "large"
    )
    assert all(70 < singleton_counts[shard] < 130 for shard in range(5))


def test_shard_assignment_depends_on_seed_not_partitioning(configure):
    docs_df = documents(
        (doc_id, "", None, f"source {doc_id % 3}") for doc_id in range(300)
    )
    baseline = collect_by_id(assign_shards(docs_df, 4))
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_by_id(assign_shards(docs_df.repartition(5), 4)) == baseline
    assert collect_by_id(assign_shards(docs_df, 4, seed=1)) != baseline


def test_edge_case_rows_are_assigned_shards_with_columns_preserved():
    docs_df = with_clashing_columns(
        documents(
            [(1, None), (2, ""), (2, ""), (None, "a"), (None, generate_text(0, 50_000))]
        )
    )
    sharded_df = assign_shards(docs_df.withColumn("shard", F.lit("stale")), 8)
    assert_balanced(sharded_df.collect(), 8)
    assert Counter(map(repr, sharded_df.drop("shard", "slot").collect())) == Counter(
        map(repr, docs_df.collect())
    )
    assert assign_shards(make_numbered_documents([]), 8).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_numbered_documents(map(str, range(100))), 3),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(33))


def test_query_returns_metadata_for_every_document(spark, small_data):
    actual = collect_by_id(queries.stratified_shards(spark, small_data))
    assert_balanced(list(actual.values()), queries.SHARDS)
    for doc in queries.read_documents(spark, small_data).collect():
        content = doc.text.encode()
        assert actual[doc.doc_id][1:4] == (
            len(content) + 8,
            zlib.crc32(content),
            "rows",
        )
