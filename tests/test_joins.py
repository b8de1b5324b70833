import pytest
from pyspark.sql import functions as F

from rateflow.operators.intervals import merge_intervals
from rateflow.operators.joins import (
    MAX_BROADCAST_BYTES_CONF,
    as_of_join,
    lookup_join,
    salted_join,
)
from tests.builders import frame, collect_sorted_rows


def make_skewed_facts():
    keys = [1] * 4000 + list(range(2, 2002)) + [None] * 10
    return frame(
        "key int, fact int", [(key, index) for index, key in enumerate(keys)]
    ).repartition(4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [-1, 1_000_000])
def test_lookup_join_matches_standard_join_with_or_without_broadcast(
    configure, how, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES_CONF, broadcast_bytes)
    facts_df = make_skewed_facts()
    lookup_df = frame(
        "key int, label string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "fact"], ["key"]], ids=["different rows", "identical rows"]
)
def test_salted_join_distributes_hot_key_across_partitions(configure, columns):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = salted_join(
        make_skewed_facts().select(*columns),
        frame("key bigint, label string", [(1, "a")]),
        ["key"],
    )
    partition_ids = collect_sorted_rows(joined_df.select(F.spark_partition_id()))
    assert len(partition_ids) == 4000 and len(set(partition_ids)) > 2


def test_as_of_join_selects_max_value_at_or_before_each_day():
    left_df = frame("key int, day int", [(1, 1), (1, 2), (1, 5), (2, 5)])
    right_df = frame(
        "key int, day int, value int",
        [(1, 2, 10), (1, 3, 30), (1, 4, 20), (1, 6, 99), (3, 1, 0)],
    )
    assert collect_sorted_rows(as_of_join(left_df, right_df, ["key"], "day")) == [
        (1, 1, None),
        (1, 2, 10),
        (1, 5, 30),
        (2, 5, None),
    ]


def test_merges_nested_overlapping_and_adjacent_intervals():
    spans = [(1, 10), (2, 3), (5, 6), (11, 12), (14, 15), (14, 15)]
    intervals_df = frame(
        "key int, first int, last int, size int", [(1, *span, 1) for span in spans]
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], "first", "last", reach=F.col("last") + 1
    )
    assert collect_sorted_rows(merged_df) == [(1, 1, 12, 4), (1, 14, 15, 2)]
