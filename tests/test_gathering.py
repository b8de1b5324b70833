import re

import pytest
from pyspark.sql import functions as F

from rateflow.operators.gathering import ROWS_PER_TASK_CONF, reduce_by_key
from rateflow.operators.merge import classify_changes
from rateflow.schemas import SILVER_KEY
from tests.builders import collect_sorted_rows, silver
from tests.test_scaling import get_query_plan


def totals(rows, key_columns):
    return rows.groupBy(*key_columns).agg(F.count("*"), F.sum("rate"))


@pytest.mark.parametrize("rows_per_task", [20, 1_000])
def test_reduce_by_key_matches_group_by_and_isolates_hot_keys(configure, rows_per_task):
    configure(ROWS_PER_TASK_CONF, rows_per_task)
    days = ("2019-12-31", "2020-01-01", None)
    uniform_rows = [
        (market, name, day, 1)
        for market in (1, 2, None)
        for name in ("a", None)
        for day in days
    ]
    skewed_df = silver(*uniform_rows, *[(1, "a", "2020-01-01", 2)] * 100)
    reduced_df = reduce_by_key(skewed_df, SILVER_KEY, totals)
    assert ("Union" in get_query_plan(reduced_df)) == (rows_per_task < 100)
    assert collect_sorted_rows(reduced_df) == collect_sorted_rows(
        totals(skewed_df, SILVER_KEY)
    )
    assert reduce_by_key(silver(), SILVER_KEY, totals).isEmpty()


@pytest.mark.parametrize("markets", [15, 150])
def test_classify_changes_shuffles_once_and_scales_partitions_with_row_count(
    configure, markets
):
    configure(ROWS_PER_TASK_CONF, 10)
    df = silver(*[(market, "a", "2020-01-01", 1) for market in range(markets)])
    plan = get_query_plan(classify_changes(df, df, SILVER_KEY))
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == [str(markets // 5)]
    assert (
        re.search(r"^\(\d+\) (Exchange|Sort|\w+Aggregate)", plan, re.MULTILINE)[1]
        == "Exchange"
    )
