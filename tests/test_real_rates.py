import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rateflow.analytics.real_rates import compute_monthly_real_rates
from rateflow.operators.monthly import (
    align_series,
    monthly_inflation,
    monthly_levels,
    monthly_max,
    monthly_mean,
)
from rateflow.operators.observations import split_series
from rateflow.operators.windows import sort_latest_first, rolling_compound, trailing_sum
from rateflow.sources.datasets import Dataset
from tests.builders import monthly, collect_sorted_rows, silver
from tests.comparison import assert_same_rows

FOUR_MONTH_ROWS = [
    (1, "selic.json", "2030-01-02", 0.04),
    (1, "selic.json", "2030-01-03", 0.06),
    (1, "selic.json", "2030-02-01", 0.04),
    (1, "selic.json", "2030-04-01", 0.03),
    *monthly(1, "ipca", [0.5, -0.2, 1.0], year=2030),
]
RATES_WITH_INITIAL_SPIKE = [10] + [1] * 13


def compute_trailing_inflation(rates, **options):
    gold_df = compute_monthly_real_rates(silver(*monthly(1, "ipca", rates)), **options)
    return [
        value for _, value in collect_sorted_rows(gold_df, "month", "inflation_12m")
    ]


def test_gold_aligns_both_series_and_fills_gaps_with_zero():
    assert collect_sorted_rows(
        compute_monthly_real_rates(silver(*FOUR_MONTH_ROWS), keys=())
    ) == [
        ("2030-01", 0.05, 0.5, -0.4478, 0.5),
        ("2030-02", 0.04, -0.2, 0.2405, 0.299),
        ("2030-03", 0.0, 1.0, -0.9901, 1.302),
        ("2030-04", 0.03, 0.0, 0.03, 1.302),
    ]


def test_daily_interest_can_be_compounded_instead_of_averaged():
    gold_df = compute_monthly_real_rates(
        silver(*FOUR_MONTH_ROWS), nominal_agg="compound"
    )
    assert collect_sorted_rows(gold_df, "month", "nominal_rate", "real_rate")[0] == (
        "2030-01",
        0.1,
        -0.398,
    )


def test_missing_series_can_stay_null():
    gold_df = compute_monthly_real_rates(silver(*FOUR_MONTH_ROWS), keys=(), fill=None)
    assert collect_sorted_rows(gold_df)[2:] == [
        ("2030-03", None, 1.0, None, 1.302),
        ("2030-04", 0.03, None, None, 1.302),
    ]


@pytest.mark.parametrize("option", ["nominal_agg", "frame"])
def test_invalid_option_raises_value_error(option):
    with pytest.raises(ValueError, match=option):
        compute_monthly_real_rates(silver(), **{option: "other"})


def test_rolling_window_starts_partial_and_slides_after_twelve_months():
    results = compute_trailing_inflation(RATES_WITH_INITIAL_SPIKE)
    assert results[:2] + results[10:] == [
        10.0,
        11.1,
        21.5084,
        22.7235,
        12.6825,
        12.6825,
    ]
    assert compute_trailing_inflation(RATES_WITH_INITIAL_SPIKE, min_periods=12)[
        10:12
    ] == [None, 22.7235]


def test_missing_month_extends_row_frame_but_not_calendar_frame():
    rates_with_gap = [
        *RATES_WITH_INITIAL_SPIKE[:5],
        None,
        *RATES_WITH_INITIAL_SPIKE[6:],
    ]
    assert compute_trailing_inflation(rates_with_gap)[-2] == 22.7235
    assert compute_trailing_inflation(rates_with_gap, frame="calendar")[-2] == 11.5668


def test_rates_of_minus_one_hundred_or_less_are_skipped():
    assert compute_trailing_inflation([-999, 1, -100, 2]) == [None, 1.0, 1.0, 3.02]


def test_real_rate_uses_unrounded_mean():
    daily_rows = [
        (1, "selic.json", f"2020-01-0{day}", rate)
        for day, rate in enumerate([0.0001, 0, 0], start=1)
    ]
    gold_df = compute_monthly_real_rates(
        silver(*daily_rows, *monthly(1, "ipca", [-99]))
    )
    assert collect_sorted_rows(gold_df, "nominal_rate", "real_rate") == [
        (0.0, 9900.0033)
    ]


def test_overlapping_files_use_mean_interest_and_max_inflation():
    rows = [
        (1, path, "2020-01-01", rate)
        for path, rate in [("selic/ipca.json", 2), ("selic/ipca_v2.json", 1)]
    ]
    gold_df = compute_monthly_real_rates(
        silver(*rows, (1, "other.json", "2020-02-01", 9))
    )
    assert collect_sorted_rows(gold_df, "nominal_rate", "inflation_rate") == [
        (1.5, 2.0)
    ]


def test_series_column_supports_custom_series_names():
    labeled_df = silver(*FOUR_MONTH_ROWS).withColumn(
        "series", F.expr("if(source_file = 'ipca.json', 'cpi', 'overnight')")
    )
    gold_df = compute_monthly_real_rates(
        labeled_df.drop("source_file"), nominal="overnight", inflation="cpi"
    )
    assert collect_sorted_rows(gold_df) == collect_sorted_rows(
        compute_monthly_real_rates(silver(*FOUR_MONTH_ROWS))
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-9999, 9999).map(lambda basis_points: basis_points / 100),
        min_size=1,
        max_size=30,
    )
)
def test_rolling_windows_match_reference_sum_and_product(rates):
    monthly_df = monthly_inflation(
        silver(*monthly(1, "ipca", rates), *monthly(2, "ipca", [50] * 30))
    )
    windowed_df = rolling_compound(
        trailing_sum(monthly_df, "inflation"), "inflation"
    ).filter("market_id = 1")
    for i, (_, total, compounded) in enumerate(
        collect_sorted_rows(windowed_df, "month", "trailing_sum", "compounded")
    ):
        window_rates = rates[max(0, i - 11) : i + 1]
        assert total == pytest.approx(sum(window_rates), abs=1e-9)
        assert compounded == pytest.approx(
            100 * (math.prod(1 + rate / 100 for rate in window_rates) - 1), abs=1e-9
        )


def test_monthly_levels_matches_join_of_separate_aggregations(spark, odd_data):
    silver_df = Dataset(spark, odd_data).silver
    series_df = split_series(silver_df)
    joined_df = align_series(
        monthly_mean(series_df.filter("series = 'selic'"), name="interest"),
        monthly_max(series_df.filter("series = 'ipca'"), name="inflation"),
    )
    assert_same_rows(
        monthly_levels(silver_df).select(*joined_df.columns), joined_df.toArrow()
    )


def test_gold_is_independent_of_partitioning_and_other_markets(spark, odd_data):
    silver_df = Dataset(spark, odd_data).silver
    market_rows = [
        row[1:]
        for row in collect_sorted_rows(
            compute_monthly_real_rates(silver_df.repartition(13))
        )
        if row[0] == 2
    ]
    assert market_rows == collect_sorted_rows(
        compute_monthly_real_rates(
            silver_df.filter("market_id = 2").coalesce(1), keys=()
        )
    )


@pytest.mark.parametrize("keys", [(), ("market_id",)])
def test_sort_latest_first_orders_by_month_descending(keys):
    gold_df = sort_latest_first(
        compute_monthly_real_rates(silver(*FOUR_MONTH_ROWS), keys), keys
    )
    assert [row["month"] for row in gold_df.collect()] == [
        "2030-04",
        "2030-03",
        "2030-02",
        "2030-01",
    ]
