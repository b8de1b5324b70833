"""Tests for the more complex reports, using small inputs and hand-calculated expected results."""

import pytest

from rateflow.analytics.inflation import compute_seasonal_adjustment
from rateflow.analytics.interest import detect_rate_cycles
from rateflow.analytics.lineage import compute_source_lineage
from rateflow.analytics.ranges import compound_rates_over_ranges
from rateflow.analytics.returns import compute_real_value_drawdown
from rateflow.quality.coverage import missing_observation_gaps
from rateflow.quality.layers import duplicate_merge_keys
from rateflow.quality.profiles import rate_outliers
from rateflow.sources.datasets import INPUT_SCHEMAS
from tests.builders import (
    bronze,
    frame,
    markets,
    monthly,
    requests,
    collect_sorted_rows,
    silver,
)


def test_gap_spans_weekends_holidays_and_null_rates():
    # 2 January 2020 is a Thursday. Saturday the 4th has a rate, and Monday the 6th is a holiday for market 1 only.
    rates = {"02": 1, "04": 1, "07": None, "09": 1, "10": 1}
    selic_rows = [
        (market, "selic.json", f"2020-01-{day}", rate)
        for market in (1, 2)
        for day, rate in rates.items()
    ]
    silver_df = silver(
        *selic_rows,
        (1, "ipca.json", "2019-11-20", 1),
        (1, "ipca.json", "2020-02-01", 1),
    )
    holidays = frame(INPUT_SCHEMAS["holidays"], [("A", "2020-01-06")] * 2)
    assert collect_sorted_rows(
        missing_observation_gaps(
            silver_df, markets((1, None, None, None, None, "A")), holidays
        )
    ) == [
        (1, "ipca", "2019-12-01", "2020-01-01", 2),
        (1, "selic", "2020-01-03", "2020-01-08", 3),
        (2, "selic", "2020-01-03", "2020-01-08", 4),
    ]


def test_range_compounds_daily_means_and_monthly_maxima():
    selic_by_day = {"02": [10, 30], "03": [-100], "06": [50, None], "07": [7]}
    silver_df = silver(
        *[
            (1, "selic.json", f"2020-01-{day}", rate)
            for day, rates in selic_by_day.items()
            for rate in rates
        ],
        *monthly(1, "ipca", [5, 10]),
        (1, "ipca.json", "2020-02-20", 25),
    )
    requests_df = requests(
        *[(1, 1, "selic", "2020-01-02", "2020-01-06")] * 2,
        (2, 1, "ipca", "2020-01-02", "2020-02-01"),
        (3, 1, "IPCA", "2020-01-01", "2020-12-31"),
        (4, 1, "selic", "2020-01-07", "2020-01-02"),
    )
    assert collect_sorted_rows(compound_rates_over_ranges(requests_df, silver_df)) == [
        (1, 2, "2020-01-02", "2020-01-06", pytest.approx(1.2 * 1.5)),
        (2, 1, "2020-02-01", "2020-02-01", pytest.approx(1.25)),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ]


def test_seasonal_adjustment_smooths_january_peak():
    # Each centred 12-month window has one January, so the trend is 0.5 + 1.2 / 12. Market 2 has only one trend value.
    rates = [1.7, *[0.5] * 11] * 2
    actual = collect_sorted_rows(
        compute_seasonal_adjustment(
            silver(*monthly(1, "ipca", rates), *monthly(2, "ipca", rates[:13]))
        )
    )
    assert actual[0] == (1, "2020-01", 1.7, None, 1.1, 0.6)
    assert actual[6] == (1, "2020-07", 0.5, 0.6, -0.1, 0.6)
    assert [row[3] for row in actual[:24]] == [None] * 6 + [0.6] * 12 + [None] * 6
    assert actual[30] == (2, "2020-07", 0.5, 0.6, None, None)


def test_rate_cycle_continues_through_small_changes_and_missing_months():
    rates = [0.0100, 0.0105, 0.0101, None, 0.0120, 0.0120, 0.0110, 0.0114]
    assert collect_sorted_rows(
        detect_rate_cycles(
            silver(*monthly(1, "selic", rates), *monthly(2, "selic", [1, 1]))
        )
    ) == [
        (1, 1, "up", "2020-02", "2020-05", 2, 0.0100, 0.0120),
        (1, 2, "down", "2020-07", "2020-07", 1, 0.0120, 0.0110),
    ]


def test_drawdown_is_measured_from_running_maximum():
    # The real value by month is 2, 1, 1, (missing inflation rate), 1.6, 3.2.
    silver_df = silver(
        *monthly(1, "selic", [100, 0, 5, 900, 100, 100]),
        *monthly(1, "ipca", [0, 100, 5, None, 25, 0]),
    )
    assert collect_sorted_rows(compute_real_value_drawdown(silver_df)) == [
        (1, pytest.approx(3.2), pytest.approx(0.5), "2020-02", 3)
    ]


def test_flags_outliers_beyond_ten_median_absolute_deviations():
    # The lower median is 3, and the absolute deviations 0, 1, 1, 2, 10, 11 have a lower median of 1.
    rows = monthly(1, "ipca", [1, 2, 3, 4, 13, 14])
    assert collect_sorted_rows(
        rate_outliers(
            silver(*rows, *[rows[-1]] * 9, *monthly(2, "ipca", [1, 1, 1.0001]))
        )
    ) == [
        (1, "ipca", "2020-06-01", 14, 3, 1),
        (2, "ipca", "2020-03-01", 1.0001, 1, 0),
    ]


def test_duplicate_key_is_ambiguous_only_if_latest_load_has_conflicting_values():
    loads = {
        "01/01/2020": [
            ("1", "2020-02-01"),
            ("2", "2020-02-01"),
            ("3", "2020-03-01"),
            ("3.0", "2020-03-01"),
        ],
        "02/01/2020": [("1", "2020-02-01"), ("n/a", "2020-02-01")],
        "03/01/2020": [("1", "2020-02-01")],
        None: [("1", "2020-02-01")] * 2,
    }
    bronze_df = bronze(
        *[(1, day, value, ts, "a") for day, rows in loads.items() for value, ts in rows]
    )
    assert collect_sorted_rows(duplicate_merge_keys(bronze_df)) == [
        (1, "a", "2020-01-01", 4, 2, 3, 1, 3, False),
        (1, "a", "2020-01-02", 2, 1, 2, 1, 1, True),
    ]


def test_lineage_reports_leave_one_out_rate_per_source_file():
    rates_by_file = {
        "ipca_a": [5, 1],
        "ipca_b": [5],
        "ipca_c": [None],
        "selic_a": [1, 2],
        "selic_b": [6],
    }
    january_rows = [
        (1, file, "2020-01-01", rate)
        for file, rates in rates_by_file.items()
        for rate in rates
    ]
    silver_df = silver(
        *january_rows,
        (1, "ipca_a", "2020-02-01", 3),
        (1, "selic_a", "2020-02-01", None),
    )
    assert collect_sorted_rows(
        compute_source_lineage(silver_df),
        "month",
        "source_file",
        "rate_count",
        "gold_rate",
        "rate_without",
    ) == [
        ("2020-01", "ipca_a", 2, 5, 5),
        ("2020-01", "ipca_b", 1, 5, 5),
        ("2020-01", "ipca_c", 0, 5, 5),
        ("2020-01", "selic_a", 2, 3, 6),
        ("2020-01", "selic_b", 1, 3, 1.5),
        ("2020-02", "ipca_a", 1, 3, None),
        ("2020-02", "selic_a", 0, 0, None),
    ]
