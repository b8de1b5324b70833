"""Tests for report inputs and arguments not covered by the reference SQL."""

import statistics
from datetime import date, timedelta
from random import Random

import pytest

from rateflow.analytics.interest import compute_rolling_volatility
from rateflow.analytics.markets import compute_area_weighted_rates
from rateflow.analytics.real_rates import compute_monthly_real_rates
from tests.builders import bronze, markets, monthly, collect_sorted_rows, silver

FIRST_DAY = date(1969, 10, 1)


def make_daily_rates(rates_by_offset):
    return silver(
        *[
            (1, "selic.json", FIRST_DAY + timedelta(offset), rate)
            for offset, rate in rates_by_offset.items()
        ]
    )


@pytest.mark.parametrize("days", [1, 7, 30])
def test_rolling_volatility_matches_brute_force(days):
    rng = Random(days)
    offsets = [*sorted(rng.sample(range(200), 90)), 400, 401]
    rates = {offset: rng.choice([0.05, 0.0501, 0.06, 5, -999]) for offset in offsets}
    changes = {
        curr: rates[curr] - rates[prev] for prev, curr in zip(offsets, offsets[1:])
    }

    for offset, row in zip(
        offsets,
        collect_sorted_rows(compute_rolling_volatility(make_daily_rates(rates), days)),
        strict=True,
    ):
        window = [day for day in offsets if offset - days < day <= offset]
        window_rates = [rates[day] for day in window]
        window_changes = [changes[day] for day in window if day in changes]
        volatility = (
            statistics.stdev(window_changes) if len(window_changes) > 1 else None
        )
        assert row[2:] == pytest.approx(
            (len(window), min(window_rates), max(window_rates), volatility)
        )


def test_constant_changes_have_zero_volatility_after_outlier():
    rates = {0: -999} | {offset: round(0.0003 * offset, 4) for offset in range(1, 300)}
    assert {
        volatility
        for *_, volatility in collect_sorted_rows(
            compute_rolling_volatility(make_daily_rates(rates))
        )[100:]
    } == {0}


@pytest.mark.parametrize("unit", [2.0**-1070, 1.0, 5e307])
def test_area_rates_are_invariant_to_weight_scale(unit):
    silver_df = silver(
        *monthly(1, "selic_ipca", [10]), *monthly(2, "selic_ipca", [20.0004])
    )
    markets_df = markets(
        *[
            (market, None, "north", None, weight * unit)
            for market, weight in {1: 3, 2: 1, 3: 1}.items()
        ]
    )
    assert collect_sorted_rows(compute_area_weighted_rates(silver_df, markets_df)) == [
        ("north", "2020-01", 2, 12.5001, 12.5001, pytest.approx(0.8))
    ]


def test_gold_compounds_max_storable_inflation_without_overflow():
    gold_rows = collect_sorted_rows(
        compute_monthly_real_rates(silver(*monthly(1, "ipca", [999999.9999] * 12)))
    )
    assert gold_rows[-1][-2:] == (-99.99, pytest.approx(100 * 10000.999999**12))
