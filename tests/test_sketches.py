"""Tests that sketch-based profiles match the exact results within their error bounds."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from rateflow.quality.profiles import (
    distinct_observations,
    frequent_bad_values,
    rate_quantiles,
)
from tests.builders import bronze, collect_sorted_rows, silver


def test_quantiles_are_input_values_within_rank_error():
    rates = np.append(
        np.random.default_rng(1).standard_t(2, 30_000).round(4), [-999] * 600
    )
    rows = [
        (market, "selic.json", "2020-01-15", rate)
        for market, rate in enumerate([*rates, None])
    ]
    ipca, selic = collect_sorted_rows(
        rate_quantiles(
            silver(*rows, (1, "ipca.json", "2020-02-01", 0.5)).repartition(8)
        )
    )

    assert ipca == ("ipca", "2020-02", 1, 0.5, 0.5, 0.5)
    assert selic[:3] == ("selic", "2020-01", len(rates))
    for quantile, estimate in zip((0.05, 0.5, 0.95), selic[3:]):
        assert estimate in rates
        assert (
            (rates < estimate).mean() - 0.01
            <= quantile
            <= (rates <= estimate).mean() + 0.01
        )


def test_yearly_distinct_count_deduplicates_observations_across_months():
    days = [f"{date(2020, 1, 1) + timedelta(offset):%d/%m/%Y}" for offset in range(300)]
    loads = {
        "2021-01-31 23:59": days[:200],
        "2021-02-01": days[100:],
        "2022-01-01": days[:1] * 3 + ["soon"],
    }
    rows = [
        (market, day, None, ts, "selic.json")
        for market in range(80)
        for ts in loads
        for day in loads[ts]
    ]
    assert collect_sorted_rows(distinct_observations(bronze(*rows).repartition(8))) == [
        ("selic", "2021", 32_000, pytest.approx(24_000, rel=0.03)),
        ("selic", "2021-01", 16_000, pytest.approx(16_000, rel=0.03)),
        ("selic", "2021-02", 16_000, pytest.approx(16_000, rel=0.03)),
        ("selic", "2022", 240, 80),
        ("selic", "2022-01", 240, 80),
        ("selic", "all", 32_240, pytest.approx(24_000, rel=0.03)),
    ]


def test_finds_frequent_bad_values_when_cardinality_exceeds_sketch_capacity():
    # These values are intentionally unparseable.
    heavy_hitters = {"n/a": 10_000, "N/A": 2000, "": 900, " ": 440}
    bad_counts = Counter(
        heavy_hitters | {"0,5": 200} | {f"note {i}": 1 for i in range(30_000)}
    )
    rows = [
        (1, None, value, "2020-01-01", "a.json")
        for value in [*bad_counts.elements(), *["0.5", None] * 5000]
    ]
    assert collect_sorted_rows(frequent_bad_values(bronze(*rows).repartition(2))) == [
        (value, pytest.approx(count, abs=bad_counts.total() / 200), bad_counts.total())
        for value, count in sorted(heavy_hitters.items())
    ]


def test_valid_input_has_no_frequent_bad_values():
    assert frequent_bad_values(
        bronze((1, "01/01/2020", "0.5", "2020-01-01", "a.json"))
    ).isEmpty()
