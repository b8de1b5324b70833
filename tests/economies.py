"""Synthetic market data with known patterns for testing the models."""

from datetime import timedelta

import numpy as np

from tests.builders import month_after, monthly

MONTHS = 60
AREA_SIZE = 10


def inflation_rows(market_count: int, seed: int = 1) -> list[tuple]:
    """Generate five years of seasonal inflation with area-wide shocks, gaps, unit errors and no-data sentinels."""
    rng = np.random.default_rng(seed)
    shocks = rng.normal(0, 0.15, (market_count // AREA_SIZE + 1, MONTHS))
    rows = []
    for market in range(market_count):
        seasonality = np.resize(rng.normal(0, 0.2, 12), MONTHS)
        rates = (
            rng.uniform(0.1, 1)
            + seasonality
            + shocks[market // AREA_SIZE]
            + rng.normal(0, 0.05, MONTHS)
        )
        faults = rng.choice(4, MONTHS, p=[0.95, 0.03, 0.01, 0.01])
        rows += monthly(
            market,
            "ipca",
            [
                (rate, None, rate * 100, -999)[fault]
                for rate, fault in zip(rates, faults)
            ],
        )
    return rows


def interest_rows(market_count: int, seed: int = 1) -> list[tuple]:
    """Generate five years of weekly interest rates with step changes and persistent trends."""
    rng = np.random.default_rng(seed)
    days = [
        month_after(month) + timedelta(weeks=week)
        for month in range(MONTHS)
        for week in range(4)
    ]
    rows = []
    for market in range(market_count):
        directions = np.where(rng.random(len(days)) < 0.02, -1, 1).cumprod()
        rates = 0.05 + (0.002 * directions * (rng.random(len(days)) < 0.08)).cumsum()
        rows += [
            (market, "selic.json", day, round(float(rate), 4))
            for day, rate in zip(days, rates)
        ]
    return rows


def register(market_count: int) -> list[tuple]:
    return [
        (market, None, f"area {market // AREA_SIZE}") for market in range(market_count)
    ]
