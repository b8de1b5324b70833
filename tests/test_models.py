"""Tests for fitted models against closed-form solutions and for predictive models on a holdout year."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from rateflow.models import forecasts, policy, smoothers, trends
from rateflow.models.regimes import cluster_markets_by_regime
from rateflow.queries import models as queries
from tests import economies
from tests.builders import markets, monthly, collect_sorted_rows, silver

MARKET_COUNT = 50
HOLDOUT_YEAR = 2024
PROBABILITY_COLUMNS = ["p_up", "p_hold", "p_down"]
MODEL_QUERIES = (
    queries.inflation_trend,
    queries.neutral_real_rate,
    queries.inflation_forecast,
    queries.inflation_nowcast,
    queries.interest_reaction_fit,
    queries.rate_move_classifier,
    queries.market_regime_clusters,
)


@pytest.fixture(scope="module")
def economy():
    return economies.inflation_rows(MARKET_COUNT) + economies.interest_rows(
        MARKET_COUNT
    )


def to_pandas(df):
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def compute_relative_median_absolute_error(predictions, column):
    return (predictions[column] - predictions.actual).abs().median() / (
        (predictions.baseline - predictions.actual).abs().median()
    )


def compute_normalized_log_loss(predictions):
    true_class_probs = [
        row[f"p_{row['actual']}"] for row in predictions.to_dict("records")
    ]
    return (
        np.log(true_class_probs).mean()
        / np.log(
            predictions.actual.map(predictions.actual.value_counts(normalize=True))
        ).mean()
    )


def increase_rates(rows, predicate):
    return [
        (*row[:3], round(row[3] + 0.3, 4)) if predicate(*row[:3]) else row
        for row in rows
    ]


def test_inflation_trend_matches_least_squares_with_missing_months():
    rng = np.random.default_rng(1)
    series = {
        1: list(rng.normal(0.5, 0.3, 40).round(4)),
        2: [0.1, *[None] * 60, 55.0, -999, 0.3],
        3: [1.0, 2.0, 3.0],
        4: [1.0, -100, 2.0],
    }
    rows = [
        row
        for market, rates in series.items()
        for row in monthly(market, "ipca", rates)
    ]
    result = to_pandas(
        trends.estimate_inflation_trend(
            silver(*rows, *rows[:5], (1, "ipca.json", "2030-01-01", None))
        )
    )

    assert set(result.market_id) == {1, 2, 3}
    for market, group in result.groupby("market_id"):
        rates = np.array(series[market], float)
        is_valid = rates > -100
        identity = np.eye(len(rates))
        design = np.vstack(
            [
                identity[is_valid],
                np.sqrt(trends.MONTHLY_SMOOTHNESS) * np.diff(identity, 2, axis=0),
            ]
        )
        expected = np.linalg.lstsq(
            design, np.append(rates[is_valid], np.zeros(len(rates) - 2))
        )[0]
        assert list(group.trend) == pytest.approx(expected, abs=1e-8)
        assert list(group.inflation_rate.notna()) == list(is_valid)


def test_local_level_smoother_matches_closed_form_posterior(monkeypatch):
    signal_to_noise = 0.02
    monkeypatch.setattr(smoothers, "SIGNAL_TO_NOISE", np.array([signal_to_noise]))
    values = np.random.default_rng(1).normal(size=30)
    values[[3, 4, 20]] = np.nan
    diff_matrix = np.diff(np.eye(len(values)), axis=0)
    covariance = np.linalg.inv(
        np.diag(~np.isnan(values)) + diff_matrix.T @ diff_matrix / signal_to_noise
    )

    smoothed = smoothers.local_level(values[:, None], outlier_limit=100)
    assert smoothed["level"][:, 0] == pytest.approx(covariance @ np.nan_to_num(values))
    noise_variance = smoothed["std_error"][:, 0] ** 2 / np.diag(covariance)
    assert noise_variance == pytest.approx(np.full(len(values), noise_variance[0]))


def test_neutral_rate_interval_covers_true_rate_and_detects_tightening():
    rng = np.random.default_rng(1)
    monthly_real_rates = np.linspace(-0.2, 0.6, 30)
    rows = []
    for market, real_rate in enumerate(monthly_real_rates):
        rows += monthly(market, "selic", real_rate + rng.normal(0, 0.1, 48)) + monthly(
            market, "ipca", [0] * 48
        )
    tightening_rates = np.append(rng.normal(0.2, 0.1, 44), [1.0] * 4)
    rows += monthly(-1, "selic", tightening_rates) + monthly(
        -1, "ipca", [0] * 20 + [None, -999] + [0] * 26
    )

    result = to_pandas(
        trends.estimate_neutral_real_rate(silver(*rows, *monthly(-2, "ipca", [1] * 30)))
    )
    stationary = result[result.market_id >= 0]
    true_rates = 100 * ((1 + monthly_real_rates[stationary.market_id] / 100) ** 12 - 1)
    assert (
        (stationary.neutral_low < true_rates) & (true_rates < stationary.neutral_high)
    ).mean() > 0.8
    assert (stationary.neutral_rate - true_rates).abs().mean() < (
        stationary.real_rate - true_rates
    ).abs().mean() / 3
    assert result[result.market_id == -1].stance.iloc[-1] == "dear"
    assert len(result) == 31 * 48


def test_reaction_function_matches_least_squares_and_is_null_when_rank_deficient():
    rng = np.random.default_rng(1)
    interest = rng.normal(0.05, 0.01, 30).round(4)
    inflation = rng.normal(0.5, 0.3, 30).round(4)
    series = {
        1: (interest, inflation),
        2: ([0.05] * 30, inflation),
        3: (interest, 3 * interest + 1),
        4: (interest[:24], inflation),
    }
    rows = [
        row
        for market, pair in series.items()
        for name, rates in zip(("selic", "ipca"), pair)
        for row in monthly(market, name, rates)
    ]
    design = np.column_stack([np.ones(29), interest[:-1], inflation[:-1]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, interest[1:])
    assert collect_sorted_rows(policy.fit_reaction_function(silver(*rows))) == [
        pytest.approx((1, 29, *coefficients, 1 - rss / (29 * interest[1:].var()))),
        (2, 29, None, None, None, None),
        (3, 29, None, None, None, None),
    ]


def test_forecast_beats_median_baseline_without_data_leakage(economy):
    short_series = monthly(-1, "ipca", [1] * 23)
    result = to_pandas(
        forecasts.forecast_inflation(silver(*economy, *short_series), HOLDOUT_YEAR)
    )
    assert len(result) == 12 * MARKET_COUNT and np.isfinite(result.forecast).all()
    assert compute_relative_median_absolute_error(result, "forecast") < 0.9

    perturbed_rows = increase_rates(
        economy, lambda market, path, obs_date: obs_date.year >= HOLDOUT_YEAR
    )
    perturbed_result = to_pandas(
        forecasts.forecast_inflation(silver(*perturbed_rows), HOLDOUT_YEAR)
    )
    assert list(perturbed_result.forecast) == pytest.approx(list(result.forecast))


def test_nowcast_beats_last_value_baseline_without_data_leakage(economy):
    markets_df = markets(*economies.register(MARKET_COUNT - 1))
    cutoff = date(HOLDOUT_YEAR, 6, 1)
    result = to_pandas(
        forecasts.nowcast_inflation(silver(*economy), markets_df, HOLDOUT_YEAR)
    )
    assert len(result) == 12 * MARKET_COUNT and np.isfinite(result.estimate).all()
    assert compute_relative_median_absolute_error(result, "estimate") < 0.5

    perturbed_rows = increase_rates(
        economy,
        lambda market, path, obs_date: obs_date > cutoff
        or (market, obs_date) == (3, cutoff),
    )
    perturbed_result = to_pandas(
        forecasts.nowcast_inflation(silver(*perturbed_rows), markets_df, HOLDOUT_YEAR)
    )
    is_unaffected = (result.month < "2024-06") | (
        (result.month == "2024-06") & (result.market_id == 3)
    )
    assert list(perturbed_result.estimate[is_unaffected]) == pytest.approx(
        list(result.estimate[is_unaffected])
    )


def test_move_probabilities_beat_class_frequency_baseline_without_data_leakage(economy):
    result = to_pandas(
        policy.predict_move_probabilities(silver(*economy), HOLDOUT_YEAR)
    )
    assert (result[PROBABILITY_COLUMNS] > 0).all(axis=None) and np.allclose(
        result[PROBABILITY_COLUMNS].sum(axis=1), 1
    )
    assert compute_normalized_log_loss(result) < 0.8

    perturbed_rows = increase_rates(
        economy, lambda market, path, obs_date: obs_date >= date(HOLDOUT_YEAR, 6, 1)
    )
    perturbed_result = to_pandas(
        policy.predict_move_probabilities(silver(*perturbed_rows), HOLDOUT_YEAR)
    )
    is_unaffected = result.month <= "2024-06"
    assert np.allclose(
        perturbed_result[is_unaffected][PROBABILITY_COLUMNS],
        result[is_unaffected][PROBABILITY_COLUMNS],
    )


def test_move_unseen_in_training_has_nonzero_probability():
    result = to_pandas(
        policy.predict_move_probabilities(
            silver(*monthly(1, "selic", [0.05] * 48 + [0.06])), HOLDOUT_YEAR
        )
    )
    assert list(result.actual) == ["up"] and 0 < result.p_up[0] < result.p_hold[0]


def test_clustering_recovers_four_synthetic_regimes():
    rng = np.random.default_rng(1)
    regimes = [(0.1, 0.05, 0.01), (0.5, 0.1, 0.05), (2.0, 0.1, 0.2), (0.5, 1.0, 0.12)]
    rows = []
    for market in range(60):
        level, spread, interest = regimes[market % 4]
        rows += monthly(
            market,
            "ipca",
            level + spread * np.resize([-1, 0, 1], 24) + rng.normal(0, 0.02, 24),
        )
        rows += monthly(market, "selic", rng.normal(interest, 0.003, 24))
    result = to_pandas(
        cluster_markets_by_regime(silver(*rows, *monthly(-1, "ipca", [1] * 24)))
    )
    assert len(result) == 60
    assert (
        result.cluster.nunique()
        == len(set(zip(result.market_id % 4, result.cluster)))
        == 4
    )


def test_identical_markets_share_one_regime():
    rows = [
        row
        for market in range(3)
        for row in monthly(market, "selic_ipca", [1, 2, 3, 9] * 3)
    ]
    assert collect_sorted_rows(cluster_markets_by_regime(silver(*rows))) == [
        (market, 2, 1, 2, 0) for market in range(3)
    ]


def test_predictions_beat_baselines_on_sample_data(spark, medium_data):
    assert (
        compute_relative_median_absolute_error(
            to_pandas(queries.inflation_forecast(spark, medium_data)), "forecast"
        )
        < 1
    )
    assert (
        compute_relative_median_absolute_error(
            to_pandas(queries.inflation_nowcast(spark, medium_data)), "estimate"
        )
        < 0.9
    )
    assert (
        compute_normalized_log_loss(
            to_pandas(queries.rate_move_classifier(spark, medium_data))
        )
        < 0.9
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_model_outputs_are_finite_on_edge_case_data(spark, odd_data, query):
    rows = collect_sorted_rows(query(spark, odd_data))
    assert rows and all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )
