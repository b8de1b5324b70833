"""Recursive time series smoothers that SQL cannot express, vectorized over equal-length series (one per column)."""

import numpy as np

from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Candidate ratios of monthly level variance to noise variance; all imply a slowly varying level.
SIGNAL_TO_NOISE = np.geomspace(1e-4, 0.05, 12)
MAD_TO_STANDARD_DEVIATION = 1.4826


def hodrick_prescott(values: np.ndarray, smoothness: float) -> dict[str, np.ndarray]:
    """Compute the Hodrick-Prescott ``trend``, fitting non-NaN values with a penalty on squared second differences.

    The normal equations are pentadiagonal, so an LDL factorization solves them in linear time.
    """
    length = len(values)
    is_observed = ~np.isnan(values)
    target = np.nan_to_num(values)
    penalty = np.full(length - 2, float(smoothness))
    diag = np.convolve(penalty, [1, 4, 1])
    subdiag1 = np.convolve(penalty, [0, -2, -2])
    subdiag2 = np.convolve(penalty, [0, 0, 1])

    # Two padding rows cover the indices before the first month (-1 and -2) and after the last.
    padded_shape = (length + 2, values.shape[1])
    pivot = np.ones(padded_shape)
    lower1 = np.zeros(padded_shape)
    lower2 = np.zeros(padded_shape)
    for t in range(length):
        lower2[t] = subdiag2[t] / pivot[t - 2]
        lower1[t] = (subdiag1[t] - subdiag2[t] * lower1[t - 1]) / pivot[t - 1]
        pivot[t] = (
            diag[t]
            + is_observed[t]
            - lower1[t] ** 2 * pivot[t - 1]
            - lower2[t] * subdiag2[t]
        )

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = np.zeros(padded_shape)
        for t in range(length):
            solution[t] = (
                rhs[t] - lower1[t] * solution[t - 1] - lower2[t] * solution[t - 2]
            )
        solution /= pivot
        for t in reversed(range(length)):
            solution[t] -= (
                lower1[t + 1] * solution[t + 1] + lower2[t + 2] * solution[t + 2]
            )
        return solution[:length]

    # Long gaps make the system ill-conditioned; iterative refinement recovers the lost precision.
    trend = np.zeros_like(target)
    for _ in range(3):
        fourth_diff = np.diff(
            np.pad(np.diff(trend, 2, axis=0), [(2, 2), (0, 0)]), 2, axis=0
        )
        trend += solve(is_observed * (target - trend) - smoothness * fourth_diff)
    return {"trend": trend}


def local_level(
    values: np.ndarray, outlier_limit: float = 3.0
) -> dict[str, np.ndarray]:
    """Estimate the ``level`` and ``std_error`` of a random walk plus noise model with a Kalman smoother.

    Values are first clipped to ``outlier_limit`` robust standard deviations around their median. Each series uses
    the `SIGNAL_TO_NOISE` ratio with the highest likelihood. The first value of a series must not be NaN.
    """
    median = np.nanmedian(values, axis=0)
    max_deviation = (
        outlier_limit
        * MAD_TO_STANDARD_DEVIATION
        * np.nanmedian(np.abs(values - median), axis=0)
    )
    values = np.clip(values, median - max_deviation, median + max_deviation)
    deviances = [_filter_level(values, ratio)[3] for ratio in SIGNAL_TO_NOISE]
    ratio = SIGNAL_TO_NOISE[np.argmin(deviances, axis=0)]

    level, variance, noise_variance, _ = _filter_level(values, ratio)
    for t in reversed(range(len(values) - 1)):
        predicted_variance = variance[t] + ratio
        gain = variance[t] / predicted_variance
        level[t] += gain * (level[t + 1] - level[t])
        variance[t] += gain**2 * (variance[t + 1] - predicted_variance)
    return {"level": level, "std_error": np.sqrt(variance * noise_variance)}


def _filter_level(
    values: np.ndarray, ratio: np.ndarray | float
) -> tuple[np.ndarray, ...]:
    """Run the forward Kalman filter.

    Return the filtered level, its variance relative to the noise variance, the noise variance and -2 log likelihood.
    """
    is_observed = ~np.isnan(values)
    level = values.copy()
    variance = np.ones_like(values)
    sum_squares = np.zeros(values.shape[1])
    sum_log_variances = np.zeros(values.shape[1])
    for t in range(1, len(values)):
        predicted_variance = variance[t - 1] + ratio
        innovation = np.nan_to_num(values[t] - level[t - 1])
        gain = is_observed[t] * predicted_variance / (predicted_variance + 1)
        level[t], variance[t] = level[t - 1] + gain * innovation, predicted_variance * (
            1 - gain
        )
        sum_squares += innovation**2 / (predicted_variance + 1)
        sum_log_variances += is_observed[t] * np.log1p(predicted_variance)
    num_updates = np.maximum(is_observed[1:].sum(axis=0), 1)
    noise_variance = sum_squares / num_updates
    return (
        level,
        variance,
        noise_variance,
        num_updates * np.log(np.maximum(noise_variance, 1e-300)) + sum_log_variances,
    )
