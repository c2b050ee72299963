"""Vectorized SARIMA(1,1,1)(1,0,1)[5] for a batch of time series within a single task.

With w the first differences and B the backshift operator, the model is

    (1 - ar B)(1 - seasonal_ar B^5) w = (1 + ma B)(1 + seasonal_ma B^5) e

and it is fitted by conditional least squares (Box and Jenkins, Time Series Analysis, 1970). Arrays have one row per
point and one column per series, so every operation covers the whole batch. Results are independent across series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SEASONAL_PERIOD = 5
COEFFICIENTS = ("ar", "seasonal_ar", "ma", "seasonal_ma")

# Coefficients outside (-1, 1) make the residuals or the forecasts diverge.
_COEFFICIENT_BOUND = 0.99
_INITIAL_COEFFICIENTS = (0.0, 0.0, -0.5, 0.0)
_TOLERANCE = 1e-6
_MAX_DAMPING = 1e6


@dataclass(frozen=True)
class FitResult:
    """Fit result for one series. ``fitted`` holds the one-step-ahead predictions for all points except the first."""

    coefficients: np.ndarray
    sse: float
    iterations: int
    fitted: np.ndarray
    forecast: np.ndarray
    standard_error: np.ndarray


def fit_batch(
    series: Sequence[np.ndarray], horizon: int, max_iterations: int
) -> list[FitResult]:
    """Fit a batch of non-constant series and forecast each ``horizon`` steps ahead."""
    lengths = np.array([len(values) - 1 for values in series])
    differences = np.zeros((lengths.max() + horizon, len(series)))
    for i, values in enumerate(series):
        differences[: lengths[i], i] = np.diff(values)

    coefficients, sse, iterations = _fit_least_squares(
        differences[: lengths.max()], lengths, max_iterations
    )
    residuals = _compute_residuals(differences, coefficients) * (
        np.arange(len(differences))[:, None] < lengths
    )
    expected_differences = _reconstruct_differences(residuals, coefficients)
    impulse = np.zeros((horizon, len(series)))
    impulse[0] = 1
    impulse_response = _reconstruct_differences(impulse, coefficients).cumsum(axis=0)
    standard_error = np.sqrt(
        (impulse_response**2).cumsum(axis=0) * sse / (lengths - len(COEFFICIENTS))
    )

    return [
        FitResult(
            coefficients=coefficients[:, i],
            sse=sse[i],
            iterations=iterations[i],
            fitted=values[1:] - residuals[:length, i],
            forecast=values[-1]
            + expected_differences[length : length + horizon, i].cumsum(),
            standard_error=standard_error[:, i],
        )
        for i, (values, length) in enumerate(zip(series, lengths))
    ]


def _fit_least_squares(
    differences: np.ndarray, lengths: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, ...]:
    """Run Levenberg-Marquardt with per-series damping, removing each series from the active set once it converges."""
    coefficients = np.repeat(
        np.array(_INITIAL_COEFFICIENTS)[:, None], len(lengths), axis=1
    )
    residuals = _compute_residuals(differences, coefficients)
    sse = _sum_observed(residuals**2, lengths)
    damping = np.full(len(lengths), 0.1)
    iterations = np.zeros(len(lengths), dtype=int)
    active = np.arange(len(lengths))

    while len(active) and iterations.max() < max_iterations:
        active_diffs = differences[:, active]
        active_lengths = lengths[active]
        active_coefs = coefficients[:, active]
        trial_coefs = np.clip(
            active_coefs
            + _gauss_newton_step(
                residuals[:, active], active_lengths, active_coefs, damping[active]
            ),
            -_COEFFICIENT_BOUND,
            _COEFFICIENT_BOUND,
        )
        trial_residuals = _compute_residuals(active_diffs, trial_coefs)
        sse_reduction = sse[active] - _sum_observed(trial_residuals**2, active_lengths)

        is_accepted = sse_reduction > 0
        improved = active[is_accepted]
        coefficients[:, improved], residuals[:, improved] = (
            trial_coefs[:, is_accepted],
            trial_residuals[:, is_accepted],
        )
        sse[improved] -= sse_reduction[is_accepted]
        damping[active] = np.maximum(
            damping[active] * np.where(is_accepted, 1 / 3, 4), _TOLERANCE
        )
        iterations[active] += 1
        active = active[
            np.where(
                is_accepted,
                sse_reduction > _TOLERANCE * sse[active],
                damping[active] < _MAX_DAMPING,
            )
        ]
    return coefficients, _sum_observed(residuals**2, lengths), iterations


def _gauss_newton_step(
    residuals: np.ndarray,
    lengths: np.ndarray,
    coefficients: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Compute the damped Gauss-Newton step, holding fixed any coefficient whose bound constraint is active.

    The damping is always positive, so no series can fail the whole batch with a singular matrix.
    """
    ar, seasonal_ar, ma, seasonal_ma = coefficients
    factors = (
        (-ar, 1),
        (-seasonal_ar, SEASONAL_PERIOD),
        (ma, 1),
        (seasonal_ma, SEASONAL_PERIOD),
    )
    neg_jacobian = np.stack(
        [
            _shift(_invert_lag_filter(residuals, weight, lag), lag)
            for weight, lag in factors
        ],
        axis=-1,
    )

    neg_gradient = _sum_observed(neg_jacobian * residuals[..., None], lengths)
    is_free = (np.abs(coefficients.T) < _COEFFICIENT_BOUND) | (
        neg_gradient * coefficients.T < 0
    )
    neg_jacobian = neg_jacobian * is_free
    approx_hessian = _sum_observed(
        neg_jacobian[..., :, None] * neg_jacobian[..., None, :], lengths
    )
    scaled_damping = (
        damping * _sum_observed(residuals**2, lengths) + np.finfo(float).tiny
    )
    ridge = scaled_damping[:, None, None] * np.eye(len(factors))
    return np.linalg.solve(approx_hessian + ridge, (neg_gradient * is_free)[..., None])[
        ..., 0
    ].T


def _compute_residuals(differences: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    ar, seasonal_ar, ma, seasonal_ma = coefficients
    filtered = _apply_lag_filter(
        _apply_lag_filter(differences, -ar, 1), -seasonal_ar, SEASONAL_PERIOD
    )
    return _invert_lag_filter(
        _invert_lag_filter(filtered, ma, 1), seasonal_ma, SEASONAL_PERIOD
    )


def _reconstruct_differences(
    residuals: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Invert ``_compute_residuals`` by applying the same filter with the AR and MA polynomials swapped."""
    return _compute_residuals(residuals, -np.roll(coefficients, 2, axis=0))


def _shift(values: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(values)
    shifted[lag:] = values[:-lag]
    return shifted


def _apply_lag_filter(values: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    """Apply (1 + weight B^lag)."""
    return values + weight * _shift(values, lag)


def _invert_lag_filter(values: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    """Invert (1 + weight B^lag) in O(log n) steps, using 1 / (1 - x) = (1 + x)(1 + x^2)(1 + x^4)..."""
    result, power = values.copy(), -weight
    while lag < len(values):
        result[lag:] += power * result[:-lag]
        power, lag = power**2, lag * 2
    return result


def _sum_observed(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each series over its observed points, adding sequentially so that padding cannot change the result."""
    return values.cumsum(axis=0)[lengths - 1, np.arange(len(lengths))]
