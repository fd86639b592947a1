"""Seasonal ARIMA models, estimated by conditional least squares.

After differencing and detrending, the series x and its innovations e are related by four lag polynomials,

    (1 + a1 B + a2 B^2) (1 + A B^s) x = (1 + m1 B + m2 B^2) (1 + M B^s) e,

with all pre-sample values set to 0. Damped Gauss-Newton steps minimise the sum of squared innovations, and each
fit iterates until it converges. Within this module time is the first axis, so that each step of a recursion is
vectorised across all fits.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column

from ordermill.functions.matrices import row_groups
from ordermill.operators.forecasting.autoregression import forecast_with_differencing
from ordermill.operators.forecasting.search import Family, vectorised

SEASON_LENGTHS = (6, 12)

# A fit has converged when the predicted relative error reduction of its next step falls below this value.
TOLERANCE = 1e-8

# Minimum damping, relative to the Hessian's trace. Keeps every system non-singular, even when coefficients cancel.
_MIN_DAMPING = 1e-10

# Bound on the partial autocorrelations that keeps the model strictly stationary and invertible.
_STABILITY_BOUND = 0.98

# Position of each polynomial's coefficients in a fit's six-element parameter vector.
_AR = slice(0, 2)
_SEASONAL_AR = slice(2, 3)
_MA = slice(3, 5)
_SEASONAL_MA = slice(5, 6)


def _apply_lag_polynomial(
    x: np.ndarray, coefficients: np.ndarray, lag: int
) -> np.ndarray:
    result = x.copy()
    for power, coefficient in enumerate(coefficients, 1):
        result[power * lag :] += coefficient * x[: -power * lag]
    return result


def _invert_lag_polynomial(
    x: np.ndarray, coefficients: np.ndarray, lag: int
) -> np.ndarray:
    result = x.copy()
    for t in range(lag, len(x), lag):
        block = result[t : t + lag]
        for power, coefficient in enumerate(coefficients[: t // lag], 1):
            block -= (
                coefficient * result[t - power * lag : t - power * lag + len(block)]
            )
    return result


def _compute_innovations(x: np.ndarray, params: np.ndarray, season: int) -> np.ndarray:
    filtered = _apply_lag_polynomial(
        _apply_lag_polynomial(x, params[_AR], 1), params[_SEASONAL_AR], season
    )
    return _invert_lag_polynomial(
        _invert_lag_polynomial(filtered, params[_MA], 1), params[_SEASONAL_MA], season
    )


def _apply_arma_filter(
    innovations: np.ndarray, params: np.ndarray, season: int
) -> np.ndarray:
    filtered = _apply_lag_polynomial(
        _apply_lag_polynomial(innovations, params[_MA], 1), params[_SEASONAL_MA], season
    )
    return _invert_lag_polynomial(
        _invert_lag_polynomial(filtered, params[_AR], 1), params[_SEASONAL_AR], season
    )


def _compute_jacobian(
    innovations: np.ndarray, params: np.ndarray, season: int
) -> np.ndarray:
    """Differentiate the innovations with respect to each coefficient by lagging and inverse-filtering them."""
    jacobian = np.zeros((len(params), *innovations.shape))
    for component, lag, sign in (
        (_AR, 1, 1),
        (_SEASONAL_AR, season, 1),
        (_MA, 1, -1),
        (_SEASONAL_MA, season, -1),
    ):
        filtered = sign * _invert_lag_polynomial(innovations, params[component], lag)
        for power, derivative in enumerate(jacobian[component], 1):
            derivative[power * lag :] = filtered[: -power * lag]
    return jacobian


def _pacf_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations, for which stability is a box constraint, to polynomial coefficients."""
    params = pacf.copy()
    for component in (_AR, _MA):
        params[component][0] *= 1 + pacf[component][1]
    return params


def _compute_damped_step(
    innovations: np.ndarray,
    pacf: np.ndarray,
    free: np.ndarray,
    season: int,
    damping: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next PACF step and its predicted error reduction. Parameters at an active bound are held fixed."""
    jacobian = _compute_jacobian(innovations, _pacf_to_coefficients(pacf), season)
    for component in (_AR, _MA):
        jacobian[component][1] += pacf[component][0] * jacobian[component][0]
        jacobian[component][0] *= 1 + pacf[component][1]
    gradient = np.einsum("itn,tn->in", jacobian, innovations)
    update_mask = (
        free & ~((np.abs(pacf) >= _STABILITY_BOUND) & (gradient * pacf < 0))
    ).T
    hessian = (
        np.einsum("itn,jtn->nij", jacobian, jacobian)
        * update_mask[:, :, None]
        * update_mask[:, None, :]
    )
    ridge = np.maximum(damping, _MIN_DAMPING * np.einsum("nii->n", hessian))
    step = np.linalg.solve(
        hessian + np.eye(len(free)) * ridge[:, None, None],
        (gradient.T * update_mask)[:, :, None],
    )
    return -step[:, :, 0].T, np.einsum("ni,in->n", step[:, :, 0], gradient)


def fit_arma(
    x: np.ndarray, free: np.ndarray, season: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, ...]:
    """Return the fitted coefficients and innovations of each series. Coefficients that are not `free` stay 0."""
    pacf = np.zeros(free.shape)
    innovations = x.copy()
    sse = np.sum(x**2, axis=0)
    damping = 0.05 * sse
    momentum = np.zeros(free.shape)
    active = np.flatnonzero(np.isfinite(sse) & (damping > 0) & free.any(axis=0))
    while len(active):
        step, predicted_reduction = _compute_damped_step(
            innovations.take(active, 1),
            pacf.take(active, 1),
            free[:, active],
            season,
            damping[active],
        )
        trial_pacf = np.clip(
            pacf[:, active] + step + momentum[:, active],
            -_STABILITY_BOUND,
            _STABILITY_BOUND,
        )
        trial_innovations = _compute_innovations(
            x.take(active, 1), _pacf_to_coefficients(trial_pacf), season
        )
        trial_sse = np.sum(trial_innovations**2, axis=0)
        reduction = sse[active] - trial_sse
        keep_damping = (reduction > 0.25 * predicted_reduction) | momentum[
            :, active
        ].any(axis=0)
        damping[active] *= np.select(
            [reduction > 0.75 * predicted_reduction, keep_damping], [1 / 3, 1], 4
        )
        # A reduction far above the prediction means the step was too short (e.g. in a flat valley), so add momentum.
        momentum[:, active] = (
            0.9
            * (trial_pacf - pacf[:, active])
            * (reduction > 1.5 * predicted_reduction)
        )
        improved = reduction > 0
        accepted = active[reduction > 0]
        pacf[:, accepted], innovations[:, accepted] = (
            trial_pacf[:, improved],
            trial_innovations[:, improved],
        )
        sse[accepted] = trial_sse[improved]
        active = active[predicted_reduction > tolerance * sse[active]]
    return _pacf_to_coefficients(pacf), innovations


def _fit_trend(x: np.ndarray, trend: np.ndarray, steps: int) -> np.ndarray:
    """Fit a least-squares trend and extend it by `steps`: none ('n'), constant ('c'), slope ('t') or both ('ct')."""
    has_constant = (trend == "c") | (trend == "ct")
    has_slope = (trend == "t") | (trend == "ct")
    time = np.arange(1, len(x) + steps + 1)[:, None] - has_constant * (len(x) + 1) / 2
    slope = np.sum(time[: len(x)] * x, axis=0) / np.sum(time[: len(x)] ** 2, axis=0)
    return has_constant * x.mean(axis=0) + has_slope * slope * time


def _forecast_arma(
    differenced: np.ndarray,
    free: np.ndarray,
    trend: np.ndarray,
    season: int,
    steps: int,
) -> np.ndarray:
    x = np.ascontiguousarray(differenced.T)
    trend_line = _fit_trend(x, trend, steps)
    params, innovations = fit_arma(x - trend_line[: len(x)], free, season)
    padded_innovations = np.vstack([innovations, np.zeros((steps, x.shape[1]))])
    return (trend_line + _apply_arma_filter(padded_innovations, params, season))[
        len(x) :
    ].T


def _forecast(history: np.ndarray, steps: int, **choice: np.ndarray) -> np.ndarray:
    p, q = choice["p"], choice["q"]
    free = np.array(
        [
            p >= 1,
            p >= 2,
            choice["seasonal_p"] == 1,
            q >= 1,
            q >= 2,
            choice["seasonal_q"] == 1,
        ]
    )
    result = np.empty((len(history), steps))
    for rows, (season, seasonal_d, d) in row_groups(
        choice["season_length"], choice["seasonal_d"], choice["d"]
    ):
        model = partial(
            _forecast_arma,
            free=free[:, rows],
            trend=choice["trend"][rows],
            season=season,
            steps=steps,
        )
        result[rows] = forecast_with_differencing(
            history[rows], [season] * seasonal_d + [1] * d, model
        )
    return result


def _is_applicable(values: Column, choice: Column) -> Column:
    """Allow only one season length for non-seasonal models, since it has no effect on them."""
    is_seasonal = choice["seasonal_p"] + choice["seasonal_d"] + choice["seasonal_q"] > 0
    return is_seasonal | (choice["season_length"] == SEASON_LENGTHS[0])


SARIMA = Family(
    {
        "p": (0, 1, 2),
        "d": (0, 1),
        "q": (0, 1, 2),
        "seasonal_p": (0, 1),
        "seasonal_d": (0, 1),
        "seasonal_q": (0, 1),
        "season_length": SEASON_LENGTHS,
        "trend": ("n", "c", "t", "ct"),
    },
    vectorised(_forecast),
    min_history=2 * max(SEASON_LENGTHS),
    applies=_is_applicable,
)
