"""Differencing followed by a least-squares autoregression."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from ordermill.functions.matrices import least_squares, row_groups
from ordermill.operators.forecasting.search import Family, vectorised


def forecast_with_differencing(
    history: np.ndarray,
    lags: Sequence[int],
    forecast_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Difference the series at each non-zero lag in turn, forecast the result, and invert the differencing."""
    lags = [lag for lag in lags if lag]
    if not lags:
        return forecast_fn(history)
    lag = lags[0]
    diff_forecast = forecast_with_differencing(
        history[:, lag:] - history[:, :-lag], lags[1:], forecast_fn
    )
    integrated = np.hstack([history[:, -lag:], diff_forecast])
    for t in range(lag, integrated.shape[1]):
        integrated[:, t] += integrated[:, t - lag]
    return integrated[:, lag:]


def _forecast_ar(
    values: np.ndarray, order: int, has_constant: bool, steps: int
) -> np.ndarray:
    length = values.shape[1]
    extended = np.hstack([values, np.zeros((len(values), steps))])

    def build_regressors(start: int, stop: int) -> list[np.ndarray]:
        lagged = [extended[:, start - lag : stop - lag] for lag in range(1, order + 1)]
        return lagged + [np.ones((len(extended), stop - start))] * has_constant

    if order or has_constant:
        coefficients = least_squares(
            np.stack(build_regressors(order, length), axis=2), values[:, order:]
        ).coefficients
        for t in range(length, length + steps):
            extended[:, t] = np.sum(
                np.hstack(build_regressors(t, t + 1)) * coefficients, axis=1
            )
    return extended[:, length:]


def _forecast(
    history: np.ndarray,
    seasonal_lag: np.ndarray,
    d: np.ndarray,
    p: np.ndarray,
    has_constant: np.ndarray,
    steps: int,
) -> np.ndarray:
    result = np.empty((len(history), steps))
    for rows, (lag, diff_order, order, with_constant) in row_groups(
        seasonal_lag, d, p, has_constant
    ):
        model = partial(
            _forecast_ar, order=order, has_constant=with_constant, steps=steps
        )
        result[rows] = forecast_with_differencing(
            history[rows], [lag] + [1] * diff_order, model
        )
    return result


AUTOREGRESSION = Family(
    {
        "seasonal_lag": (0, 6, 12),
        "d": (0, 1),
        "p": (0, 1, 2),
        "has_constant": (False, True),
    },
    vectorised(_forecast),
    min_history=18,
)
