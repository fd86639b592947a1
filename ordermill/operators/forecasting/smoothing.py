"""Holt-Winters exponential smoothing, with smoothing weights taken from a grid or optimised per series."""

import itertools
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_min

from ordermill.functions.matrices import row_groups
from ordermill.operators.forecasting.search import Family, vectorised

SEASON_LENGTHS = (6, 12)
GRID_WEIGHTS = (0.1, 0.3, 0.5)

# Weights are optimised by a pattern search along each axis, starting from the best point of a coarse grid. The step
# size grows after an improvement and shrinks otherwise, until it falls below the tolerance.
_INITIAL_WEIGHTS = np.array(list(itertools.product((0.0, 0.3, 0.7), repeat=3)))
_SEARCH_DIRECTIONS = np.vstack([np.zeros(3), np.eye(3), -np.eye(3)])
_MAX_STEP_SIZE = 0.2
_MIN_IMPROVEMENT = 1e-9
TOLERANCE = 1e-4

_BOX_COX_LAMBDAS = np.linspace(0.05, 2, 40)


class _ComponentOps(NamedTuple):
    """Operations to apply a trend or seasonal component to the level, remove it, and compound it over periods."""

    apply: np.ufunc
    remove: np.ufunc
    repeat: np.ufunc


_ADDITIVE = _ComponentOps(np.add, np.subtract, np.multiply)
_MULTIPLICATIVE = _ComponentOps(np.multiply, np.divide, np.power)


class _SmoothingState(NamedTuple):
    """Level, slope and seasonal terms per series. The first seasonal term applies to the next period."""

    level: np.ndarray
    slope: np.ndarray
    terms: list[np.ndarray]


class _HoltWintersModel(NamedTuple):
    trend: _ComponentOps
    season: _ComponentOps
    season_length: int

    def start(self, y: np.ndarray) -> _SmoothingState:
        """Estimate the initial state by least squares, with a shared slope and one intercept per seasonal phase."""
        time = np.arange(y.shape[1])
        phase_masks = [
            time % self.season_length == phase for phase in range(self.season_length)
        ]
        use_log = self.trend == _MULTIPLICATIVE
        scaled = np.log(y) if use_log else y
        centred_time = time - sum(mask * time[mask].mean() for mask in phase_masks)
        slope = (scaled * centred_time).sum(axis=1) / (centred_time @ centred_time)
        level = np.mean(
            [
                (scaled - np.outer(slope, time + 1))[:, mask].mean(axis=1)
                for mask in phase_masks
            ],
            axis=0,
        )
        level, slope = (np.exp(level), np.exp(slope)) if use_log else (level, slope)
        detrended = self.season.remove(y, self._path(level, slope, len(time)))
        return _SmoothingState(
            level, slope, [detrended[:, mask].mean(axis=1) for mask in phase_masks]
        )

    def run(
        self, y: np.ndarray, state: _SmoothingState, weights: np.ndarray
    ) -> tuple[np.ndarray, _SmoothingState]:
        """Smooth `y` from the given state and return the sum of squared one-step errors and the final state.

        `weights` holds alpha, beta and gamma per series. An extra leading axis evaluates several sets at once.
        """
        level = state.level
        slope = state.slope
        terms = list(state.terms)
        alpha, beta, gamma = np.moveaxis(weights, -1, 0)
        sse = np.zeros(alpha.shape)
        for value in y.T:
            term = terms.pop(0)
            predicted_level = self.trend.apply(level, slope)
            sse += (value - self.season.apply(predicted_level, term)) ** 2
            previous_level = level
            level = (
                alpha * self.season.remove(value, term) + (1 - alpha) * predicted_level
            )
            slope = beta * self.trend.remove(level, previous_level) + (1 - beta) * slope
            terms.append(
                gamma * self.season.remove(value, predicted_level) + (1 - gamma) * term
            )
        return sse, _SmoothingState(level, slope, terms)

    def forecast(
        self, y: np.ndarray, state: _SmoothingState, weights: np.ndarray, steps: int
    ) -> np.ndarray:
        _, final_state = self.run(y, state, weights)
        seasonal_terms = np.column_stack(
            [final_state.terms[step % self.season_length] for step in range(steps)]
        )
        return self.season.apply(
            self._path(final_state.level, final_state.slope, steps), seasonal_terms
        )

    def _path(self, level: np.ndarray, slope: np.ndarray, steps: int) -> np.ndarray:
        return self.trend.apply(
            level[:, None], self.trend.repeat(slope[:, None], np.arange(1, steps + 1))
        )


def _forecast_on_grid(
    history: np.ndarray,
    season_length: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
    gamma: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Forecast with the additive model. The first season initialises level and seasonality, the second the slope."""
    result = np.empty((len(history), steps))
    weights = np.column_stack([alpha, beta, gamma])
    for rows, (length,) in row_groups(season_length):
        first_season = history[rows, :length]
        rest = history[rows, length:]
        level = first_season.mean(axis=1)
        state = _SmoothingState(
            level,
            (rest[:, :length].mean(axis=1) - level) / length,
            list(first_season.T - level),
        )
        result[rows] = _HoltWintersModel(_ADDITIVE, _ADDITIVE, length).forecast(
            rest, state, weights[rows], steps
        )
    return result


def _optimise_weights(
    model: _HoltWintersModel, y: np.ndarray, state: _SmoothingState
) -> np.ndarray:
    def compute_sse(candidates: np.ndarray, rows: np.ndarray) -> np.ndarray:
        subset_state = _SmoothingState(
            state.level[rows], state.slope[rows], [term[rows] for term in state.terms]
        )
        return np.nan_to_num(
            model.run(y[rows], subset_state, candidates)[0], nan=np.inf
        )

    active = np.arange(len(y))
    step_size = np.full(len(y), _MAX_STEP_SIZE)
    weights = _INITIAL_WEIGHTS[
        compute_sse(
            np.repeat(_INITIAL_WEIGHTS[:, None, :], len(y), axis=1), active
        ).argmin(axis=0)
    ]
    # A pattern move repeats the displacement since the last failed step, which avoids zigzagging in diagonal valleys.
    base_point = weights.copy()
    while len(active):
        moves = np.concatenate(
            [
                step_size[active, None] * _SEARCH_DIRECTIONS[:, None, :],
                [weights[active] - base_point[active]],
            ]
        )
        candidates = np.clip(weights[active] + moves, 0, 1)
        sse = compute_sse(candidates, active)
        improved = sse.min(axis=0) < sse[0] * (1 - _MIN_IMPROVEMENT)
        weights[active] = candidates[
            sse.argmin(axis=0) * improved, np.arange(len(active))
        ]
        base_point[active[~improved]] = weights[active[~improved]]
        step_size[active] = np.minimum(
            step_size[active] * np.where(improved, 1.5, 0.25), _MAX_STEP_SIZE
        )
        active = active[step_size[active] >= TOLERANCE]
    return weights


def _estimate_box_cox_lambda(y: np.ndarray) -> np.ndarray:
    """Return the maximum-likelihood lambda per series, which minimises the variance after normalising the scale."""
    normalised = y / np.exp(np.log(y).mean(axis=1, keepdims=True))
    return _BOX_COX_LAMBDAS[
        np.argmin(
            [np.var(normalised**power / power, axis=1) for power in _BOX_COX_LAMBDAS],
            axis=0,
        )
    ]


def _forecast_tuned(
    history: np.ndarray,
    trend: np.ndarray,
    seasonal: np.ndarray,
    season_length: np.ndarray,
    box_cox: np.ndarray,
    initialization: np.ndarray,
    steps: int,
) -> np.ndarray:
    result = np.empty((len(history), steps))
    component_ops = (_ADDITIVE, _MULTIPLICATIVE)
    groups = row_groups(
        trend == "mul",
        seasonal == "mul",
        season_length,
        box_cox,
        initialization == "estimated",
    )
    for rows, (
        is_mul_trend,
        is_mul_seasonal,
        length,
        use_box_cox,
        estimate_state,
    ) in groups:
        model = _HoltWintersModel(
            component_ops[is_mul_trend], component_ops[is_mul_seasonal], length
        )
        # Omit the Box-Cox shift and use a plain power transform, so values stay positive for multiplicative models.
        power = _estimate_box_cox_lambda(history[rows])[:, None] if use_box_cox else 1
        y = history[rows] ** power
        state = model.start(y if estimate_state else y[:, : 2 * length])
        predicted = model.forecast(y, state, _optimise_weights(model, y, state), steps)
        result[rows] = (
            np.maximum(predicted, 0) ** (1 / power) if use_box_cox else predicted
        )
    return result


def _is_applicable(values: Column, choice: Column) -> Column:
    needs_positive_values = (
        (choice["trend"] == "mul") | (choice["seasonal"] == "mul") | choice["box_cox"]
    )
    return ~needs_positive_values | (array_min(values) > 0)


SMOOTHING_GRID = Family(
    {
        "season_length": SEASON_LENGTHS,
        "alpha": GRID_WEIGHTS,
        "beta": GRID_WEIGHTS,
        "gamma": GRID_WEIGHTS,
    },
    vectorised(_forecast_on_grid),
    min_history=2 * max(SEASON_LENGTHS),
)

# The initial state is fitted to all training periods ('estimated') or to the first two seasons ('heuristic').
TUNED_SMOOTHING = Family(
    {
        "trend": ("add", "mul"),
        "seasonal": ("add", "mul"),
        "season_length": SEASON_LENGTHS,
        "box_cox": (False, True),
        "initialization": ("estimated", "heuristic"),
    },
    vectorised(_forecast_tuned),
    min_history=2 * max(SEASON_LENGTHS),
    applies=_is_applicable,
)
