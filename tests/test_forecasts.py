"""Test forecasts against brute-force references where a closed form exists, and against held-out months otherwise."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ordermill.errors import InvalidInputError
from ordermill.operators.forecasting import top_down
from ordermill.operators.forecasting.sarima import SARIMA
from ordermill.plans import forecasts as jobs
from tests.samples import MONTHS, NOISE, monthly_series
from tests.support import read_published_csv, collect_sorted_tuples

NEXT_QUARTER = ["2020-07", "2020-08", "2020-09"]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("period")


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def seasonal_naive_rmse(values) -> float:
    """Return the test RMSE of a baseline that repeats the last twelve training months."""
    return rmse(values[29:], np.resize(values[17:29], 13))


def autoregressive_forecast(
    values, steps: int, lags: list[int], order: int, has_constant: bool
) -> list | None:
    series = list(values)
    if lags:
        lag = lags[0]
        diffs = autoregressive_forecast(
            np.subtract(series[lag:], series[:-lag]),
            steps,
            lags[1:],
            order,
            has_constant,
        )
        for diff in diffs or []:
            series.append(series[-lag] + diff)
        return diffs and series[-steps:]
    if not order and not has_constant:
        return [0.0] * steps
    design_matrix = [
        series[t - order : t] + [1.0] * has_constant for t in range(order, len(series))
    ]
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, series[order:])
    for _ in range(steps):
        series.append(
            coefficients @ (series[len(series) - order :] + [1.0] * has_constant)
        )
    return series[-steps:] if rank == len(coefficients) else None


def best_autoregression(values: np.ndarray) -> tuple[tuple, float, list]:
    def predict(history, steps, seasonal_lag, d, p, has_constant):
        return autoregressive_forecast(
            history,
            steps,
            [seasonal_lag] * bool(seasonal_lag) + [1] * d,
            p,
            has_constant,
        )

    param_grid = itertools.product((0, 6, 12), (0, 1), (0, 1, 2), (False, True))
    errors = {
        params: rmse(values[29:], predicted) ** 2
        for params in param_grid
        if (predicted := predict(values[:29], 13, *params))
    }
    best_params = next(
        params
        for params, error in errors.items()
        if error <= min(errors.values()) * (1 + 1e-9)
    )
    return best_params, errors[best_params], predict(values, 3, *best_params)


def check_backtest(rows: pd.DataFrame, values: np.ndarray) -> float:
    assert (
        rows["period"].tolist()
        == pd.period_range("2019-06", "2020-09", freq="M").astype(str).tolist()
    )
    assert rows["actual"].tolist() == pytest.approx(
        [*values[29:], np.nan, np.nan, np.nan], nan_ok=True
    )
    assert np.isfinite(rows["yhat"]).all()
    error = rmse(values[29:], rows["yhat"][:13])
    assert rows["test_rmse"].tolist() == pytest.approx([error] * 16)
    return error


def test_top_down_forecast_uses_aggregate_seasonality_and_recent_share(spark):
    market_total = (
        9000
        * 1.01 ** np.arange(48)
        * np.resize([1, 1, 1, 1, 1, 1, 1, 1.2, 1.6, 2, 1.8, 1.3], 48)
    )
    launched_share = np.where(np.arange(48) >= 12, 0.25, 0)
    actuals = {
        "launched": launched_share * market_total,
        "steady": (1 - launched_share) * market_total,
        "unsold": 0 * market_total,
    }
    forecast = to_pandas(
        top_down.forecast(
            monthly_series(spark, {name: y[:42] for name, y in actuals.items()}), 6
        )
    )
    for name, group in forecast.groupby("name"):
        assert group["yhat"].tolist() == pytest.approx(actuals[name][42:], rel=0.01)
    assert collect_sorted_tuples(
        top_down.forecast(monthly_series(spark, {"a": np.zeros(14)}), 1)
    ) == [("a", "2018-03", 0, 0, 0)]


@pytest.mark.parametrize(
    ("ar", "ma", "lag"),
    [(0.7, 0, 1), (0, 0.6, 1), (0.5, 0.4, 1), (0.6, 0, 6), (0, -0.6, 6)],
)
def test_sarima_predictions_approximate_true_process(spark, ar, ma, lag):
    shocks = np.random.default_rng(6).normal(size=(30, 600))
    values = shocks.copy()
    for t in range(lag, 600):
        values[:, t] += ar * values[:, t - lag] + ma * shocks[:, t - lag]
    prefix = "seasonal_" if lag > 1 else ""
    params = {name: candidates[0] for name, candidates in SARIMA.options.items()}
    params |= {f"{prefix}p": int(ar != 0), f"{prefix}q": int(ma != 0), "trend": "c"}
    params_col = struct(*[lit(value).alias(name) for name, value in params.items()])
    series = monthly_series(
        spark, {f"{n:02d}": 50 + row for n, row in enumerate(values)}
    )
    predicted = collect_sorted_tuples(
        series.frame.select("name", SARIMA.predict(col("values"), params_col, 1)[0])
    )
    expected = 50 + ar * values[:, -lag] + ma * shocks[:, -lag]
    assert rmse([row[1] for row in predicted], expected) < 0.15 < rmse(expected, 50) / 3


@pytest.mark.parametrize(
    "settings",
    [
        {"window": 13},
        {"season_length": 2},
        {"months_shown": 25},
        {"horizon": 7},
        {"window": 6},
        {"model": "cubic"},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(InvalidInputError):
        jobs.ForecastSettings(**settings)


def test_forecast_job_publishes_totals_and_diagnostics(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="longer"):
        jobs.publish_forecast(monthly_series(spark, {"a": range(24)}), str(tmp_path))
    series = monthly_series(spark, {"a": 100 + MONTHS + NOISE})
    forecast_df = jobs.publish_forecast(series, str(tmp_path))
    (totals,) = read_published_csv(spark, tmp_path, "totals")
    assert (totals["first_period"], totals["last_period"]) == ("2020-07", "2020-12")
    assert float(totals["normal"]) == pytest.approx(
        forecast_df.where("is_future").agg(F.sum("yhat")).first()[0]
    )
    assert float(totals["lowest"]) < 6 * 144.5 < float(totals["best"])
    assert all(
        read_published_csv(spark, tmp_path, name)
        for name in jobs.build_diagnostics(series)
    )
