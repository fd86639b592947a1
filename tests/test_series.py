"""Test time series diagnostics against per-series reference implementations of the textbook formulas."""

import math

import numpy as np
import pytest

from ordermill.errors import InvalidInputError
from ordermill.functions.periods import Calendar, DateRange
from ordermill.operators import autocorrelation, profiles, significance, trends
from ordermill.operators.decomposition import decompose
from ordermill.queries import series as queries
from tests.samples import (
    MONTHS,
    EDGE_CASE_SERIES,
    monthly_series,
    stored_header,
    stored_orders,
)
from tests.support import assert_rows_equal, revenue_by_company, collect_sorted_tuples


def yule_walker(values: np.ndarray) -> list[float]:
    centred = values - values.mean()
    acf = np.correlate(centred, centred, "full")[len(values) - 1 :] / (
        centred @ centred
    )
    toeplitz_matrices = [
        acf[np.abs(np.subtract.outer(range(k), range(k)))] for k in range(1, 18)
    ]
    return [1.0] + [
        np.linalg.solve(matrix, acf[1 : len(matrix) + 1])[-1]
        for matrix in toeplitz_matrices
    ]


def dickey_fuller(values: np.ndarray) -> tuple | None:
    diffs = np.diff(values)

    def fit_ols(lags: int, start: int) -> tuple[float, float] | None:
        design = np.array(
            [[values[t], 1, *diffs[t - lags : t]] for t in range(start, 41)]
        )
        scaled = design / np.abs(design).max(axis=0).clip(1e-300)
        coefficients, rss, rank, _ = np.linalg.lstsq(scaled, diffs[start:])
        if rank < lags + 2 or rss[0] <= 1e-20 * (diffs[start:] ** 2).sum():
            return None
        variance = (
            rss[0] / (len(design) - rank) * (np.linalg.pinv(scaled)[0] ** 2).sum()
        )
        return rss[0], coefficients[0] / math.sqrt(variance)

    aic_by_lags = {
        lags: 31 * math.log(result[0]) + 2 * lags
        for lags in range(11)
        if (result := fit_ols(lags, 10))
    }
    if not aic_by_lags:
        return None
    lags = min(aic_by_lags, key=aic_by_lags.get)
    stat, n = fit_ols(lags, lags)[1], 41 - lags
    z = (
        2.1659 + 1.4412 * stat + 0.038269 * stat**2
        if stat <= -1.61
        else 1.7339 + 0.93202 * stat - 0.12745 * stat**2 - 0.010368 * stat**3
    )
    p_value = (
        0.0
        if stat < -18.83
        else 1.0 if stat > 2.74 else math.erfc(-z / math.sqrt(2)) / 2
    )
    critical_values = (
        -3.43035 - 6.5393 / n - 16.786 / n**2 - 79.433 / n**3,
        -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3,
        -2.56677 - 1.5384 / n - 2.809 / n**2,
    )
    return (lags, n, stat, p_value, p_value < 0.01, *critical_values)


def expected_adf_results(series: dict) -> list[tuple]:
    return [
        (name, *result)
        for name, values in series.items()
        if (result := dickey_fuller(values))
    ]


def expected_pacf(series: dict) -> list[tuple]:
    return [
        (name, *lag_and_pacf)
        for name, values in series.items()
        if np.ptp(values)
        for lag_and_pacf in enumerate(yule_walker(values))
    ]


def test_distributor_pacf_matches_yule_walker(spark, data_dir):
    assert_rows_equal(
        queries.series_pacf(spark, data_dir).collect(),
        expected_pacf(revenue_by_company(data_dir)),
    )


def test_distributor_stationarity_matches_dickey_fuller(spark, data_dir):
    expected = expected_adf_results(revenue_by_company(data_dir, active_months=12))
    assert_rows_equal(queries.series_stationarity(spark, data_dir).collect(), expected)


def test_diagnostics_handle_edge_case_series(spark):
    series = monthly_series(spark, EDGE_CASE_SERIES)
    assert_rows_equal(
        autocorrelation.partial_autocorrelations(series).collect(),
        expected_pacf(EDGE_CASE_SERIES),
    )
    assert_rows_equal(
        significance.run_stationarity_test(series).collect(),
        expected_adf_results(EDGE_CASE_SERIES),
    )

    null_stats_df = significance.run_normality_test(series).filter(
        "coalesce(skewness, kurtosis, statistic, p_value) IS NULL"
    )
    assert collect_sorted_tuples(null_stats_df, "name") == [("constant",), ("empty",)]
    histogram_df = profiles.compute_histograms(series).filter(
        "name = 'empty' AND month_count > 0"
    )
    assert collect_sorted_tuples(histogram_df.drop("name")) == [
        ("level", 5, -0.5, 0.5, 42),
        ("second_diff", 5, -0.5, 0.5, 40),
    ]
    rolling_df = profiles.compute_rolling_statistics(series, 12, 24).filter(
        "name = 'constant'"
    )
    assert (
        collect_sorted_tuples(rolling_df, "roll_std") == [(None,)] * 11 + [(0.0,)] * 13
    )
    decomposed_names = {
        row.name for row in decompose(series, 6, "multiplicative").collect()
    }
    assert decomposed_names == {
        name for name, values in EDGE_CASE_SERIES.items() if values.min() >= 0
    }


def test_clip_series_interpolates_percentile(spark):
    clipped = profiles.clip_series(monthly_series(spark, {"a": [10, 2, 3, 1]}))
    assert collect_sorted_tuples(clipped.frame, "values") == [([4.75, 2, 3, 1],)]


@pytest.mark.parametrize("season", [[3, -1, -2], [4, -4, 1, -1], [2, 0, -1, 3, -4]])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, season):
    seasonal = np.resize(season, 42).astype(float)
    components_df = decompose(
        monthly_series(spark, {"a": 5 + 2 * MONTHS + seasonal}), len(season), "additive"
    )
    _, trend, actual_seasonal, residual = zip(
        *collect_sorted_tuples(components_df, "period", "trend", "seasonal", "residual")
    )
    half_window = len(season) // 2
    assert actual_seasonal == pytest.approx(seasonal)
    assert trend[half_window:-half_window] == pytest.approx(
        5.0001 + 2 * MONTHS[half_window:-half_window]
    )
    assert (
        residual
        == (None,) * half_window
        + (0.0,) * (42 - 2 * half_window)
        + (None,) * half_window
    )


def test_decomposition_requires_two_seasonal_cycles(spark):
    with pytest.raises(InvalidInputError):
        decompose(monthly_series(spark, {"a": range(20)}), 12, "additive")


def test_unit_prices_are_interpolated_and_forward_filled(spark):
    zero_quantity_order = stored_header("2", "2020-03-01", 99.0, total_quantity=0)
    sales = [
        stored_header("1", "2020-02-01", 10.0),
        zero_quantity_order,
        stored_header("3", "2020-05-01", 40.0),
    ]
    calendar = Calendar(DateRange.of("2020-01-01", "2020-06-30"))
    prices_df = trends.interpolate_unit_prices(
        stored_orders(spark, sales), ["billing_company"], calendar
    )
    assert [row[-1] for row in collect_sorted_tuples(prices_df)] == [
        None,
        10.0,
        20.0,
        30.0,
        40.0,
        40.0,
    ]


def test_significant_lags_match_reference_confidence_bounds(spark, data_dir):
    expected = []
    for name, values in revenue_by_company(data_dir).items():
        if values.min() == values.max():
            continue
        centred = values - values.mean()
        pacf_values = yule_walker(values)
        pacf_bound = 1.959963985 / math.sqrt(42)
        acf = np.correlate(centred, centred, "full")[41:] / (centred @ centred)
        for lag in range(1, 18):
            acf_bound = pacf_bound * math.sqrt(1 + 2 * sum(acf[1:lag] ** 2))
            pacf = pacf_values[lag]
            expected.append(
                (
                    name,
                    lag,
                    acf[lag],
                    acf_bound,
                    abs(acf[lag]) > acf_bound,
                    pacf,
                    pacf_bound,
                    abs(pacf) > pacf_bound,
                )
            )
    assert_rows_equal(
        queries.series_significant_lags(spark, data_dir).collect(), expected
    )
