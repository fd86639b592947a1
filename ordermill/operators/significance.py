"""Normality and stationarity tests for time series."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, cbrt, col, exp, lit, skewness, try_divide, when

from ordermill.functions.matrices import least_squares, on_matrix
from ordermill.functions.numbers import is_finite, normal_cdf, evaluate_polynomial
from ordermill.operators.series import SeriesSet
from ordermill.validation import require

STATIONARITY_ALPHA = 0.01

# MacKinnon's (1994) approximation of the Dickey-Fuller distribution with a constant. The normal quantile is a
# polynomial in the test statistic, with separate coefficients below and above _SWITCH, valid from _LOWEST to _HIGHEST.
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_SWITCH, _LOWEST, _HIGHEST = -1.61, -18.83, 2.74

# MacKinnon's (2010) critical values at 1, 5 and 10 percent, as polynomials in 1 / n_obs.
_CRITICAL_VALUE_COEFFICIENTS = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.04),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# A fit is treated as perfect if its residual sum of squares is at most this fraction of the target's sum of squares.
_PERFECT_FIT_TOLERANCE = 1e-18


def run_normality_test(series: SeriesSet) -> DataFrame:
    """Run the D'Agostino-Pearson test on each series. All statistics are null for a constant series."""
    require(series.length >= 8, "the normality test needs at least 8 periods")
    moments = (
        series.points()
        .groupBy(*series.keys)
        .agg(
            skewness("value").alias("skewness"),
            (F.kurtosis("value") + 3).alias("kurtosis"),
        )
    )
    statistic = (
        _skewness_z_score(series.length) ** 2 + _kurtosis_z_score(series.length) ** 2
    )
    # Under normality the statistic is chi-squared with two degrees of freedom.
    return moments.withColumn("statistic", statistic).withColumn(
        "p_value", exp(-col("statistic") / 2)
    )


def run_stationarity_test(series: SeriesSet) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test with a constant on each series, selecting `lags` by AIC.

    Series for which every lag order gives a singular or perfect fit are dropped.
    """
    require(series.length >= 6, "the stationarity test needs at least 6 periods")
    fitted = series.frame.withColumn(
        "fit", on_matrix(_compute_adf_statistics, col("values"))
    )
    lags = col("fit")[0].cast("int")
    statistic = col("fit")[1]
    n_obs = series.length - 1 - lags
    quantile = when(
        statistic <= _SWITCH, evaluate_polynomial(statistic, _SMALL_P_COEFFICIENTS)
    ).otherwise(evaluate_polynomial(statistic, _LARGE_P_COEFFICIENTS))
    p_value = (
        when(statistic < _LOWEST, 0.0)
        .when(statistic > _HIGHEST, 1.0)
        .otherwise(normal_cdf(quantile))
    )
    return fitted.filter(is_finite(statistic)).select(
        *series.keys,
        lags.alias("lags"),
        n_obs.alias("n_obs"),
        statistic.alias("statistic"),
        p_value.alias("p_value"),
        (p_value < STATIONARITY_ALPHA).alias("stationary"),
        *[
            evaluate_polynomial(1 / n_obs, coefficients).alias(name)
            for name, coefficients in _CRITICAL_VALUE_COEFFICIENTS.items()
        ],
    )


def _skewness_z_score(n: int) -> Column:
    """Convert the sample skewness to a z-score using D'Agostino's (1970) transformation."""
    std_dev = math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    kurtosis = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (kurtosis - 1)) - 1
    return asinh(
        col("skewness") / std_dev * math.sqrt((w_squared - 1) / 2)
    ) / math.sqrt(math.log(w_squared) / 2)


def _kurtosis_z_score(n: int) -> Column:
    """Convert the sample kurtosis to a z-score using Anscombe and Glynn's (1983) transformation."""
    mean = 3 * (n - 1) / (n + 1)
    std_dev = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    standardised = (col("kurtosis") - mean) / std_dev
    ratio = try_divide(lit(1 - 2 / dof), 1 + standardised * math.sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - cbrt(ratio)) / math.sqrt(2 / (9 * dof))


def _compute_adf_statistics(values: np.ndarray) -> np.ndarray:
    """Return the selected lag order and the ADF test statistic for each series."""
    length = values.shape[1]
    max_lags = min(length // 2 - 2, math.ceil(12 * (length / 100) ** 0.25))
    # Fit every lag order on the sample available at the maximum lag, so that the AIC values are comparable.
    n_obs = length - 1 - max_lags
    rss = np.column_stack(
        [_fit_adf_regression(values, lags, max_lags)[0] for lags in range(max_lags + 1)]
    )
    aic = np.nan_to_num(n_obs * np.log(rss) + 2 * np.arange(max_lags + 1), nan=np.inf)
    best_lags = aic.argmin(axis=1)
    statistic = np.full(len(values), np.nan)
    for lags in np.unique(best_lags):
        mask = (best_lags == lags) & np.isfinite(rss).any(axis=1)
        statistic[mask] = _fit_adf_regression(values[mask], lags, lags)[1]
    return np.column_stack([best_lags, statistic])


def _fit_adf_regression(
    values: np.ndarray, lags: int, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Regress the first differences from `offset` onward on the lagged level, `lags` lagged differences and a constant.

    Returns the residual sum of squares and the lagged level's t-statistic; both are NaN for a singular or perfect fit.
    """
    diffs = np.diff(values, axis=1)
    target = diffs[:, offset:]
    lagged_diffs = [diffs[:, offset - lag : -lag] for lag in range(1, lags + 1)]
    fit = least_squares(
        np.stack([values[:, offset:-1], *lagged_diffs, np.ones_like(target)], axis=2),
        target,
    )
    rss = np.where(
        fit.squared_error > _PERFECT_FIT_TOLERANCE * np.sum(target**2, axis=1),
        fit.squared_error,
        np.nan,
    )
    variance = rss / (target.shape[1] - lags - 2) * fit.variance_factors[:, 0]
    return rss, fit.coefficients[:, 0] / np.sqrt(variance)
