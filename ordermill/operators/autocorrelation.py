"""Autocorrelation (ACF) and partial autocorrelation (PACF). Constant series are excluded, as both are undefined."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from ordermill.functions.arrays import array_mean, bind, dot, is_constant
from ordermill.operators.series import SeriesSet
from ordermill.validation import require_integer


def autocorrelations(series: SeriesSet, max_lag: int | None = None) -> DataFrame:
    """Compute `acf` per series and lag, starting at lag 0."""
    return _compute_acf_arrays(series, max_lag).select(
        *series.keys, posexplode("correlations").alias("lag_months", "acf")
    )


def partial_autocorrelations(
    series: SeriesSet, max_lag: int | None = None
) -> DataFrame:
    """Compute `pacf` per series and lag, starting at 0: the last coefficient of the Yule-Walker fit of that order."""
    pacf = _durbin_levinson(col("correlations"))
    return _compute_acf_arrays(series, max_lag).select(
        *series.keys, posexplode(pacf).alias("lag_months", "pacf")
    )


def significant_lags(
    series: SeriesSet, max_lag: int | None = None, confidence: float = 0.95
) -> DataFrame:
    """Compute `acf` and `pacf` per series and lag from 1, each with a confidence bound and a significance flag.

    A bound is the half-width of the confidence band around 0. The `acf` band uses Bartlett's formula, so it widens
    with the correlations at all shorter lags.
    """
    correlations = col("correlations")
    lag = col("lag_months")
    white_noise_bound = NormalDist().inv_cdf((1 + confidence) / 2) / math.sqrt(
        series.length
    )
    preceding_acf = F.slice(correlations, 2, lag - 1)
    exploded_pacf = posexplode(_durbin_levinson(correlations)).alias(
        "lag_months", "pacf"
    )
    lags = _compute_acf_arrays(series, max_lag).select("*", exploded_pacf)

    def significance_columns(name: str, value: Column, bound: Column) -> list[Column]:
        is_significant = (F.abs(value) > bound).eqNullSafe(True)
        return [
            value.alias(name),
            bound.alias(f"{name}_bound"),
            is_significant.alias(f"{name}_significant"),
        ]

    return lags.filter(lag > 0).select(
        *series.keys,
        lag,
        *significance_columns(
            "acf",
            correlations[lag],
            white_noise_bound * sqrt(1 + 2 * dot(preceding_acf, preceding_acf)),
        ),
        *significance_columns("pacf", col("pacf"), lit(white_noise_bound)),
    )


def _compute_acf_arrays(series: SeriesSet, max_lag: int | None) -> DataFrame:
    length, values = series.length, col("values")
    if max_lag is None:
        max_lag = min(math.ceil(10 * math.log10(length)), length - 1)
    require_integer("max_lag", max_lag, 1, length - 1)

    def sum_lagged_products(centred: Column) -> Column:
        lags = sequence(lit(0), lit(max_lag))
        return transform(
            lags,
            lambda lag: dot(
                F.slice(centred, 1, length - lag), F.slice(centred, lag + 1, length)
            ),
        )

    centred = bind(
        array_mean(values), lambda mean: transform(values, lambda y: y - mean)
    )
    product_sums = bind(centred, sum_lagged_products)
    correlations = bind(
        product_sums,
        lambda sums: transform(sums, lambda total: try_divide(total, sums[0])),
    )
    return series.frame.filter(~is_constant(values)).select(
        *series.keys, correlations.alias("correlations")
    )


def _durbin_levinson(correlations: Column) -> Column:
    """Compute the PACF with the Durbin-Levinson recursion, keeping the last coefficient of each AR order."""

    def add_lag(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        preceding_acf = F.slice(correlations, 2, size(weights))
        last_coefficient = try_divide(
            correlation - dot(weights, reverse(preceding_acf)),
            1 - dot(weights, preceding_acf),
        )

        def update_state(pacf: Column) -> Column:
            updated_weights = zip_with(
                weights,
                reverse(weights),
                lambda weight, reversed_weight: weight - pacf * reversed_weight,
            )
            return struct(
                array_append(updated_weights, pacf).alias("weights"),
                array_append(state["partials"], pacf).alias("partials"),
            )

        return bind(last_coefficient, update_state)

    initial_state = struct(array(), array(lit(1.0))).cast(
        "struct<weights: array<double>, partials: array<double>>"
    )
    return aggregate(
        F.slice(correlations, 2, size(correlations)),
        initial_state,
        add_lag,
        lambda state: state["partials"],
    )
