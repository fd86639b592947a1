"""Top-down forecasts for many sparse, correlated series, such as demand per SKU.

A single SKU sells too little to show seasonality, but the aggregate does. Trend and seasonality are therefore fitted
to the sum of all series, and that forecast is disaggregated by each series' recent share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expm1,
    greatest,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from ordermill.functions.arrays import nested_literal, dot, mean_squared_error
from ordermill.operators.forecasting.trend_season import (
    INTERVAL_Z_SCORE,
    NUM_PARAMETERS,
    compute_fitted_values,
)
from ordermill.operators.series import SeriesSet
from ordermill.validation import require, require_integer

# Half-life of the recency weights used for shares: long enough to smooth noise, short enough to track a launch.
HALF_LIFE_MONTHS = 4


def forecast(
    series: SeriesSet, horizon: int, half_life: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Return `yhat` and an 80% prediction interval per monthly series and future month, all clipped below at 0.

    The interval sums three variances: the series' residual variance, which scales with the total; the variance of
    its share; and the variance of the aggregate forecast. The series are read twice, so they should be materialised.
    """
    require_integer("horizon", horizon, 1)
    require(half_life > 0, "half_life must be positive")
    require(
        series.length > NUM_PARAMETERS,
        "a trend and month effects need more than 13 months of history",
    )
    weights = nested_literal(
        [0.5 ** (age / half_life) for age in reversed(range(series.length))],
        "array<double>",
    )
    share = col("share")
    squared_errors = zip_with(
        "values", "market.past", lambda value, total: F.pow(value - share * total, 2)
    )
    forecast_df = (
        series.frame.withColumn(
            "market", _aggregate_total_series(series, horizon, weights)
        )
        .withColumn(
            "share", _safe_divide(dot(col("values"), weights), col("market.recent"))
        )
        .withColumn(
            "scatter", _safe_divide(dot(squared_errors, weights), col("market.recent"))
        )
        .select("*", posexplode("market.future").alias("step", "total"))
    )
    total = col("total")
    yhat = share * col("total")
    variance = (
        col("scatter") * (total + col("market.share_error") * total**2)
        + col("market.error") * yhat**2
    )
    margin = INTERVAL_Z_SCORE * sqrt(variance)
    output_columns = {
        "yhat": yhat,
        "yhat_lower": yhat - margin,
        "yhat_upper": yhat + margin,
    }
    return forecast_df.select(
        *series.keys,
        series.calendar.label_at(col("step") + series.length, horizon).alias("period"),
        *[
            greatest(column, lit(0.0)).alias(name)
            for name, column in output_columns.items()
        ],
    )


def _aggregate_total_series(series: SeriesSet, horizon: int, weights: Column) -> Column:
    """Aggregate all series into a single struct whose size depends only on the number of periods.

    past, future: the monthly totals and their multiplicative forecast.
    recent: the recency-weighted sum of the past totals.
    share_error: the variance of a share, per unit of a series' `scatter` (residual dispersion).
    error: the relative variance of the forecast.
    """
    totals_df = (
        series.points()
        .groupBy("position")
        .agg(greatest(F.sum("value"), lit(0.0)).alias("total"))
    )
    past = col("past")
    log_totals = transform(past, lambda total: log1p(total))
    weighted_total = dot(past, weights)
    future = transform(
        F.slice("fitted", -horizon, horizon),
        lambda log_y: greatest(expm1(log_y), lit(0.0)),
    )
    aggregate_struct = struct(
        past,
        weighted_total.alias("recent"),
        future.alias("future"),
        _safe_divide(
            dot(past, transform(weights, lambda weight: weight**2)), weighted_total**2
        ).alias("share_error"),
        (col("mse") * series.length / (series.length - NUM_PARAMETERS)).alias("error"),
    )
    return (
        totals_df.agg(
            sort_array(collect_list(struct("position", "total")))["total"].alias("past")
        )
        .withColumn("fitted", compute_fitted_values(log_totals, horizon))
        .withColumn(
            "mse", mean_squared_error(log_totals, F.slice("fitted", 1, series.length))
        )
        .select(aggregate_struct)
        .scalar()
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
