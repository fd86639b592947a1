"""Linear trend with one intercept per calendar month, fitted by closed-form least squares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    lit,
    ln,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from ordermill.functions.arrays import (
    array_mean,
    array_sum,
    bind,
    dot,
    mean_squared_error,
)
from ordermill.functions.numbers import snap_to_zero
from ordermill.functions.periods import MONTHS_PER_YEAR
from ordermill.operators.forecasting.search import Family, score, with_choice
from ordermill.operators.series import SeriesSet
from ordermill.validation import require, require_integer

# Z-score for a two-sided 80% interval of a normal distribution.
INTERVAL_Z_SCORE = 1.2816

# One slope plus the monthly intercepts. A fit needs at least this many observations.
NUM_PARAMETERS = 1 + MONTHS_PER_YEAR


def compute_fitted_values(history: Column, steps: int) -> Column:
    """Return the fitted values for every month of the history, followed by `steps` forecast values.

    Demeaning both time and values by calendar month reduces the slope estimate to a simple linear regression.
    """

    def compute_monthly_means(values: Column) -> Column:
        months = sequence(lit(0), lit(MONTHS_PER_YEAR - 1))
        return transform(
            months,
            lambda m: array_mean(
                F.filter(values, lambda _, t: t % MONTHS_PER_YEAR == m)
            ),
        )

    def centre_time(t: Column, length: Column) -> Column:
        month = t % MONTHS_PER_YEAR
        return (
            t
            - month
            - MONTHS_PER_YEAR * floor((length - 1 - month) / MONTHS_PER_YEAR) / 2
        )

    def fit_predict(values: Column) -> Column:
        length = size(values)
        times = transform(values, lambda _, t: centre_time(t, length))
        model = struct(
            compute_monthly_means(values).alias("means"),
            (dot(times, values) / dot(times, times)).alias("slope"),
        )
        return bind(
            model,
            lambda params: transform(
                sequence(lit(0), length + steps - 1),
                lambda t: params["means"][t % MONTHS_PER_YEAR]
                + params["slope"] * centre_time(t, length),
            ),
        )

    return bind(history, fit_predict)


def _predict(history: Column, choice: Column, steps: int) -> Column:
    # The log of a non-positive value is null, which intentionally makes the multiplicative fit fail.
    use_log = choice["seasonality"] == "multiplicative"
    fitted = compute_fitted_values(
        transform(history, lambda y: when(use_log, ln(y)).otherwise(y)), steps
    )
    return transform(
        F.slice(fitted, -steps, steps), lambda y: when(use_log, exp(y)).otherwise(y)
    )


TREND_SEASON = Family(
    {"seasonality": ("additive", "multiplicative")},
    _predict,
    min_history=NUM_PARAMETERS,
)
ADDITIVE_TREND_SEASON = Family(
    {"seasonality": ("additive",)}, _predict, min_history=NUM_PARAMETERS
)


def compare_seasonality_modes(series: SeriesSet) -> DataFrame:
    """Return test errors of the additive and, for positive series, multiplicative model, flagging the `chosen` one."""
    test_mse = col("test_mse")
    return with_choice(score(series, TREND_SEASON), series.keys).select(
        *series.keys,
        "choice.seasonality",
        snap_to_zero(test_mse).alias("test_mse"),
        snap_to_zero(sqrt(test_mse)).alias("test_rmse"),
        "chosen",
    )


def forecast(series: SeriesSet, horizon: int) -> DataFrame:
    """Return `yhat`, an 80% prediction interval, in-sample `mse` and the horizon total per series and future month."""
    require_integer("horizon", horizon, 1)
    require(
        series.length >= NUM_PARAMETERS,
        "a trend and month effects need more than a year of history",
    )
    future = F.slice("fitted", series.length + 1, horizon)
    forecast_df = (
        series.frame.withColumn("fitted", compute_fitted_values(col("values"), horizon))
        .select(
            *series.keys,
            mean_squared_error(
                col("values"), F.slice("fitted", 1, series.length)
            ).alias("mse"),
            array_sum(future).alias("horizon_total"),
            future.alias("future"),
        )
        .select("*", posexplode("future").alias("step", "yhat"))
    )
    margin = INTERVAL_Z_SCORE * sqrt("mse")
    output_columns = {
        "yhat": col("yhat"),
        "yhat_lower": col("yhat") - margin,
        "yhat_upper": col("yhat") + margin,
        "mse": col("mse"),
        "horizon_total": col("horizon_total"),
    }
    return forecast_df.select(
        *series.keys,
        series.calendar.label_at(col("step") + series.length, horizon).alias("period"),
        *[snap_to_zero(column).alias(name) for name, column in output_columns.items()],
    )
