"""Classical decomposition of time series into trend, seasonal and residual components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_min, avg, col, when

from ordermill.functions.numbers import snap_columns_to_zero
from ordermill.operators.series import SeriesSet
from ordermill.validation import require_choice, require_integer

MODELS = ("additive", "multiplicative")

# Added to every value, so that ratios are defined for months with a value of zero.
OFFSET = 1e-4


def decompose(series: SeriesSet, season_length: int, model: str) -> DataFrame:
    """Return `observed`, `trend`, `seasonal` and `residual` per series and period.

    The trend is a centred moving average over one season; it and the residual are null for half a season at both
    ends. Multiplicative components are ratios, so that model excludes series with a negative value.
    """
    require_choice("model", model, MODELS)
    require_integer("season_length", season_length, 2, series.length // 2)
    if model == "multiplicative":
        series = series.with_frame(
            series.frame.filter(array_min("values") + OFFSET > 0)
        )

    def remove_component(value: Column, component: Column) -> Column:
        return value - component if model == "additive" else value / component

    phase = col("position") % season_length
    detrended = remove_component(col("observed"), col("trend"))
    mean_of_phases = avg(when(col("position") < season_length, col("phase_mean"))).over(
        series.window
    )
    components = (
        series.points()
        .withColumn("observed", col("value") + OFFSET)
        .withColumn("trend", _centred_moving_average(series, season_length))
        .withColumn(
            "phase_mean", avg(detrended).over(Window.partitionBy(*series.keys, phase))
        )
        .withColumn("seasonal", remove_component(col("phase_mean"), mean_of_phases))
        .withColumn("residual", remove_component(detrended, col("seasonal")))
    )
    output_columns = ["observed", "trend", "seasonal", "residual"]
    if model == "additive":
        components = components.withColumns(snap_columns_to_zero(*output_columns))
    return components.select(*series.keys, "period", *output_columns)


def _centred_moving_average(series: SeriesSet, season_length: int) -> Column:
    """Average over one season. For an even length, average the two windows offset by half a period to either side."""
    time_window = series.window.orderBy("position")
    long_span = season_length // 2
    short_span = (season_length - 1) // 2
    left_avg = avg("observed").over(time_window.rowsBetween(-long_span, short_span))
    right_avg = avg("observed").over(time_window.rowsBetween(-short_span, long_span))
    return when(
        col("position").between(long_span, series.length - 1 - long_span),
        (left_avg + right_avg) / 2,
    )
