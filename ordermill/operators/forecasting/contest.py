"""Model selection: fit several model families to the same series and compare them by test error."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    posexplode,
    to_json,
    when,
)

from ordermill.functions.numbers import snap_to_zero
from ordermill.functions.periods import TOTAL_LABEL
from ordermill.operators.forecasting.autoregression import AUTOREGRESSION
from ordermill.operators.forecasting.sarima import SARIMA
from ordermill.operators.forecasting.search import Family, tune, with_choice
from ordermill.operators.forecasting.smoothing import SMOOTHING_GRID, TUNED_SMOOTHING
from ordermill.operators.forecasting.trend_season import (
    ADDITIVE_TREND_SEASON,
    TREND_SEASON,
)
from ordermill.operators.series import SeriesSet

# The thorough families use numerical optimisation; the quick ones have closed-form fits.
THOROUGH_MODELS = {
    "smoothing": TUNED_SMOOTHING,
    "trend_season": TREND_SEASON,
    "sarima": SARIMA,
}
QUICK_MODELS = {
    "smoothing": SMOOTHING_GRID,
    "trend_season": ADDITIVE_TREND_SEASON,
    "autoregressive": AUTOREGRESSION,
}


def run_model_selection(
    series: SeriesSet, families: Mapping[str, Family], horizon: int
) -> DataFrame:
    """Return one row per series and `model`: the tuned fit, its hyperparameters as JSON `params`, and `is_best`.

    Ties go to the first model by name. Each family reads the series, so materialise them first.
    """
    tuned_fits = [
        tune(series, family, horizon)
        .withColumns({"model": lit(name), "params": to_json("choice")})
        .drop("choice")
        for name, family in families.items()
    ]
    results = with_choice(
        reduce(DataFrame.unionByName, tuned_fits), series.keys, rank="model"
    )
    return results.withColumnRenamed("chosen", "is_best")


def side_by_side(
    series: SeriesSet, selection_results: DataFrame, models: Sequence[str], horizon: int
) -> DataFrame:
    """Compare each model's forecast with the actual one horizon earlier, per series and future period, with totals."""
    forecast_steps = selection_results.select(
        "*", posexplode("forecast").alias("step", "yhat")
    )
    month = series.calendar.label_at(col("step") + series.length, horizon)
    last_actual = get("values", col("step") + series.length - horizon)
    return (
        forecast_steps.withColumn("period", explode(array(month, lit(TOTAL_LABEL))))
        .groupBy(*series.keys, "period")
        .agg(
            F.sum(when(col("is_best"), last_actual)).alias("last_actual"),
            *[
                F.sum(when(col("model") == name, snap_to_zero(col("yhat")))).alias(name)
                for name in models
            ],
            F.max(when(col("is_best"), col("model"))).alias("best_model"),
        )
    )
