"""Forecast jobs and the monthly time series used for forecasting and diagnostics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, last_day, lit

from ordermill.functions.periods import Calendar, DateRange, period_label
from ordermill.operators import autocorrelation, decomposition, profiles, significance
from ordermill.operators.forecasting import changepoints, contest, top_down
from ordermill.operators.forecasting.search import Family, backtest_rows
from ordermill.operators.selection import select_distributor_headers
from ordermill.operators.series import (
    CHANNEL_KEYS,
    SeriesSet,
    expand_to_channel_and_total,
)
from ordermill.sources.csv_tables import publish_csv
from ordermill.sources.scratch import materialise
from ordermill.validation import require, require_choice, require_integer, require_rows


def company_revenue(orders: DataFrame, dates: DateRange) -> SeriesSet:
    """Return monthly revenue per distributor."""
    headers = select_distributor_headers(orders)
    return SeriesSet.from_rows(
        headers, ["billing_company"], "order_date", "total_usd", Calendar(dates)
    )


def channel_revenue(orders: DataFrame, dates: DateRange) -> SeriesSet:
    """Return monthly distributor revenue per sales channel and in total."""
    headers = expand_to_channel_and_total(select_distributor_headers(orders))
    return SeriesSet.from_rows(
        headers, CHANNEL_KEYS, "order_date", "total_usd", Calendar(dates)
    )


def sku_demand(orders: DataFrame, dates: DateRange) -> SeriesSet:
    """Return monthly units sold per SKU across all customers."""
    return SeriesSet.from_rows(
        orders, ["lineitem_sku"], "lineitem_date", "lineitem_quantity", Calendar(dates)
    )


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for forecasts and their diagnostics. All durations are in months.

    clip_outliers: cap each series at its 75th percentile first, so that a few large orders do not distort the trend.
    window, months_shown: the window size and lookback period of the rolling statistics.
    season_length, model: the decomposition's seasonal period and type ('additive' or 'multiplicative').
    horizon: the number of months to forecast.
    """

    clip_outliers: bool = False
    window: int = 12
    months_shown: int = 24
    season_length: int = 6
    model: str = "multiplicative"
    horizon: int = 6

    def __post_init__(self) -> None:
        require_integer("window", self.window, 3, 12)
        require_integer("months_shown", self.months_shown, 12, 24)
        require_integer("season_length", self.season_length, 3, 12)
        require_choice("model", self.model, decomposition.MODELS)
        require_integer("horizon", self.horizon, 3, 6)
        require(
            self.months_shown > self.window > self.horizon,
            "months_shown > window > horizon must hold",
        )


def publish_forecast(
    series: SeriesSet, output_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Publish the forecast, horizon totals and diagnostics for each series, and return the fitted and predicted values."""
    require(
        series.length > settings.months_shown,
        "the series must be longer than months_shown",
    )
    series = _stored(profiles.clip_series(series) if settings.clip_outliers else series)
    forecast = materialise(changepoints.forecast(series, settings.horizon))
    totals = compute_horizon_totals(forecast, series.keys)
    publish_csv(
        {"forecast": forecast, "totals": totals, **build_diagnostics(series, settings)},
        output_dir,
    )
    return forecast


def compute_horizon_totals(forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the point forecast and its lower and upper bounds over the forecast horizon for each series."""
    return (
        forecast.filter("is_future")
        .groupBy(*keys)
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.sum("yhat").alias("normal"),
            F.sum("yhat_lower").alias("lowest"),
            F.sum("yhat_upper").alias("best"),
        )
    )


def build_diagnostics(
    series: SeriesSet, settings: ForecastSettings = ForecastSettings()
) -> dict[str, DataFrame]:
    """Return the time series diagnostics used to assess a forecast, keyed by table name."""
    return {
        "summary": profiles.summary(series),
        "normality": significance.run_normality_test(series),
        "stationarity": significance.run_stationarity_test(series),
        "rolling_statistics": profiles.compute_rolling_statistics(
            series, settings.window, settings.months_shown
        ),
        "autocorrelation": autocorrelation.autocorrelations(series),
        "partial_autocorrelation": autocorrelation.partial_autocorrelations(series),
        "seasonal_profile": profiles.compute_seasonal_profile(series),
        "histograms": profiles.compute_histograms(series),
        "yearly_boxplots": profiles.compute_yearly_boxplots(series),
        "decomposition": decomposition.decompose(
            series, settings.season_length, settings.model
        ),
    }


def publish_model_comparison(
    series: SeriesSet,
    output_dir: str,
    horizon: int = 3,
    families: Mapping[str, Family] = contest.THOROUGH_MODELS,
) -> DataFrame:
    """Tune each model family on each series, and publish the backtest results and a forecast comparison.

    Returns each model's predictions for the test and future periods.
    """
    series = _stored(series)
    results = materialise(contest.run_model_selection(series, families, horizon))
    backtests = backtest_rows(
        series, results, horizon, "model", "params", "is_best"
    ).select(
        *series.keys,
        "model",
        "period",
        "actual",
        "yhat",
        "params",
        "test_rmse",
        "is_best"
    )
    comparison = contest.side_by_side(series, results, list(families), horizon).orderBy(
        *series.keys, "period"
    )
    publish_csv({"backtests": backtests, "comparison": comparison}, output_dir)
    return backtests


def compare_forecasts(
    series: SeriesSet,
    horizon: int = 3,
    families: Mapping[str, Family] = contest.QUICK_MODELS,
) -> DataFrame:
    """Return each model family's forecast alongside the latest actuals, and the family with the lowest test error."""
    series = series.with_frame(materialise(series.frame))
    return contest.side_by_side(
        series,
        contest.run_model_selection(series, families, horizon),
        list(families),
        horizon,
    )


def backtest_sku_demand(
    orders: DataFrame, dates: DateRange, holdout_months: int
) -> DataFrame:
    """Forecast units per SKU for the last `holdout_months` of `dates` from the preceding months, and join the actuals."""
    require_integer("held_out", holdout_months, 1, dates.months_apart)
    monthly_sales = materialise(
        orders.filter(dates.contains("lineitem_date"))
        .groupBy("lineitem_sku", last_day("lineitem_date").alias("lineitem_date"))
        .agg(F.sum("lineitem_quantity").alias("lineitem_quantity"))
    )
    forecast = top_down.forecast(
        sku_demand(monthly_sales, dates.without_last_months(holdout_months)),
        holdout_months,
    )
    actual_sales = monthly_sales.withColumn(
        "period", period_label("lineitem_date", "M")
    )
    actual = coalesce("lineitem_quantity", lit(0)).alias("actual")
    comparison = forecast.join(actual_sales, ["lineitem_sku", "period"], "left")
    return comparison.select(
        "lineitem_sku", "period", actual, "yhat", "yhat_lower", "yhat_upper"
    )


def _stored(series: SeriesSet) -> SeriesSet:
    frame = materialise(series.frame)
    require_rows(frame, "there is no series to forecast")
    return series.with_frame(frame)
