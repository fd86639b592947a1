"""Diagnostic queries for monthly time series, mainly revenue per distributor."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.periods import Calendar
from ordermill.operators import autocorrelation, profiles, significance
from ordermill.operators.decomposition import decompose
from ordermill.operators.forecasting.search import MIN_ACTIVE_MONTHS
from ordermill.operators.selection import select_distributor_headers
from ordermill.operators.series import SeriesSet
from ordermill.operators.trends import interpolate_unit_prices
from ordermill.plans.forecasts import company_revenue, sku_demand
from ordermill.queries.dataset import (
    MODELLING_DATES,
    HISTORY_DATES,
    REPORTING_DATES,
    read_stored_orders,
)


def load_distributor_series(spark: SparkSession, data_dir: str) -> SeriesSet:
    return company_revenue(read_stored_orders(spark, data_dir), MODELLING_DATES)


def series_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each distributor's monthly revenue at its own 75th percentile."""
    return profiles.compute_clipping_details(load_distributor_series(spark, data_dir))


def series_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month rolling mean and standard deviation over each distributor's last 24 months."""
    return profiles.compute_rolling_statistics(
        load_distributor_series(spark, data_dir), window=12, last=24
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and quartiles of each distributor's monthly revenue."""
    return profiles.summary(load_distributor_series(spark, data_dir))


def series_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each distributor's monthly revenue for normality using skewness and kurtosis."""
    return significance.run_normality_test(load_distributor_series(spark, data_dir))


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the monthly revenue of each distributor with enough active months."""
    return significance.run_stationarity_test(
        load_distributor_series(spark, data_dir).active_for(MIN_ACTIVE_MONTHS)
    )


def series_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation function (ACF) of each distributor's monthly revenue."""
    return autocorrelation.autocorrelations(load_distributor_series(spark, data_dir))


def series_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation function (PACF) of each distributor's monthly revenue."""
    return autocorrelation.partial_autocorrelations(
        load_distributor_series(spark, data_dir)
    )


def series_significant_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lags at which each distributor's revenue autocorrelation exceeds the 95% confidence bounds."""
    return autocorrelation.significant_lags(load_distributor_series(spark, data_dir))


def series_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's revenue by calendar month and quarter, with seasonal means."""
    return profiles.compute_seasonal_profile(load_distributor_series(spark, data_dir))


def series_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of each distributor's monthly revenue and its second difference."""
    return profiles.compute_histograms(load_distributor_series(spark, data_dir))


def series_year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of each distributor's monthly revenue per calendar year."""
    return profiles.compute_yearly_boxplots(load_distributor_series(spark, data_dir))


def series_outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distributor's high and low outlier months using the box plot whiskers for their calendar year."""
    return profiles.flag_yearly_outliers(load_distributor_series(spark, data_dir))


def series_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each distributor's monthly revenue multiplicatively into trend, 6-month seasonality and residual."""
    return decompose(
        load_distributor_series(spark, data_dir),
        season_length=6,
        model="multiplicative",
    )


def sku_series_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each SKU's monthly units additively into trend, yearly seasonality and residual."""
    return decompose(
        sku_demand(read_stored_orders(spark, data_dir), HISTORY_DATES),
        season_length=12,
        model="additive",
    )


def series_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly unit price per distributor, interpolating missing values."""
    headers = select_distributor_headers(read_stored_orders(spark, data_dir))
    return interpolate_unit_prices(
        headers, ["billing_company"], Calendar(REPORTING_DATES)
    )
