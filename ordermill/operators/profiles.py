"""Descriptive statistics for time series: quartiles, outlier caps, rolling statistics, histograms, seasonal means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    month,
    posexplode,
    quarter,
    sequence,
    size,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from ordermill.functions.arrays import array_percentile, bind, is_constant
from ordermill.functions.periods import period_label
from ordermill.operators.series import SeriesSet

OUTLIER_PERCENTILE = 0.75

_FIVE_NUMBER_QUANTILES = {
    "minimum": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "maximum": 1.0,
}

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_BIN_EDGE_TOLERANCE = 1e-9
# Prevents floating-point error from flagging a value on a box plot fence as an outlier.
_FENCE_TOLERANCE = 1e-7


def clip_series(series: SeriesSet, percentile: float = OUTLIER_PERCENTILE) -> SeriesSet:
    """Cap each series at the given percentile of its own values."""
    values = col("values")
    clipped = bind(
        array_percentile(values, percentile),
        lambda cap: transform(values, lambda y: least(y, cap)),
    )
    return series.with_frame(series.frame.withColumn("values", clipped))


def compute_clipping_details(
    series: SeriesSet, percentile: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return the effect of `clip_series` per period: the `amount`, the series' `cap` and the `clipped` amount."""
    series_with_cap = series.with_frame(
        series.frame.withColumn("cap", array_percentile(col("values"), percentile))
    )
    return series_with_cap.points("cap").select(
        *series.keys,
        "period",
        col("value").alias("amount"),
        "cap",
        least("value", "cap").alias("clipped"),
    )


def summary(series: SeriesSet) -> DataFrame:
    """Return each series' non-zero period count, mean, population standard deviation and five-number summary."""
    return (
        series.points()
        .groupBy(*series.keys)
        .agg(
            count_if(col("value") != 0).cast("int").alias("active_months"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
            *_five_number_columns(),
        )
    )


def compute_yearly_boxplots(series: SeriesSet) -> DataFrame:
    """Return the five-number summary per series and calendar year."""
    year = F.year(series.calendar.first_day_at(col("position")))
    grouped_by_year = series.points().groupBy(*series.keys, year.alias("order_year"))
    return grouped_by_year.agg(
        count("*").cast("int").alias("month_count"), *_five_number_columns()
    )


def flag_yearly_outliers(series: SeriesSet, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return each period's `amount`, its year's box plot whiskers, and an `outlier` flag ('low', 'high' or 'none').

    Fences lie `iqr_multiplier` interquartile ranges outside the box. A whisker ends at the last value inside its fence.
    """
    amount = col("value")
    year_window = Window.partitionBy(*series.keys, "order_year")
    q1, q3 = col("box")[0], col("box")[1]
    margin = iqr_multiplier * (q3 - q1) + _FENCE_TOLERANCE
    inlier_amount = when(col("outlier") == "none", amount)
    return (
        series.points()
        .withColumn("order_year", F.year(series.calendar.first_day_at(col("position"))))
        .withColumn("box", F.percentile(amount, [0.25, 0.75]).over(year_window))
        .withColumn(
            "outlier",
            when(amount < q1 - margin, "low")
            .when(amount > q3 + margin, "high")
            .otherwise("none"),
        )
        .select(
            *series.keys,
            "period",
            "order_year",
            amount.alias("amount"),
            least(q1, F.min(inlier_amount).over(year_window)).alias("whisker_low"),
            greatest(q3, F.max(inlier_amount).over(year_window)).alias("whisker_high"),
            "outlier",
        )
    )


def compute_rolling_statistics(series: SeriesSet, window: int, last: int) -> DataFrame:
    """Compute the rolling mean and sample standard deviation in the `last` periods; null until the window is full."""
    recent_df = series.points().filter(col("position") >= series.length - last)
    window_spec = series.window.orderBy("position").rowsBetween(1 - window, 0)
    is_window_full = count("*").over(window_spec) == window
    return recent_df.select(
        *series.keys,
        "period",
        col("value").alias("amount"),
        when(is_window_full, avg("value").over(window_spec)).alias("roll_mean"),
        when(is_window_full, stddev_samp("value").over(window_spec)).alias("roll_std"),
    )


def compute_histograms(series: SeriesSet, num_bins: int = 10) -> DataFrame:
    """Compute equal-width histograms, including empty bins, of each series' 'level' and 'second_diff'."""
    y = col("values")
    second_diff = transform(
        F.slice(y, 3, series.length), lambda value, t: value - 2 * y[t + 1] + y[t]
    )
    samples_by_kind = create_map(lit("level"), y, lit("second_diff"), second_diff)
    samples_df = series.frame.select(
        *series.keys, explode(samples_by_kind).alias("kind", "sample")
    )
    margin = when(is_constant(col("sample")), 0.5).otherwise(0.0)
    bounds_df = samples_df.withColumns(
        {"lo": array_min("sample") - margin, "hi": array_max("sample") + margin}
    )

    def get_bin_index(value: Column) -> Column:
        scaled = try_divide(num_bins * (value - col("lo")), col("hi") - col("lo"))
        return least(lit(num_bins - 1), floor(scaled + _BIN_EDGE_TOLERANCE))

    def count_per_bin(assigned_bins: Column) -> Column:
        bin_indices = sequence(lit(0), lit(num_bins - 1))
        return transform(
            bin_indices,
            lambda index: size(F.filter(assigned_bins, lambda x: x == index)),
        )

    counts = bind(transform("sample", get_bin_index), count_per_bin)
    binned_df = bounds_df.select(
        *series.keys, "kind", "lo", "hi", posexplode(counts).alias("bin", "month_count")
    )
    return binned_df.select(*series.keys, "kind", "bin", "lo", "hi", "month_count")


def compute_seasonal_profile(series: SeriesSet) -> DataFrame:
    """Aggregate monthly series by month and by quarter, adding the mean of the same season across all years."""
    period_start = series.calendar.first_day_at(col("position"))
    grains = array(
        struct(
            lit("month").alias("grain"),
            period_label(period_start, "M").alias("period"),
            month(period_start).alias("season"),
        ),
        struct(
            lit("quarter").alias("grain"),
            period_label(period_start, "Q").alias("period"),
            quarter(period_start).alias("season"),
        ),
    )
    return (
        series.points()
        .select(*series.keys, "value", inline(grains))
        .groupBy(*series.keys, "grain", "period", "season")
        .agg(F.sum("value").alias("amount"))
        .withColumn(
            "season_mean",
            avg("amount").over(Window.partitionBy(*series.keys, "grain", "season")),
        )
    )


def _five_number_columns() -> list[Column]:
    percentiles = F.percentile("value", list(_FIVE_NUMBER_QUANTILES.values()))
    return [
        percentiles[index].alias(name)
        for index, name in enumerate(_FIVE_NUMBER_QUANTILES)
    ]
