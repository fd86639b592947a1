"""Period-over-period sales trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from ordermill.functions.nulls import all_not_null
from ordermill.functions.periods import TOTAL_LABEL, Calendar, DateRange
from ordermill.operators.series import (
    CHANNEL_KEYS,
    expand_to_channel_and_total,
    resample_to_rows,
)
from ordermill.validation import require_integer

DAYS_PER_YEAR = 365

_SALES_MEASURES = {"amount": "total_usd", "quantity": "total_quantity"}


def compute_trend(
    headers: DataFrame,
    keys: Sequence[str],
    measure: str,
    output_col: str,
    calendar: Calendar,
    window: int,
) -> DataFrame:
    """Sum `measure` per key and period as `output_col`, and add its first difference, rolling mean and cumulative sum.

    `diff` is 0 in the first period, and `roll` is 0 until `window` periods are available.
    """
    require_integer("window", window, 1)
    ordered_window = Window.partitionBy(*keys).orderBy("position")
    rolling_mean = avg(output_col).over(ordered_window.rowsBetween(1 - window, 0))
    return resample_to_rows(
        headers, keys, "order_date", {output_col: measure}, calendar
    ).select(
        *keys,
        "period",
        output_col,
        coalesce(col(output_col) - lag(output_col).over(ordered_window), lit(0)).alias(
            "diff"
        ),
        when(col("position") >= window - 1, rolling_mean).otherwise(0.0).alias("roll"),
        F.sum(output_col).over(ordered_window).alias("cum"),
    )


def compute_channel_trend(
    headers: DataFrame, calendar: Calendar, window: int, measure: str = "total_usd"
) -> DataFrame:
    """Apply `compute_trend` to each channel and to the total across channels, with the period sums in `amount`."""
    return compute_trend(
        expand_to_channel_and_total(headers),
        CHANNEL_KEYS,
        measure,
        "amount",
        calendar,
        window,
    )


def compute_channel_trends_by_measure(
    headers: DataFrame, calendar: Calendar, window: int, measures: Sequence[str]
) -> DataFrame:
    """Compute channel trends for several measures in one pass, in long format with `measure` and `value` columns."""
    measure_structs = [
        struct(lit(name).alias("measure"), col(name).cast("double").alias("figure"))
        for name in measures
    ]
    unpivoted = expand_to_channel_and_total(headers).select(
        *CHANNEL_KEYS, "order_date", inline(array(*measure_structs))
    )
    return compute_trend(
        unpivoted, ["measure", *CHANNEL_KEYS], "figure", "value", calendar, window
    )


def compute_unit_prices(headers: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute revenue, units and unit price per period across all channels. The price is 0 if no units were sold."""
    sales = resample_to_rows(
        headers.filter(col("channel").isNotNull()),
        [],
        "order_date",
        _SALES_MEASURES,
        calendar,
    )
    return sales.select(
        "period",
        *_SALES_MEASURES,
        coalesce(try_divide(*_SALES_MEASURES), lit(0.0)).alias("unit_price"),
    )


def compute_year_over_year(headers: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare cumulative revenue, per channel and in total, with the same date range 365 days earlier.

    Periods are aligned by their position in each range. Prior-year sales are shifted to the corresponding current
    period, so both ranges are aggregated in one pass.
    """
    previous_calendar = Calendar(
        calendar.dates.shifted(-DAYS_PER_YEAR), calendar.period
    )
    aligned_date = greatest(
        calendar.first_day_at(previous_calendar.position_of("order_date")),
        lit(calendar.dates.start),
    )
    shifted_date = when(previous_calendar.dates.contains("order_date"), aligned_date)
    exploded_dates = explode(
        create_map(lit(True), "order_date", lit(False), shifted_date)
    ).alias("is_current", "day")
    is_current = col("is_current")
    amount = col("total_usd")
    measures = {
        "current_headers": is_current.cast("int"),
        "current": when(is_current, amount),
        "previous": when(~is_current, amount),
    }
    sales = headers.filter(
        DateRange(previous_calendar.dates.start, calendar.dates.end).contains(
            "order_date"
        )
    )
    # A placeholder row with no amount ensures that the total series exists even when there are no headers.
    placeholder = headers.sparkSession.range(1).select(
        lit(True).alias("is_total"),
        lit(TOTAL_LABEL).alias("series"),
        lit(calendar.dates.start).alias("order_date"),
    )
    channel_sales = expand_to_channel_and_total(sales).select(
        *placeholder.columns, amount
    )
    channel_sales = channel_sales.unionByName(placeholder, allowMissingColumns=True)
    series_window = Window.partitionBy(*CHANNEL_KEYS)
    return (
        resample_to_rows(
            channel_sales.select("*", exploded_dates),
            CHANNEL_KEYS,
            "day",
            measures,
            calendar,
        )
        .withColumn("is_active", F.sum("current_headers").over(series_window) > 0)
        .filter(col("is_active") | col("is_total"))
        .select(
            *CHANNEL_KEYS,
            "period",
            previous_calendar.label_at(col("position"), ahead=1).alias(
                "previous_period"
            ),
            F.sum("current")
            .over(series_window.orderBy("position"))
            .alias("current_cum"),
            F.sum("previous")
            .over(series_window.orderBy("position"))
            .alias("previous_cum"),
        )
    )


def interpolate(
    points: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Linearly interpolate `value_col` into `output_col`. Trailing nulls are forward-filled; leading nulls remain."""
    known_point = when(
        col(value_col).isNotNull(), struct("position", col(value_col).alias("value"))
    )
    series_window = Window.partitionBy(*keys)
    previous_point = last(known_point, ignorenulls=True).over(
        series_window.orderBy("position")
    )
    next_point = last(known_point, ignorenulls=True).over(
        series_window.orderBy(desc("position"))
    )
    slope = try_divide(
        col("after.value") - col("before.value"),
        col("after.position") - col("before.position"),
    )
    interpolated = col("before.value") + coalesce(slope, lit(0.0)) * (
        col("position") - col("before.position")
    )
    return (
        points.withColumns({"before": previous_point, "after": next_point})
        .withColumn(output_col, interpolated)
        .drop("before", "after")
    )


def interpolate_unit_prices(
    headers: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Compute `unit_price` (null if no units were sold) and an interpolated `filled_price` per key and period."""
    sales = resample_to_rows(
        headers.filter(all_not_null(*_SALES_MEASURES.values())),
        keys,
        "order_date",
        _SALES_MEASURES,
        calendar,
    )
    prices = interpolate(
        sales.withColumn("unit_price", try_divide(*_SALES_MEASURES)),
        keys,
        "unit_price",
        "filled_price",
    )
    return prices.select(*keys, "period", "unit_price", "filled_price")
