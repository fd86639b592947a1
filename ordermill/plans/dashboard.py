"""Build and publish the datasets for the sales dashboard."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermill.concurrency import run_concurrently
from ordermill.functions.periods import TOTAL_LABEL, Calendar, DateRange
from ordermill.operators import trends
from ordermill.operators.ranking import rank_top_n
from ordermill.operators.selection import (
    select_distributor_headers,
    select_distributor_lines,
)
from ordermill.schemas import BOOLEAN, DOUBLE, TEXT, build_schema
from ordermill.sources.csv_tables import publish_csv, read_csv
from ordermill.sources.scratch import materialise
from ordermill.validation import require_integer, require_rows

# Rolling means and unit prices are computed from this date, so that they are warmed up when the displayed range starts.
HISTORY_START = dt.date(2016, 1, 1)

# A range shorter than MIN_RANGE_MONTHS shows too little data, so it is replaced by the trailing EXTENDED_RANGE_DAYS.
MIN_RANGE_MONTHS = 6
EXTENDED_RANGE_DAYS = 180

_PANEL_SCHEMA = build_schema(is_total=BOOLEAN, label=TEXT, period=TEXT, value=DOUBLE)


def extend_short_range(dates: DateRange) -> DateRange:
    if dates.months_apart >= MIN_RANGE_MONTHS:
        return dates
    return DateRange(dates.end - dt.timedelta(EXTENDED_RANGE_DAYS), dates.end)


def publish_dashboard(
    orders: DataFrame,
    dates: DateRange,
    output_dir: str,
    period: str = "M",
    window: int = 6,
) -> DataFrame:
    """Publish each panel's data as CSV and return the union of all panels."""
    require_integer("window", window, 1)
    display_calendar = Calendar(extend_short_range(dates), period)
    series_panels, top_n_panels = run_concurrently(
        orders.sparkSession,
        lambda: _build_series_panels(orders, display_calendar, window),
        lambda: _build_top_n_panels(orders, display_calendar.dates),
    )
    panels = {**series_panels, **top_n_panels}
    path = publish_csv(panels, output_dir)
    published_panels = [
        read_csv(orders.sparkSession, f"{path}/{name}", _PANEL_SCHEMA).select(
            lit(name).alias("panel"), "*"
        )
        for name in panels
    ]
    return reduce(DataFrame.unionByName, published_panels)


def _build_series_panels(
    orders: DataFrame, display_calendar: Calendar, window: int
) -> dict[str, DataFrame]:
    """Build the six time series panels from a single scan of the headers, pre-aggregated by channel and day."""
    history_calendar = Calendar(
        DateRange(
            min(HISTORY_START, display_calendar.dates.start), display_calendar.dates.end
        ),
        display_calendar.period,
    )
    start_date = min(
        history_calendar.dates.start,
        display_calendar.dates.shifted(-trends.DAYS_PER_YEAR).start,
    )
    daily_sales = materialise(
        select_distributor_headers(
            orders,
            DateRange(start_date, display_calendar.dates.end),
            col("channel").isNotNull(),
        )
        .groupBy("channel", "order_date")
        .agg(
            F.sum("total_usd").alias("total_usd"),
            F.sum("total_quantity").alias("total_quantity"),
        )
    )
    require_rows(
        daily_sales.filter(display_calendar.dates.contains("order_date")),
        "no orders fall into the dashboard's range",
    )

    channel_trend = trends.compute_channel_trend(daily_sales, display_calendar, window)
    total_keys = {"is_total": lit(True), "series": lit(TOTAL_LABEL)}
    sources = {
        "amount": channel_trend,
        "diff": channel_trend,
        "cum": channel_trend,
        "roll": trends.compute_channel_trend(daily_sales, history_calendar, window),
        "unit_price": trends.compute_unit_prices(
            daily_sales, history_calendar
        ).withColumns(total_keys),
        "previous_cum": trends.compute_year_over_year(
            daily_sales, display_calendar
        ).filter("is_total"),
    }
    in_display_range = col("period") >= display_calendar.labels()[0]
    return {
        name: source.filter(in_display_range)
        .select("is_total", "series", "period", name)
        .toDF(*_PANEL_SCHEMA.names)
        for name, source in sources.items()
    }


def _build_top_n_panels(orders: DataFrame, dates: DateRange) -> dict[str, DataFrame]:
    lines_by_product = select_distributor_lines(orders, dates).groupBy(
        "lineitem_sku", "lineitem_model"
    )
    product_units = materialise(
        lines_by_product.agg(F.sum("lineitem_quantity").alias("units"))
    )
    ranking_specs = {
        "top_distributors": (
            select_distributor_headers(orders, dates),
            "billing_company",
            "total_usd",
        ),
        "top_skus": (product_units, "lineitem_sku", "units"),
        "top_models": (product_units, "lineitem_model", "units"),
    }
    return {
        name: rank_top_n(df, key, measure, "value")
        .select(lit(False), key, lit(TOTAL_LABEL), "value")
        .toDF(*_PANEL_SCHEMA.names)
        for name, (df, key, measure) in ranking_specs.items()
    }
