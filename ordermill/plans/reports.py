"""Distributor sales and return reports.

The builders validate their parameters and aggregate the orders once. The results can be queried further or published.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from ordermill.concurrency import run_concurrently
from ordermill.functions.periods import (
    MONTHS_PER_PERIOD,
    TOTAL_LABEL,
    Calendar,
    DateRange,
    period_label,
)
from ordermill.operators import pivot
from ordermill.operators.return_rates import (
    compute_company_return_rates,
    append_average_row,
)
from ordermill.operators.selection import (
    INHERITED_COLUMNS,
    select_distributor_headers,
    select_distributor_lines,
)
from ordermill.operators.trends import (
    compute_channel_trend,
    compute_channel_trends_by_measure,
)
from ordermill.schemas import HEADER_COLUMNS, LINE_COLUMNS
from ordermill.sources.csv_tables import publish_csv
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.scratch import materialise
from ordermill.validation import (
    require,
    require_choice,
    require_columns,
    require_numeric_columns,
    require_rows,
    require_text_columns,
)

_EMPTY_SELECTION_MESSAGE = "no orders match the selection"


@dataclass(frozen=True)
class Layout:
    """A report's period granularity, month ('M'), quarter ('Q') or year ('Y'), and the string columns to group by."""

    period: str
    drill_down: Sequence[str]

    def check(self, orders: DataFrame) -> None:
        require_choice("period", self.period, MONTHS_PER_PERIOD)
        require(
            _is_nonempty_unique_list(self.drill_down),
            "the drill-down must be a list of different columns",
        )
        require_text_columns(orders, self.drill_down, "the orders")


BY_COMPANY = Layout("M", ("billing_company",))
BY_SKU = Layout("M", ("lineitem_sku",))
BY_PRODUCT_AND_YEAR = Layout("Y", ("lineitem_model", "lineitem_sku"))


@dataclass(frozen=True)
class Report:
    """One measure summed by `keys` and period, with the underlying detail `rows`."""

    rows: DataFrame
    sums: DataFrame
    keys: Sequence[str]
    value: str
    calendar: Calendar

    def table(self) -> DataFrame:
        """Return a dense table with totals: one cell for every key in every period that has any sales."""
        return pivot.densify_with_totals(self.sums, self.keys, self.value)

    def sparse_table(self) -> DataFrame:
        """Return the non-empty cells and totals, for high-cardinality drill-downs such as individual orders."""
        return pivot.aggregate_with_totals(self.sums, self.keys, self.value)

    def sheet(self) -> DataFrame:
        """Pivot to one row per key and one column per period in the date range, e.g. m2020_01, q2020_3 or y2020."""
        prefix = self.calendar.period.lower()
        column_names = {
            label: prefix + label.replace("-", "_").replace("Q", "_")
            for label in self.calendar.labels()
        }
        return pivot.pivot_to_wide(
            self.sparse_table(), self.keys, self.value, column_names
        )

    def publish(self, output_dir: str) -> str:
        return publish_csv({"report": self.table(), "rows": self.rows}, output_dir)


def extract_headers(
    orders: DataFrame,
    dates: DateRange,
    where: Column | None = None,
    columns: Sequence[str] = HEADER_COLUMNS,
    period: str = "M",
) -> DataFrame:
    """Extract distributor order headers with a period label, as detail rows for a reporting tool."""
    require_columns(orders, columns, "the orders")
    headers = select_distributor_headers(orders, dates, where).withColumn(
        "period", period_label("order_date", period)
    )
    return headers.select(*dict.fromkeys(["row_id", *columns, "period"]))


def extract_lines(
    orders: DataFrame,
    dates: DateRange,
    where: Column | None = None,
    columns: Sequence[str] = LINE_COLUMNS,
    period: str = "M",
) -> DataFrame:
    """Extract distributor order lines with a period label and the company and channel of their order."""
    require_columns(orders, columns, "the orders")
    lines = select_distributor_lines(orders, dates, where).withColumn(
        "period", period_label("lineitem_date", period)
    )
    return lines.select(
        *dict.fromkeys(["row_id", *columns, "period", *INHERITED_COLUMNS])
    )


def revenue_report(
    orders: DataFrame,
    dates: DateRange,
    layout: Layout = BY_COMPANY,
    where: Column | None = None,
) -> Report:
    """Build the distributor revenue report (`amount`, in US dollars). Raises if no orders match."""
    return _require_sales(_build_revenue_report(orders, dates, layout, where))


def build_revenue_sheet(
    orders: DataFrame,
    dates: DateRange,
    layout: Layout = BY_COMPANY,
    where: Column | None = None,
) -> DataFrame:
    """Build only the wide sheet of `revenue_report`. Returns a total row of zeros if no orders match."""
    return _build_revenue_report(orders, dates, layout, where).sheet()


def units_report(
    orders: DataFrame,
    dates: DateRange,
    layout: Layout = BY_SKU,
    where: Column | None = None,
) -> Report:
    """Build the report of units ordered by distributors (`quantity`). Raises if no orders match."""
    # Selecting the lines requires a join. Materialise it once, as both the aggregates and the published detail rows use it.
    lines = materialise(_extract_report_lines(orders, dates, layout, where))
    return _require_sales(
        _aggregate_report(lines, dates, layout, "lineitem_quantity", "quantity")
    )


def build_units_sheet(
    orders: DataFrame,
    dates: DateRange,
    layout: Layout = BY_SKU,
    where: Column | None = None,
) -> DataFrame:
    """Build the wide sheet of `units_report` without materialising the lines. Returns a total row of zeros if none match."""
    return _aggregate_report(
        _extract_report_lines(orders, dates, layout, where),
        dates,
        layout,
        "lineitem_quantity",
        "quantity",
    ).sheet()


@dataclass(frozen=True)
class ChannelReport:
    """Gap-filled time `series` per channel and in total, with the underlying detail `rows`."""

    rows: DataFrame
    series: DataFrame

    def sheet(self) -> DataFrame:
        """Pivot to one row per period and four columns per channel, such as Total_amount and Total_cum."""
        series_name = when(
            ~col("is_total") & (col("series") == TOTAL_LABEL),
            f"{TOTAL_LABEL} (channel)",
        ).otherwise(col("series"))
        aggregations = [
            F.sum(measure).alias(measure)
            for measure in ("amount", "diff", "roll", "cum")
        ]
        return (
            self.series.withColumn("name", series_name)
            .groupBy("period")
            .pivot("name")
            .agg(*aggregations)
            .orderBy("period")
        )

    def publish(self, output_dir: str) -> str:
        return publish_csv({"series": self.sheet(), "rows": self.rows}, output_dir)


def build_channel_report(
    orders: DataFrame,
    dates: DateRange,
    period: str = "M",
    measure: str = "total_usd",
    window: int = 6,
) -> ChannelReport:
    """Aggregate a header measure by channel and period, with its difference, rolling mean and running total."""
    require_numeric_columns(orders, [measure], "the orders")
    headers = extract_headers(
        orders, dates, columns=["order_date", "channel", measure], period=period
    )
    series = materialise(
        compute_channel_trend(headers, Calendar(dates, period), window, measure)
    )
    require_rows(series, _EMPTY_SELECTION_MESSAGE)
    return ChannelReport(headers, series)


def publish_channel_series(
    orders: DataFrame,
    dates: DateRange,
    measures: Sequence[str],
    output_dir: str,
    period: str = "M",
    window: int = 6,
) -> DataFrame:
    """Publish the `build_channel_report` series for several measures in long format, along with the detail rows."""
    require(
        _is_nonempty_unique_list(measures),
        "the measures must be a list of different columns",
    )
    require_numeric_columns(orders, measures, "the orders")
    headers = extract_headers(
        orders, dates, columns=["order_date", "channel", *measures], period=period
    )
    series = materialise(
        compute_channel_trends_by_measure(
            headers, Calendar(dates, period), window, measures
        )
    )
    require_rows(series, _EMPTY_SELECTION_MESSAGE)
    publish_csv(
        {
            "series": series.orderBy("measure", "is_total", "series", "period"),
            "rows": headers,
        },
        output_dir,
    )
    return series


def build_return_rate_report(
    orders: DataFrame, cases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each distributor's price-weighted return rate, sorted, with the average as the last row.

    `cases` is the service table, or any DataFrame with `distributor`, `sku` and `processed` columns.
    """
    for df, description in (
        (orders, "orders"),
        (cases, "returns"),
        (products, "products"),
    ):
        require_rows(df, f"there are no {description} to compute return rates from")
    return append_average_row(
        materialise(compute_company_return_rates(orders, cases, products))
    )


def publish_report_pack(
    orders: DataFrame,
    cases: DataFrame,
    products: DataFrame,
    dates: DateRange,
    output_dir: str,
    where: Column | None = None,
    revenue_layout: Layout = BY_COMPANY,
    units_layout: Layout = BY_PRODUCT_AND_YEAR,
) -> DataFrame:
    """Atomically publish the revenue, units and return-rate reports with their wide sheets and detail rows.

    Returns the union of the three reports. Return rates cover the full history and ignore `dates` and `where`.
    """
    revenue_layout.check(orders)
    units_layout.check(orders)
    HadoopPath(orders.sparkSession, output_dir).make_folder()

    revenue, units, return_rates = run_concurrently(
        orders.sparkSession,
        lambda: revenue_report(orders, dates, revenue_layout, where),
        lambda: units_report(orders, dates, units_layout, where),
        lambda: build_return_rate_report(orders, cases, products),
    )
    reports = {
        "orders": revenue.table(),
        "orderlines": units.table(),
        "return_rates": return_rates,
    }
    sheets = {"orders_sheet": revenue.sheet(), "orderlines_sheet": units.sheet()}
    publish_csv(
        {
            **reports,
            **sheets,
            "orders_rows": revenue.rows,
            "orderlines_rows": units.rows,
        },
        output_dir,
    )

    level = when(col("is_average"), "grand").otherwise("row")
    rate_rows = return_rates.withColumns({"level": level, "period": lit(TOTAL_LABEL)})
    return (
        _to_labelled_rows("orders", reports["orders"], revenue.keys, revenue.value)
        .unionByName(
            _to_labelled_rows(
                "orderlines", reports["orderlines"], units.keys, units.value
            )
        )
        .unionByName(
            _to_labelled_rows(
                "return_rates", rate_rows, ["billing_company"], "return_rate"
            )
        )
    )


def _is_nonempty_unique_list(names: Sequence[str]) -> bool:
    return not isinstance(names, str) and 0 < len(names) == len(set(names))


def _build_revenue_report(
    orders: DataFrame, dates: DateRange, layout: Layout, where: Column | None
) -> Report:
    layout.check(orders)
    headers = extract_headers(
        orders, dates, where, [*HEADER_COLUMNS, *layout.drill_down], layout.period
    )
    return _aggregate_report(headers, dates, layout, "total_usd", "amount")


def _extract_report_lines(
    orders: DataFrame, dates: DateRange, layout: Layout, where: Column | None
) -> DataFrame:
    layout.check(orders)
    return extract_lines(
        orders, dates, where, [*LINE_COLUMNS, *layout.drill_down], layout.period
    )


def _aggregate_report(
    df: DataFrame, dates: DateRange, layout: Layout, measure: str, value_column: str
) -> Report:
    sums = materialise(
        pivot.aggregate_cells(df, layout.drill_down, measure, value_column)
    )
    return Report(
        df, sums, layout.drill_down, value_column, Calendar(dates, layout.period)
    )


def _require_sales(report: Report) -> Report:
    require_rows(report.sums, _EMPTY_SELECTION_MESSAGE)
    return report


def _to_labelled_rows(
    report_name: str, report: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    return report.select(
        lit(report_name).alias("report"),
        "level",
        col(keys[0]).alias("label"),
        concat_ws(" / ", *keys[1:]).alias("sub_label"),
        "period",
        col(value_column).cast("double").alias("value"),
    )
