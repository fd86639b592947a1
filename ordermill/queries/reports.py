"""Distributor sales report queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.functions.order_fields import exclude_channel
from ordermill.functions.periods import Calendar, DateRange
from ordermill.operators import pivot, sketches, trends
from ordermill.operators.ranking import rank_top_n
from ordermill.operators.selection import (
    select_distributor_headers,
    select_distributor_lines,
)
from ordermill.operators.service import select_dated_returns
from ordermill.plans import reports
from ordermill.plans.dashboard import publish_dashboard
from ordermill.plans.reports import Layout, Report
from ordermill.queries.dataset import (
    HISTORY_DATES,
    REPORTING_DATES,
    Dataset,
    read_stored_orders,
)
from ordermill.queries.imports import imported_warehouse
from ordermill.sources.csv_tables import publish_csv
from ordermill.sources.scratch import materialise, create_work_folder

EARLY_2020 = DateRange.of("2020-01-01", "2020-07-31")
YEAR_2022 = DateRange.of("2022-01-01", "2022-12-31")
YEAR_TO_DATE = DateRange.of("2022-01-01", "2022-06-22")


def orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distributor revenue in US dollars by company and month, with totals, excluding replacements."""
    return _get_report_table(
        reports.revenue_report(
            read_stored_orders(spark, data_dir),
            REPORTING_DATES,
            where=exclude_channel(),
        )
    )


def orders_report_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending exports, then return 2022 revenue by company and quarter."""
    orders = imported_warehouse(Dataset(spark, data_dir)).orders.read()
    return _get_report_table(
        reports.revenue_report(
            orders, YEAR_2022, Layout("Q", ["billing_company"]), exclude_channel()
        )
    )


def orders_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue in wide format: one row per company and one column per month, with totals."""
    sheet = reports.build_revenue_sheet(read_stored_orders(spark, data_dir), EARLY_2020)
    publish_csv({"sheet": sheet}, create_work_folder(spark, "report"))
    return sheet


def orders_report_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue by company and individual order, with totals."""
    headers = reports.extract_headers(
        read_stored_orders(spark, data_dir), REPORTING_DATES, period="Q"
    )
    revenue = headers.withColumnRenamed("total_usd", "amount")
    return pivot.aggregate_with_totals(
        revenue, ["billing_company", "order_id"], "amount"
    )


def orderlines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold to distributors by model, SKU and year, with totals."""
    orders = read_stored_orders(spark, data_dir)
    return _get_report_table(
        reports.units_report(
            orders, REPORTING_DATES, reports.BY_PRODUCT_AND_YEAR, exclude_channel()
        )
    )


def orderlines_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold to distributors in wide format: one row per model and SKU, one column per year, with totals."""
    sheet = reports.build_units_sheet(
        read_stored_orders(spark, data_dir),
        REPORTING_DATES,
        reports.BY_PRODUCT_AND_YEAR,
    )
    publish_csv({"sheet": sheet}, create_work_folder(spark, "report"))
    return sheet


def orderlines_report_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by distributor, SKU and quarter, with totals."""
    lines = reports.extract_lines(
        read_stored_orders(spark, data_dir), REPORTING_DATES, period="Q"
    )
    units = lines.withColumnRenamed("lineitem_quantity", "quantity")
    return pivot.aggregate_with_totals(
        units, ["billing_company", "lineitem_sku"], "quantity"
    )


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distributor revenue by day and sales channel, with totals."""
    headers = select_distributor_headers(
        read_stored_orders(spark, data_dir), REPORTING_DATES
    )
    headers_with_period = headers.withColumn("period", col("order_date").cast("string"))
    daily_revenue = materialise(
        pivot.aggregate_cells(headers_with_period, ["channel"], "total_usd", "amount")
    )
    report = pivot.transpose_report(
        pivot.densify_with_totals(daily_revenue, ["channel"], "amount")
    )
    return report.select("level", "period", "channel", "amount")


def channel_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per channel and in total, with difference, 12-month rolling mean and running total."""
    report = reports.build_channel_report(
        read_stored_orders(spark, data_dir), REPORTING_DATES, window=12
    )
    report.publish(create_work_folder(spark, "report"))
    return report.series


def channel_measures_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and units per channel and in total, with difference, 6-month rolling mean and running total."""
    orders = read_stored_orders(spark, data_dir)
    measures = ["total_usd", "total_quantity"]
    return reports.publish_channel_series(
        orders, HISTORY_DATES, measures, create_work_folder(spark, "report")
    )


def company_quantity_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled quarterly units per distributor, with difference, 6-quarter rolling mean and running total."""
    headers = select_distributor_headers(read_stored_orders(spark, data_dir))
    return trends.compute_trend(
        headers,
        ["billing_company"],
        "total_quantity",
        "quantity",
        Calendar(REPORTING_DATES, "Q"),
        6,
    )


def unit_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average unit price of distributor sales, in US dollars."""
    return trends.compute_unit_prices(
        select_distributor_headers(read_stored_orders(spark, data_dir)),
        Calendar(HISTORY_DATES),
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative revenue with the same date range a year earlier, per channel and in total."""
    return trends.compute_year_over_year(
        select_distributor_headers(read_stored_orders(spark, data_dir)),
        Calendar(REPORTING_DATES),
    )


def top_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distributors by revenue."""
    headers = select_distributor_headers(
        read_stored_orders(spark, data_dir), REPORTING_DATES
    )
    return rank_top_n(headers, "billing_company", "total_usd", "amount")


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by units sold to distributors."""
    lines = select_distributor_lines(
        read_stored_orders(spark, data_dir), REPORTING_DATES
    )
    return rank_top_n(lines, "lineitem_sku", "lineitem_quantity", "quantity")


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models by units sold to distributors."""
    lines = select_distributor_lines(
        read_stored_orders(spark, data_dir), REPORTING_DATES
    )
    return rank_top_n(lines, "lineitem_model", "lineitem_quantity", "quantity")


def approx_order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of distributor order values per channel and year."""
    return sketches.estimate_order_value_quartiles(
        select_distributor_headers(read_stored_orders(spark, data_dir))
    )


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders and distributors per SKU, by year and overall."""
    return sketches.estimate_sku_distinct_counts(
        select_distributor_lines(read_stored_orders(spark, data_dir))
    )


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales dashboard metrics: channel series, unit price, year-over-year comparison and top-ten lists."""
    return publish_dashboard(
        read_stored_orders(spark, data_dir),
        YEAR_TO_DATE,
        create_work_folder(spark, "dashboard"),
    )


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue, units and return-rate reports in one run and return them as a single table."""
    dataset = Dataset(spark, data_dir)
    return reports.publish_report_pack(
        dataset.table("order_history"),
        select_dated_returns(dataset.table("return_rows")),
        dataset.table("product_models"),
        EARLY_2020,
        create_work_folder(spark, "reports"),
        where=exclude_channel(),
    )


def _get_report_table(report: Report) -> DataFrame:
    report.publish(create_work_folder(report.sums.sparkSession, "report"))
    return report.table()
