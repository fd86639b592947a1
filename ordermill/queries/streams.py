"""Streaming queries, each run until it catches up with its source. All files available by then form one batch."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.exports import OrderRules
from ordermill.queries.dataset import Dataset
from ordermill.queries.imports import import_view
from ordermill.sources.export_files import watch_export_files
from ordermill.sources.returns_tree import watch_returns_tree
from ordermill.sources.scratch import create_work_folder
from ordermill.streaming.orders import (
    ChannelRevenueStream,
    ExportFolderStream,
    OrderImportStream,
)
from ordermill.streaming.rates import request_missing_rates, create_small_state_session
from ordermill.streaming.returns import RepeatedSerialStream, ReturnRateStream
from ordermill.streaming.service import ServiceStream


def stream_orders_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the orders table from a stream of export rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(orders=True)
    OrderImportStream(warehouse, data.conversion_rates(), data.order_rules()).catch_up(
        data.stream("order_exports")
    )
    return import_view(warehouse)


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order from the files in the watched export folder."""
    stream = ExportFolderStream(spark, create_work_folder(spark, "stream"))
    stream.catch_up(
        watch_export_files(spark, Dataset(spark, data_dir).path("export_files"))
    )
    return stream.order_sizes()


def stream_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue per channel from streamed exports, retracting superseded and cancelled orders."""
    data = Dataset(spark, data_dir)
    rules = OrderRules(channels=data.channels())
    stream = ChannelRevenueStream(
        spark, create_work_folder(spark, "stream"), data.conversion_rates(), rules
    )
    stream.catch_up(data.stream("order_exports"))
    return stream.report()


def stream_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the rate feed once for each date and currency in the streamed orders that has no stored exchange rate."""
    data = Dataset(create_small_state_session(spark), data_dir)
    stored_rates = data.table("stored_rates")
    rate_feed = data.table("rate_feed")
    return request_missing_rates(
        data.stream("order_exports"),
        stored_rates,
        rate_feed,
        create_work_folder(spark, "stream"),
    )


def stream_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's price-weighted return rate from streamed returns and the stored orders."""
    data = Dataset(spark, data_dir)
    orders = data.table("order_history")
    products = data.table("product_models")
    stream = ReturnRateStream(
        spark, create_work_folder(spark, "stream"), orders, products
    )
    stream.catch_up(data.stream("return_rows"))
    return stream.report()


def stream_duplicate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate serial numbers in the stream of returns."""
    stream = RepeatedSerialStream(spark, create_work_folder(spark, "stream"))
    stream.catch_up(Dataset(spark, data_dir).stream("return_rows"))
    return stream.flagged.read()


def stream_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cases and the six data quality checks per distributor and quarter from streamed returns workbooks."""
    data = Dataset(spark, data_dir)
    products = data.table("product_models")
    defect_rules = data.dictionary("defect_rules")
    stream = ServiceStream(
        spark, create_work_folder(spark, "stream"), products, defect_rules
    )
    stream.catch_up(watch_returns_tree(spark, data.path("return_workbooks")))
    return stream.summary()
