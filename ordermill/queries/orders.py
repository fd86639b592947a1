"""Queries on the stored orders: lookups, extracts, JSON documents and anonymised copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.functions.order_fields import exclude_channel
from ordermill.functions.periods import Calendar
from ordermill.operators import anonymise, selection
from ordermill.operators.documents import is_irregular, order_sizes
from ordermill.operators.exports import get_valid_rows
from ordermill.operators.series import resample_to_rows
from ordermill.plans import reports
from ordermill.plans.documents import export_documents
from ordermill.queries.dataset import (
    MODELLING_DATES,
    REPORTING_DATES,
    Dataset,
    read_stored_orders,
)
from ordermill.sources.csv_tables import publish_csv
from ordermill.sources.scratch import create_work_folder

# Each store's first order, plus a nonexistent order ID.
SPOT_CHECK_ORDERS = ("#1001-US", "#1001-EU", "#1001-UK", "#0-US")


def order_header_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored headers of all orders that appear in the pending exports."""
    dataset = Dataset(spark, data_dir)
    return selection.select_order_headers(
        dataset.table("order_history"), get_valid_rows(dataset.table("order_exports"))
    )


def order_lines_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored lines of the orders in `SPOT_CHECK_ORDERS`."""
    return selection.select_order_lines(
        read_stored_orders(spark, data_dir), SPOT_CHECK_ORDERS
    )


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored order as one JSON document containing its header and lines."""
    return export_documents(
        read_stored_orders(spark, data_dir), create_work_folder(spark, "documents")
    )


def orders_without_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with a missing header or multiple headers, which need manual review."""
    return order_sizes(read_stored_orders(spark, data_dir)).filter(is_irregular())


def distributor_orders_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distributor order headers for a reporting tool, excluding the replacement channel."""
    headers = reports.extract_headers(
        read_stored_orders(spark, data_dir), REPORTING_DATES, exclude_channel()
    )
    publish_csv({"headers": headers}, create_work_folder(spark, "extract"))
    return headers


def distributor_lines_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract North American distributor order lines, each with its order's company and channel."""
    lines = reports.extract_lines(
        read_stored_orders(spark, data_dir), REPORTING_DATES, col("region") == "NAM"
    )
    publish_csv({"lines": lines}, create_work_folder(spark, "extract"))
    return lines


def demo_anonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymise the stored orders by relabelling products and channels, scrambling names and randomising amounts."""
    anonymised = anonymise.anonymise_orders(read_stored_orders(spark, data_dir))
    return anonymised.select(
        "row_id", "order_id", "total_quantity", *anonymise.DEMO_COLUMNS
    )


def demo_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from real channels, models and SKUs to their demo labels."""
    return anonymise.build_label_mapping(read_stored_orders(spark, data_dir))


def demo_channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anonymised orders into monthly order counts, units and revenue per channel for a demo forecast."""
    anonymised = anonymise.anonymise_orders(
        read_stored_orders(spark, data_dir), ["channel", "total_usd"]
    )
    measures = {
        "header_count": lit(1),
        "quantity": "total_quantity",
        "amount": "total_usd",
    }
    headers = selection.select_distributor_headers(anonymised)
    return resample_to_rows(
        headers, ["channel"], "order_date", measures, Calendar(MODELLING_DATES)
    ).drop("position")
