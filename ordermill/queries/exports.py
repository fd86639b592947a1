"""Queries for each stage of processing pending exports: file validation, derived columns and import dry runs."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.functions.order_fields import is_header
from ordermill.operators import export_audit
from ordermill.operators import exports as ops
from ordermill.operators.hot_keys import find_hot_keys, join_summary
from ordermill.plans.order_import import read_export_folder
from ordermill.queries.dataset import Dataset
from ordermill.sources.export_files import inspect_export_files, load_export_files


def export_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports with differing headers into one typed table, deriving the store from each file name."""
    dataset = Dataset(spark, data_dir)
    records = read_export_folder(
        dataset.path("export_files"), dataset.warehouse().quarantine
    )
    return records.select(*ops.ROW_KEYS, "store", *schemas.EXPORT_FIELDS.names)


def export_files_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file in the export directory, returning whether it can be imported and any rejection reason."""
    return inspect_export_files(
        load_export_files(spark, Dataset(spark, data_dir).path("export_files"))
    )


def export_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each exported line's model, date, amount and unit price."""
    lines = ops.with_derived_line_columns(
        Dataset(spark, data_dir).table("order_exports")
    )
    return lines.select(
        *ops.ROW_KEYS,
        "lineitem_model",
        "lineitem_date",
        "lineitem_amount",
        "lineitem_unit_price"
    )


def export_header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the header rows in the exports and derive their region, distributor flag and sales channel."""
    dataset = Dataset(spark, data_dir)
    labelled = ops.with_header_labels(
        dataset.table("order_exports"), dataset.channels()
    )
    return labelled.select(
        *ops.ROW_KEYS, "is_order_header", "region", "distributor", "channel"
    )


def export_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in and standardise exported company names, and classify each sale as B2B or direct."""
    dataset = Dataset(spark, data_dir)
    standardised = ops.with_company(
        dataset.table("order_exports"), dataset.dictionary("company_rules")
    )
    return standardised.select(*ops.ROW_KEYS, "billing_company", "source")


def export_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported header's date, total in US dollars and total quantity."""
    dataset = Dataset(spark, data_dir)
    valid_rows = ops.get_valid_rows(dataset.table("order_exports"))
    headers = ops.with_usd_total(
        valid_rows.filter(is_header()), dataset.conversion_rates()
    )
    return join_summary(
        headers, ops.summarise_order_versions(valid_rows), ops.VERSION_KEYS
    ).select(
        *ops.ROW_KEYS,
        "order_id",
        "order_date",
        "currency",
        "currency_rate",
        "total_usd",
        "total_quantity"
    )


def export_lineitems_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported header with its order's lines nested as JSON."""
    valid_rows = ops.get_valid_rows(Dataset(spark, data_dir).table("order_exports"))
    headers = ops.with_line_aggregates(
        valid_rows.filter(is_header()),
        valid_rows,
        find_hot_keys(valid_rows, "order_id"),
    )
    return headers.select(*ops.ROW_KEYS, "order_id", "line_count", "lineitems_json")


def export_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cancelled or refunded orders that each batch drops, and whether they exist in the order history."""
    dataset = Dataset(spark, data_dir)
    return export_audit.find_dropped_orders(
        ops.get_valid_rows(dataset.table("order_exports")),
        dataset.table("order_history"),
    )


def export_source_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current exported orders by source (B2B or direct), region and currency."""
    return export_audit.summarise_by_source(
        ops.get_valid_rows(Dataset(spark, data_dir).table("order_exports"))
    )


def orders_import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts by outcome, and report the size of the orders table after each batch."""
    dataset = Dataset(spark, data_dir)
    return export_audit.reconcile_batches(
        ops.with_order_id(dataset.table("order_exports")),
        dataset.table("order_history"),
    )
