"""Dry-run reports on pending exports and the effect of importing them. Nothing here modifies the orders table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from ordermill.functions import order_fields as fields
from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.exports import (
    get_latest_versions,
    summarise_order_versions,
    get_active_rows,
)

UNKNOWN = "unknown"


def find_dropped_orders(rows: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return the void order versions, each with its order's row count in the stored table."""
    void_versions = summarise_order_versions(rows).filter("void")
    return void_versions.join(
        _count_stored_rows(stored_orders), "order_id", "left"
    ).select(
        "batch_no",
        "order_id",
        "cancelled",
        "refunded",
        col("row_count").alias("dropped_rows"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
    )


def reconcile_batches(export_rows: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Count the rows read, rejected, dropped, deleted and added per batch, and the resulting table size.

    `export_rows` holds all exported rows, with a null `order_id` on rejected ones. No batch has to be replayed: a
    version deletes exactly the rows that the order's previous version added or, if it is the first, the stored rows.
    """
    has_order_id = col("order_id").isNotNull()
    row_count = col("row_count")
    added = when(has_order_id & ~col("void"), row_count).otherwise(0)
    deleted = coalesce(
        lag(added).over(Window.partitionBy("order_id").orderBy("batch_no")),
        "stored_rows",
    )
    batch_counts = (
        summarise_order_versions(export_rows)
        .join(_count_stored_rows(stored_orders), "order_id", "left")
        .withColumn("deleted", deleted)
        .groupBy("batch_no")
        .agg(
            F.sum(row_count).alias("rows_read"),
            sum_or_zero(when(~has_order_id, row_count)).alias("rows_set_aside"),
            sum_or_zero(when(has_order_id & col("void"), row_count)).alias(
                "rows_dropped"
            ),
            sum_or_zero("deleted").alias("rows_deleted"),
            F.sum(added).alias("rows_added"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    cumulative_change = F.sum(col("rows_added") - col("rows_deleted")).over(
        Window.orderBy("batch_no")
    )
    return batch_counts.withColumn(
        "rows_total", stored_orders.agg(count("*")).scalar() + cumulative_change
    )


def summarise_by_source(rows: DataFrame) -> DataFrame:
    """Count and sum active orders by source, region and currency.

    A missing company is filled in for distributors only, so that private buyers are reported as direct sales.
    """
    headers = get_active_rows(
        rows.filter(fields.is_header()), get_latest_versions(rows)
    )
    source = fields.sales_source(fields.company_or_buyer(distributors_only=True))
    return headers.groupBy(
        coalesce(source, lit(UNKNOWN)).alias("source"),
        coalesce(fields.region(), lit(UNKNOWN)).alias("region"),
        "currency",
    ).agg(count("*").alias("header_count"), sum_or_zero("total").alias("amount"))


def _count_stored_rows(stored_orders: DataFrame) -> DataFrame:
    return stored_orders.groupBy("order_id").agg(count("*").alias("stored_rows"))
