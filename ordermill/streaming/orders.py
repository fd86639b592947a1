"""Streaming jobs for order exports.

An order's rows may be split across micro-batches, arrive late or be redelivered. Each order in a micro-batch is
recomputed from the new rows and its latest stored version, so results do not depend on arrival order or micro-batch
boundaries.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnull, lit, rank, row_number
from pyspark.sql.types import DecimalType, StructType

from ordermill import schemas
from ordermill.concurrency import run_concurrently
from ordermill.functions import order_fields as fields
from ordermill.functions.nulls import all_not_null
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.periods import period_label
from ordermill.operators import exports as ops
from ordermill.operators.exports import OrderRules
from ordermill.operators.hot_keys import (
    repartition_by_key,
    is_hot_key,
    join_summary,
    route_hot_keys,
)
from ordermill.plans.order_import import store_orders
from ordermill.schemas import INTEGER, LONG, TEXT, TIMESTAMP, build_schema
from ordermill.sources import export_files
from ordermill.sources.keyed_table import Incoming, KeyedTable
from ordermill.sources.scratch import materialise
from ordermill.sources.versions import empty_table
from ordermill.sources.warehouse import Quarantine, Warehouse
from ordermill.streaming.journal import MicroBatch, JournalledStream


def merge_latest_order_rows(
    stored_df: DataFrame, new_df: DataFrame, state: KeyedTable
) -> tuple[Incoming, DataFrame]:
    """Return the deduplicated rows of each order's latest version, along with those versions.

    A single shuffle selects the version, drops duplicates and partitions the rows to match the buckets of `state`.
    """
    combined_df = stored_df.unionByName(new_df)
    latest = materialise(ops.get_latest_versions(combined_df))
    num_partitions = state.partitions_for(
        latest.agg(sum_or_zero("row_count")).first()[0]
    )

    def flag_regular(df: DataFrame) -> DataFrame:
        order_window = Window.partitionBy("order_id").orderBy(
            desc("batch_no"), *ops.ROW_KEYS
        )
        running_window = order_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_latest = col("batch_no").eqNullSafe(first("batch_no").over(running_window))
        is_first_copy = rank().over(order_window) == row_number().over(order_window)
        return repartition_by_key(df, "order_id", num_partitions).withColumn(
            "kept", is_latest & is_first_copy
        )

    def flag_hot(df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy("order_id", *ops.ROW_KEYS).orderBy("batch_no")
        )
        return join_summary(df, latest, ops.VERSION_KEYS, "left_semi").withColumn(
            "kept", row_num == 1
        )

    deduped_df = (
        route_hot_keys(
            [combined_df],
            "order_id",
            latest.filter(is_hot_key()),
            flag_regular,
            flag_hot,
        )
        .filter("kept")
        .drop("kept")
    )
    return Incoming(deduped_df, arranged=num_partitions is not None), latest


class OrderImportStream(JournalledStream):
    """Upserts a stream of export rows into the warehouse's orders table, with the same result as a batch import.

    An export batch older than the one that last wrote or deleted an order is ignored, whichever job imported that one.
    """

    _ROWS = StructType(
        schemas.EXPORT_ROWS.fields + build_schema(store=TEXT, order_id=TEXT).fields
    )

    def __init__(
        self, warehouse: Warehouse, rates: DataFrame, rules: OrderRules = OrderRules()
    ):
        super().__init__(
            warehouse.spark, f"{warehouse.root}/stream", warehouse.orders.versions
        )
        self.newest_rows = KeyedTable(
            self.spark, f"{self.root}/newest_rows", self._ROWS, key="order_id"
        )
        self.warehouse = warehouse
        self.rates = rates
        self.rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ops.with_order_id(stream, self.rules.stores)

    def apply(self, batch: MicroBatch) -> None:
        orders = self.warehouse.orders
        new_df = batch.rows.dropna(subset="order_id")
        merged, latest = merge_latest_order_rows(
            self.newest_rows.rows_of(new_df), new_df, self.newest_rows
        )
        rejected_df = ops.get_rejected_rows(
            batch.rows.filter(isnull("order_id")), self.rules.stores
        )
        current, *_ = run_concurrently(
            self.spark,
            lambda: materialise(orders.not_outdated(latest)),
            lambda: self.newest_rows.replace(merged),
            lambda: self.warehouse.quarantine.put("export_rows", rejected_df),
        )
        store_orders(
            orders,
            self.newest_rows.last_added(),
            current,
            self.rates,
            self.rules,
            delivery=batch.number,
        )


class ExportFolderStream(JournalledStream):
    """Upserts orders from a stream of export files, keeping the rows from each order's latest file."""

    _VERSION = ("landed_at", "file_name")
    _ORIGIN = build_schema(
        order_id=TEXT, store=TEXT, file_name=TEXT, row_no=LONG, landed_at=TIMESTAMP
    )

    def __init__(
        self, spark: SparkSession, root: str, stores: str = fields.DEFAULT_STORE_PATTERN
    ):
        schema = StructType(self._ORIGIN.fields + schemas.EXPORT_FIELDS.fields)
        self.orders = KeyedTable(
            spark, f"{root}/orders", schema, key="order_id", version_by=self._VERSION
        )
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.stores = stores
        super().__init__(spark, root, self.orders.versions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ops.with_order_id(
            export_files.parse_export_files(stream, self.stores), self.stores
        )

    def apply(self, batch: MicroBatch) -> None:
        self.quarantine.put("export_files", export_files.rejected_records(batch.rows))
        new_df = batch.rows.dropna(subset="order_id")
        latest = materialise(
            self.orders.not_outdated(ops.get_latest_versions(new_df, self._VERSION))
        )
        active_df = ops.get_active_rows(new_df, latest, self._VERSION)
        self.orders.replace(
            active_df, latest.filter("void"), notes={"delivery": batch.number}
        )

    def order_sizes(self) -> DataFrame:
        """Return the source file, row count and total quantity of each current order."""
        orders = self.orders.read().groupBy("order_id", "file_name")
        return orders.agg(
            F.count("*").alias("row_count"),
            sum_or_zero("lineitem_quantity").alias("quantity"),
        )


class ChannelRevenueStream(JournalledStream):
    """Incrementally maintains a report of monthly revenue per channel from a stream of export rows.

    Each micro-batch retracts its orders' previous contributions and adds their new ones. Amounts are decimals,
    so retractions cancel exactly.
    """

    _MONEY = DecimalType(38, 12)
    _REPORT = build_schema(channel=TEXT, period=TEXT, header_count=LONG, amount=_MONEY)
    _ROWS = build_schema(
        file_name=TEXT,
        row_no=LONG,
        order_id=TEXT,
        batch_no=INTEGER,
        cancelled_at=TEXT,
        financial_status=TEXT,
        channel=TEXT,
        period=TEXT,
        amount=_MONEY,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rates: DataFrame,
        rules: OrderRules = OrderRules(),
    ):
        self.newest_rows = KeyedTable(
            spark, f"{root}/newest_rows", self._ROWS, key="order_id"
        )
        super().__init__(spark, root, self.newest_rows.versions)
        self.rates = rates
        self.rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        report_cols = {
            "channel": fields.channel(self.rules.channels),
            "period": period_label("order_date", "M"),
            "amount": col("total_usd").cast(self._MONEY),
        }
        valid_df = ops.with_usd_total(
            ops.get_valid_rows(stream, self.rules.stores), self.rates
        )
        return valid_df.withColumns(report_cols).select(*self._ROWS.names)

    def apply(self, batch: MicroBatch) -> None:
        stored_df = self.newest_rows.rows_of(batch.rows)
        merged, latest = merge_latest_order_rows(
            stored_df, batch.rows, self.newest_rows
        )
        merged = merged.transform(materialise)
        report = (
            self._stored_report()
            .unionByName(
                self._entries(
                    stored_df, ops.get_latest_versions(stored_df), withdraw=True
                )
            )
            .unionByName(self._entries(merged.rows, latest, withdraw=False))
            .groupBy("channel", "period")
            .agg(
                F.sum("header_count").alias("header_count"),
                sum_or_zero("amount").alias("amount"),
            )
        )
        # Record the report's path in the state table's commit, so that the report and its rows update atomically.
        report_path = f"reports/{batch.number:06d}-{uuid.uuid4().hex[:8]}"
        report.filter(col("header_count") > 0).write.parquet(
            f"{self.root}/{report_path}"
        )
        self.newest_rows.replace(
            merged, notes={"delivery": batch.number, "report": report_path}
        )

    def report(self) -> DataFrame:
        return self._stored_report().withColumn("amount", col("amount").cast("double"))

    def _stored_report(self) -> DataFrame:
        if report_path := self.versions.notes().get("report"):
            return self.spark.read.schema(self._REPORT).parquet(
                f"{self.root}/{report_path}"
            )
        return empty_table(self.spark, self._REPORT)

    @staticmethod
    def _entries(df: DataFrame, versions: DataFrame, withdraw: bool) -> DataFrame:
        headers = ops.get_active_rows(
            df.filter(all_not_null("channel", "period")), versions
        )
        count, amount = (
            (lit(-1), -col("amount")) if withdraw else (lit(1), col("amount"))
        )
        return headers.select(
            "channel", "period", count.alias("header_count"), amount.alias("amount")
        )
