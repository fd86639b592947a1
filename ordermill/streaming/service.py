"""Incrementally maintain the service table and its six check tables from the directory of returns workbooks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.text import RewriteRule
from ordermill.operators import service
from ordermill.operators.hot_keys import join_summary
from ordermill.schemas import BOOLEAN, LONG, TEXT, build_schema
from ordermill.sources import returns_tree
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.scratch import materialise
from ordermill.sources.warehouse import Quarantine
from ordermill.streaming.journal import MicroBatch, JournalledStream

# Maps each check table to the name of its count column in the summary.
_CHECK_TABLES = {
    "new": "new_cases",
    "sku_mismatch": "sku_mismatches",
    "bad_serial": "bad_serials",
    "duplicated_serial": "duplicate_serials",
    "unclassified": "not_classified",
    "badly_classified": "badly_classified",
}
_CASES_SCHEMA = StructType(
    schemas.SERVICE.fields
    + build_schema(
        row_no=LONG, file_path=TEXT, **dict.fromkeys(_CHECK_TABLES, BOOLEAN)
    ).fields
)
_SERIAL_COUNTS_SCHEMA = build_schema(serial_key=TEXT, file_path=TEXT, copies=LONG)


class ServiceStream(JournalledStream):
    """Stores each case with one flag per check, so that the service table and check tables update atomically.

    An incoming workbook replaces the cases stored for its path, and deleting a workbook deletes its cases. A workbook
    that is renamed when its goods are returned is therefore counted only under the new name. `sightings` indexes the
    workbooks by serial number, and is used to find stored cases whose duplicate flag a micro-batch sets or clears.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame,
        defects: Sequence[RewriteRule] = (),
    ):
        self.cases = KeyedTable(spark, f"{root}/cases", _CASES_SCHEMA, key="file_path")
        self.sightings = KeyedTable(
            spark, f"{root}/serials", _SERIAL_COUNTS_SCHEMA, key="serial_key"
        )
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.products = products
        self.defects = defects
        super().__init__(spark, root, self.cases.versions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return returns_tree.parse_workbooks(stream, "poll_no")

    def apply(self, batch: MicroBatch) -> None:
        latest_polls = batch.rows.groupBy("file_path").agg(
            F.max("poll_no").alias("poll_no")
        )
        files = batch.rows.join(latest_polls, ["file_path", "poll_no"]).dropDuplicates(
            ["file_path"]
        )
        self.quarantine.put("workbooks", returns_tree.skipped_workbooks(files))
        new_df = service.build_service_table(
            returns_tree.workbook_rows(files), self.products, self.defects
        )
        new_df = materialise(
            new_df.withColumn(
                "file_path",
                returns_tree.build_tree_path(col("distributor"), col("file")),
            )
        )

        paths = batch.rows.select("file_path").distinct()
        serials = materialise(self._note_serials(batch, paths, new_df))
        affected_df = self.cases.rows_of(
            serials.select(col("only_other_file").alias("file_path")).dropna()
        )
        cases = new_df.unionByName(affected_df, allowMissingColumns=True).withColumn(
            "serial_key", _serial_key()
        )
        flags = {
            **service.build_case_checks(),
            "duplicated_serial": coalesce("is_repeated", "duplicated_serial"),
        }
        flagged_df = join_summary(cases, serials, ["serial_key"], "left").withColumns(
            flags
        )
        self.cases.replace(flagged_df, paths, notes={"delivery": batch.number})

    def service_table(self) -> DataFrame:
        return self.cases.read().select(*schemas.SERVICE.names, "row_no")

    def check_lists(self) -> dict[str, DataFrame]:
        cases = self.cases.read()
        return {
            check: cases.filter(col(check)).select(*schemas.SERVICE.names, "row_no")
            for check in _CHECK_TABLES
        }

    def summary(self) -> DataFrame:
        """Count the total cases and the cases flagged by each check, per distributor and quarter."""
        counts = [count_if(check).alias(name) for check, name in _CHECK_TABLES.items()]
        return (
            self.cases.read()
            .groupBy("distributor", "return_period")
            .agg(count("*").alias("case_count"), *counts)
        )

    def _note_serials(
        self, batch: MicroBatch, paths: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Update the per-file counts of added or removed serial numbers, and return `is_repeated` for each.

        A case outside this micro-batch's workbooks can change its flag only if it is the only such case with that
        serial number; `only_other_file` holds its path.
        """
        new_keys = service.build_warranty_cases(
            returns_tree.workbook_rows(batch.rows)
        ).select(_serial_key())
        affected_keys = materialise(
            new_keys.unionByName(
                self.cases.rows_of(paths).select(_serial_key())
            ).distinct()
        )
        other_counts = self.sightings.rows_of(affected_keys).join(
            paths, "file_path", "left_anti"
        )
        batch_counts = new_df.groupBy(_serial_key(), "file_path").agg(
            count("*").alias("copies")
        )
        counts = materialise(
            batch_counts.unionByName(
                other_counts.withColumn("others", col("copies")),
                allowMissingColumns=True,
            )
        )
        self.sightings.replace(
            counts, affected_keys.join(counts, "serial_key", "left_anti")
        )
        other_file = F.max(when(isnotnull("others"), col("file_path")))
        return counts.groupBy("serial_key").agg(
            (F.sum("copies") > 1).alias("is_repeated"),
            when(F.sum("others") == 1, other_file).alias("only_other_file"),
        )


def _serial_key() -> Column:
    """Build a non-null join key from the serial number, so that all missing serial numbers count as one value."""
    return coalesce(concat(lit("="), "serial_number"), lit("")).alias("serial_key")
