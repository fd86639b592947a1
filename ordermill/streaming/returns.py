"""Streaming jobs for warranty returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermill.operators import return_rates, service
from ordermill.schemas import DOUBLE, LONG, TEXT, build_schema
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.scratch import materialise
from ordermill.sources.versions import VersionedFolder
from ordermill.streaming.journal import MicroBatch, JournalledStream


class ReturnRateStream(JournalledStream):
    """Incrementally maintains each distributor's price-weighted return rate.

    Orders are aggregated once, at initialization. Returns are stored as counts per company and SKU, so earlier
    micro-batches are never reread, and a restart with newer orders or prices reweights all returns.
    """

    _RETURNED = build_schema(company=TEXT, sku=TEXT, returned=LONG)
    _REPORT = build_schema(
        billing_company=TEXT,
        returned_units=LONG,
        weighted_returned=DOUBLE,
        weighted_sold=DOUBLE,
        return_rate=DOUBLE,
    )

    def __init__(
        self, spark: SparkSession, root: str, orders: DataFrame, products: DataFrame
    ):
        super().__init__(spark, root, VersionedFolder(spark, f"{root}/report"))
        self.sales = materialise(
            return_rates.with_price_weight(
                return_rates.sum_units_sold(orders), products
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return service.select_dated_returns(stream).select(
            "distributor", "sku", "processed"
        )

    def apply(self, batch: MicroBatch) -> None:
        stored_counts = self.versions.read_table(self._RETURNED, "returned")
        counts = stored_counts.unionByName(
            return_rates.count_units_returned(batch.rows)
        )
        returned = counts.groupBy(*return_rates.COMPANY_SKU_KEYS).agg(
            F.sum("returned").alias("returned")
        )
        volumes = return_rates.compute_weighted_volumes(self.sales, returned).filter(
            col("returned_units") > 0
        )
        with self.versions.next_version() as staged:
            returned.write.parquet(f"{staged.path}/returned")
            volumes.withColumn(
                "return_rate", return_rates.weighted_return_rate()
            ).write.parquet(f"{staged.path}/rates")
            staged.notes["delivery"] = batch.number

    def report(self) -> DataFrame:
        return self.versions.read_table(self._REPORT, "rates")


class RepeatedSerialStream(JournalledStream):
    """Maintains a table of serial numbers returned more than once, with no limit on the time between returns."""

    _FLAGGED = build_schema(
        serial_number=TEXT,
        copies=LONG,
        distributor_count=LONG,
        first_period=TEXT,
        last_period=TEXT,
    )
    _TALLIES = build_schema(
        serial_number=TEXT, distributor=TEXT, return_period=TEXT, copies=LONG
    )

    def __init__(self, spark: SparkSession, root: str):
        self.flagged = KeyedTable(
            spark, f"{root}/flagged", self._FLAGGED, key="serial_number"
        )
        self.tallies = KeyedTable(
            spark, f"{root}/tallies", self._TALLIES, key="serial_number"
        )
        super().__init__(spark, root, self.tallies.versions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        cases = service.build_warranty_cases(stream).filter(
            col("serial_number").isNotNull()
        )
        return cases.select("serial_number", "distributor", "return_period")

    def apply(self, batch: MicroBatch) -> None:
        combined_df = self.tallies.rows_of(batch.rows).unionByName(
            batch.rows.withColumn("copies", lit(1))
        )
        serial_counts = materialise(
            combined_df.groupBy(*batch.rows.columns).agg(
                F.sum("copies").alias("copies")
            )
        )
        self.flagged.replace(service.summarize_duplicate_serials(serial_counts))
        self.tallies.replace(serial_counts, notes={"delivery": batch.number})
