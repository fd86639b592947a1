"""Persistent storage for import jobs: the orders table, the rates file and the quarantine."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ordermill import schemas
from ordermill.sources.csv_tables import read_csv, write_csv_tables
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.tables import read_table
from ordermill.sources.versions import VersionedFolder
from ordermill.validation import require


class RatesFile:
    """Exchange rates stored as CSV, newest first, along with the rates that the last update could not fetch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def adopt(self, path: str) -> None:
        """Register an existing CSV or Parquet file as the current rates. It is read in place and never modified."""
        source = HadoopPath(self.spark, path)
        require(source.exists(), f"there are no rates at {path}")
        with self.versions.next_version() as staged:
            staged.notes["adopted"] = str(source)

    def exists(self) -> bool:
        return self.versions.current() is not None

    def read(self) -> DataFrame:
        version = self.versions.require_current()
        if "adopted" in version.notes:
            return read_table(self.spark, version.notes["adopted"], schemas.RATES)
        return read_csv(self.spark, f"{version.path}/rates", schemas.RATES)

    def replace(self, rates: DataFrame, missing_rates: DataFrame) -> None:
        sort_cols = [desc("order_date"), "currency"]
        tables = {
            "rates": rates.select(*schemas.RATES.names).orderBy(
                *sort_cols, "currency_rate"
            ),
            "unanswered": missing_rates.orderBy(*sort_cols),
        }
        with self.versions.next_version() as staged:
            write_csv_tables(tables, staged.path)
            staged.notes.pop("adopted", None)


class Quarantine:
    """Storage for rejected input rows, each with a `reason`. Every run writes a new subdirectory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def put(self, category: str, rejected_df: DataFrame) -> int:
        """Write the rejected rows and return their count."""
        path = f"{self.root}/{category}/{dt.datetime.now(dt.timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        # Rejected rows are sparse, so rebalance to avoid writing one small file per input split.
        rejected_df.hint("rebalance").write.parquet(path)
        return self.spark.read.schema(rejected_df.schema).parquet(path).count()

    def read(self, category: str) -> DataFrame:
        """Read all quarantined rows in the category, deduplicated across runs."""
        return self.spark.read.parquet(
            f"{self.root}/{category}", recursiveFileLookup=True, mergeSchema=True
        ).distinct()


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.orders = KeyedTable(
            spark,
            f"{root}/orders",
            schemas.ORDERS,
            key="order_id",
            version_by=["batch_no"],
            sort_by=["lineitem_date"],
        )
        self.rates = RatesFile(spark, f"{root}/rates")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
