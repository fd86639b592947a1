"""Input tables and shared date ranges for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.functions.periods import DateRange
from ordermill.functions.text import RewriteRule
from ordermill.operators.exports import OrderRules
from ordermill.operators.rates import conversion_rates
from ordermill.sources.scratch import create_work_folder
from ordermill.sources.tables import (
    read_channels,
    read_dictionary,
    read_table,
    stream_table,
)
from ordermill.sources.warehouse import Warehouse

REPORTING_DATES = DateRange.of("2017-01-01", "2022-06-30")
MODELLING_DATES = DateRange.of("2017-01-01", "2020-06-30")
HISTORY_DATES = DateRange.of("2016-01-01", "2022-06-30")

_SCHEMAS = {
    "order_history": schemas.ORDER_HISTORY,
    "order_exports": schemas.EXPORT_ROWS,
    "return_rows": schemas.RETURN_ROWS,
    "product_models": schemas.PRODUCTS,
    "stored_rates": schemas.RATES,
    "rate_feed": schemas.RATE_FEED,
}


class Dataset:
    """A directory of tables, each stored as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), _SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), _SCHEMAS[name])

    def dictionary(self, name: str) -> tuple[RewriteRule, ...]:
        return read_dictionary(self.spark, self.path(name))

    def channels(self) -> tuple[str, ...]:
        return read_channels(self.spark, self.path("channel_rules"))

    def order_rules(self) -> OrderRules:
        return OrderRules(
            companies=self.dictionary("company_rules"), channels=self.channels()
        )

    def conversion_rates(self) -> DataFrame:
        return conversion_rates(self.table("stored_rates"), self.table("rate_feed"))

    def warehouse(self, *, orders: bool = False, rates: bool = False) -> Warehouse:
        """Create a temporary warehouse, optionally seeded with the dataset's stored orders, stored rates, or both."""
        warehouse = Warehouse(self.spark, create_work_folder(self.spark, "warehouse"))
        if orders:
            warehouse.orders.adopt(self.path("order_history"))
        if rates:
            warehouse.rates.adopt(self.path("stored_rates"))
        return warehouse


def read_stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("order_history")
