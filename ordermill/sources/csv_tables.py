"""Read and write human-readable, spreadsheet-compatible CSV in a dialect that round-trips losslessly."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.concurrency import run_concurrently
from ordermill.sources.versions import VersionedFolder

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as "". The reader only distinguishes them if `nullValue` is
# not the empty string, so it is set to a Unicode noncharacter.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\uffff"}


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table to a new folder of CSV files. Reading the files in name order preserves the table's sort order."""
    table.write.options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, lineSep="\n", mode="FAILFAST")
        .csv(path)
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an external CSV file as string columns, taking the column names from its header."""
    return spark.read.options(**_DIALECT, multiLine=True).csv(path)


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(write_csv, table, f"{folder}/{name}")
            for name, table in tables.items()
        ],
    )


def publish_csv(tables: Mapping[str, DataFrame], folder: str) -> str:
    """Publish the tables together as the next version of an output folder, and return that version's path."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedFolder(spark, folder).next_version() as draft:
        write_csv_tables(tables, draft.path)
    return draft.path


def read_published(
    spark: SparkSession, folder: str, table_name: str, schema: StructType
) -> DataFrame:
    """Read one table from the current version of an output folder."""
    return read_csv(
        spark,
        f"{VersionedFolder(spark, folder).require_current().path}/{table_name}",
        schema,
    )
