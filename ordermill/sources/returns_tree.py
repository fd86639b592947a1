"""Load and parse the folder tree of warranty returns: `returns/<distributor>/<file>.xlsx`.

A file name is prefixed with '_' until the returned goods have been received.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    isnull,
    lit,
    split,
    substring_index,
    when,
)

from ordermill import schemas
from ordermill.concurrency import ensure_min_partitions
from ordermill.functions.return_fields import is_processed, return_period
from ordermill.sources.folders import InputFolder
from ordermill.sources.tables import read_table, stream_table
from ordermill.sources.workbooks import parse_sheet_rows

TREE_NAME = "returns"

_SUFFIX = ".xlsx"


def load_returns_tree(spark: SparkSession, location: str) -> DataFrame:
    """Load one row per file from a returns folder or a `.parquet` table of its packed files."""
    if location.endswith(".parquet"):
        return ensure_min_partitions(read_table(spark, location, schemas.BINARY_FILES))
    return (
        InputFolder(spark, location, _SUFFIX, _to_tree_files, recursive=True)
        .load()
        .drop("poll_no")
    )


def watch_returns_tree(spark: SparkSession, location: str) -> DataFrame | InputFolder:
    """Return a streaming source for `load_returns_tree` rows. For a given path, a higher `poll_no` is more recent."""
    if location.endswith(".parquet"):
        packed_df = stream_table(spark, location, schemas.BINARY_FILES).withColumn(
            "poll_no", lit(0)
        )
        return packed_df.repartition(spark.sparkContext.defaultParallelism, "file_path")
    return InputFolder(spark, location, _SUFFIX, _to_tree_files, recursive=True)


def build_tree_path(*parts: Column) -> Column:
    return concat_ws("/", lit(TREE_NAME), *parts)


def parse_workbooks(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per file with its `status` and, if that is 'ok', its parsed rows in `sheet`."""
    parse_status = when(col("sheet").isNull(), "unreadable").otherwise("ok")
    return files.withColumn(
        "sheet",
        parse_sheet_rows(when(_path_rejection_reason().isNull(), col("content"))),
    ).select(
        "file_path",
        return_period(_file_name()).alias("return_period"),
        is_processed(_file_name()).alias("processed"),
        coalesce(
            when(isnull("content"), "gone"), _path_rejection_reason(), parse_status
        ).alias("status"),
        "sheet",
        *passthrough_columns,
    )


def inspect_workbooks(files: DataFrame) -> DataFrame:
    """Return each file's status and whether a strict load, which requires every workbook to have a quarter, may run."""
    missing_period_count = files.agg(
        count_if(_path_rejection_reason() == "no_period")
    ).scalar()
    return (
        parse_workbooks(files)
        .drop("sheet")
        .withColumn("load_allowed", missing_period_count == 0)
    )


def skipped_workbooks(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(~col("status").isin("ok", "gone")).select(
        "file_path", col("status").alias("reason")
    )


def workbook_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the sheet rows with at least one value in columns A to D, using the `schemas.RETURN_ROWS` schema."""
    path_parts = split("file_path", "/")
    rows_df = parsed_df.filter(col("status") == "ok").select(
        get(path_parts, 1).alias("folder"),
        get(path_parts, 2).alias("file_name"),
        inline("sheet"),
    )
    cells = [
        get("cells", i).alias(name) for i, name in enumerate(schemas.SHEET_COLUMNS)
    ]
    return rows_df.select("folder", "file_name", "row_no", *cells).dropna(
        how="all", subset=schemas.SHEET_COLUMNS
    )


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)


def _path_rejection_reason() -> Column:
    return (
        when(~col("file_path").rlike(rf"\A{TREE_NAME}/[^/]+/[^/]+\z"), "misplaced")
        .when(~_file_name().endswith(_SUFFIX), "not_workbook")
        .when(return_period(_file_name()).isNull(), "no_period")
    )


def _to_tree_files(files: DataFrame) -> DataFrame:
    return files.select(
        build_tree_path(col("path")).alias("file_path"), "content", "poll_no"
    )
