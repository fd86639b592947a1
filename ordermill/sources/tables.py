"""Readers for input tables and rule dictionaries that enforce their declared schemas."""

import posixpath
import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.numbers import parse_as
from ordermill.functions.text import RewriteRule
from ordermill.sources.csv_tables import read_csv_as_text
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.workbooks import read_sheet_as_text
from ordermill.validation import require, require_columns

# By default a file stream silently skips files a week older than the newest. Raise maxFileAge to keep late files.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": 10_000}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns, by name, from a .csv file, an .xlsx workbook with a header row, or Parquet."""
    require(HadoopPath(spark, path).exists(), f"{path} does not exist")
    text_readers = {".csv": read_csv_as_text, ".xlsx": read_sheet_as_text}
    read_text = text_readers.get(posixpath.splitext(path)[1])
    df = read_text(spark, path) if read_text else spark.read.parquet(path)
    require_columns(df, schema.names, path)
    if read_text:
        return df.select(
            *[
                parse_as(df[field.name], field.dataType).alias(field.name)
                for field in schema
            ]
        )
    return df.to(schema)


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a directory, reading each once. A single file yields one micro-batch."""
    location = HadoopPath(spark, path)
    require(location.exists(), f"{path} does not exist")
    if not location.is_folder():
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(
            parent_dir, "{" + re.sub(r"[\\{}\[\],*?]", r"\\\g<0>", file_name) + "}"
        )
    return spark.readStream.schema(schema).options(**STREAM_OPTIONS).parquet(path)


def read_dictionary(spark: SparkSession, path: str) -> tuple[RewriteRule, ...]:
    """Read ordered rewrite rules from a table of `rule_no`, `regex` and `replacement`."""
    rules = _read_ordered_rules(spark, path, schemas.REWRITE_RULES)
    return tuple(RewriteRule(rule.regex, rule.replacement or "") for rule in rules)


def read_channels(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the ordered sales channels from a table of `rule_no` and `channel`."""
    return tuple(
        rule.channel for rule in _read_ordered_rules(spark, path, schemas.CHANNEL_RULES)
    )


def _read_ordered_rules(
    spark: SparkSession, path: str, schema: StructType
) -> list[Row]:
    """Collect rules in `rule_no` order. They are hand-maintained configuration that is inlined in the query plan."""
    return (
        read_table(spark, path, schema)
        .coalesce(1)
        .sortWithinPartitions("rule_no")
        .collect()
    )
