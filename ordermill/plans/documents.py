"""Export orders as JSON documents and fetch them by order id.

One file per order would mean billions of small files. Documents are instead written as JSON Lines, partitioned by a
hash of the order id, so that a point lookup reads a single partition.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    length,
    lit,
    pmod,
    rtrim,
    struct,
    substring,
    substring_index,
    to_json,
)

from ordermill.operators.documents import is_irregular, order_documents, order_sizes
from ordermill.operators.hot_keys import is_hot_key
from ordermill.schemas import HEADER_COLUMNS, LINE_COLUMNS, LONG, TEXT, build_schema
from ordermill.sources.csv_tables import write_csv
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.scratch import materialise
from ordermill.sources.versions import VersionedFolder
from ordermill.validation import require_columns, require_integer

# This many order rows produce about 400 MB of JSON.
ROWS_PER_BUCKET = 1_000_000

# Each JSON line has the form {"order_id":...,"line_count":...,"document":{...}}.
_ENVELOPE_SCHEMA = build_schema(order_id=TEXT, line_count=LONG)
_DOCUMENT_FIELD_PREFIX = ',"document":'


def export_documents(
    orders: DataFrame,
    output_dir: str,
    header_columns: Sequence[str] = HEADER_COLUMNS,
    line_columns: Sequence[str] = LINE_COLUMNS,
    buckets: int | None = None,
) -> DataFrame:
    """Publish one document per order and a list of orders with missing or multiple headers. Return the documents.

    `buckets` sets both the number of output partitions and the number of tasks that build documents. By default it
    scales with the input row count.
    """
    spark = orders.sparkSession
    if buckets is None:
        buckets = max(
            orders.count() // ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism
        )
    require_integer("buckets", buckets, 1)
    require_columns(orders, [*header_columns, *line_columns], "the orders")

    irregular_or_hot_orders = materialise(
        order_sizes(orders).filter(is_irregular() | is_hot_key())
    )
    envelope = to_json(struct(*_ENVELOPE_SCHEMA.names))
    json_line = concat(
        rtrim(envelope, lit("}")), lit(_DOCUMENT_FIELD_PREFIX), "document", lit("}")
    )
    json_lines = order_documents(
        orders, irregular_or_hot_orders, header_columns, line_columns, buckets
    ).select(
        json_line.alias("value"), _bucket(col("order_id"), buckets).alias("bucket")
    )
    with VersionedFolder(spark, output_dir).next_version() as staged_version:
        json_lines.write.partitionBy("bucket").text(f"{staged_version.path}/documents")
        write_csv(
            irregular_or_hot_orders.filter(is_irregular()),
            f"{staged_version.path}/irregular_orders",
        )
        staged_version.notes["buckets"] = buckets
    return _read_documents(spark, f"{staged_version.path}/documents")


def fetch_document(
    spark: SparkSession, export_dir: str, order_id: str
) -> dict[str, Any] | None:
    """Return the exported document for an order, or None if there is none."""
    version = VersionedFolder(spark, export_dir).require_current()
    bucket = (
        spark.range(1)
        .select(_bucket(lit(order_id), version.notes["buckets"]))
        .first()[0]
    )
    path = f"{version.path}/documents/bucket={bucket}"
    if not HadoopPath(spark, path).exists():
        return None
    row = _read_documents(spark, path).filter(col("order_id") == order_id).first()
    return json.loads(row.document) if row else None


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON lines, parsing only the small envelope and extracting the document as a raw JSON string."""
    envelope_text = substring_index("value", _DOCUMENT_FIELD_PREFIX, 1)
    document_offset = length(envelope_text) + len(_DOCUMENT_FIELD_PREFIX)
    document = substring(
        "value", document_offset + 1, length("value") - document_offset - 1
    ).alias("document")
    envelope = from_json(concat(envelope_text, lit("}")), _ENVELOPE_SCHEMA).alias(
        "envelope"
    )
    return (
        spark.read.text(path)
        .select(envelope, document)
        .select("envelope.*", "document")
    )


def _bucket(order_id: Column, buckets: int) -> Column:
    """Compute the bucket id. It matches Spark's hash partitioning, so each task writes one bucket with no extra shuffle."""
    return pmod(F.hash(order_id), lit(buckets))
