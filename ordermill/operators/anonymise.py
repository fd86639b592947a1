"""Data masking of orders for demos.

This hides amounts and names from an audience; it is not data protection. A scrambled name keeps its characters, and
columns that the caller does not list are copied unchanged.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, when
from pyspark.sql.types import DoubleType, StringType

from ordermill.concurrency import run_concurrently
from ordermill.functions.disguise import shuffle_characters, mask_amount
from ordermill.operators.hot_keys import join_summary, add_row_numbers
from ordermill.sources.scratch import materialise
from ordermill.validation import require, require_columns

DEMO_SEED = 40

# Label prefix for each column whose values are replaced with numbered labels.
LABEL_PREFIXES = {
    "channel": "channel",
    "lineitem_model": "model",
    "lineitem_sku": "sku",
}

DEMO_COLUMNS = (
    *LABEL_PREFIXES,
    "billing_company",
    "billing_name",
    "lineitem_name",
    "total_usd",
    "total",
    "lineitem_price",
    "lineitem_amount",
    "lineitem_unit_price",
)


def build_label_mapping(
    orders: DataFrame, columns: Sequence[str] = tuple(LABEL_PREFIXES)
) -> DataFrame:
    """Map each `original` value to a `label`, numbered from 0 per column in order of first appearance."""
    distinct_values = (
        orders.unpivot("row_id", list(columns), "column_name", "original")
        .filter(col("original").isNotNull())
        .groupBy("column_name", "original")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("row_count"))
    )
    numbered = add_row_numbers(
        materialise(distinct_values), ["column_name"], "first_row_id", "number"
    )
    prefix = coalesce(
        *[when(col("column_name") == name, LABEL_PREFIXES[name]) for name in columns]
    )
    label = concat(prefix, (col("number") - 1).cast("string"))
    return numbered.select(
        "column_name", "original", label.alias("label"), "first_row_id", "row_count"
    )


def build_scramble_mapping(
    orders: DataFrame, column: str, seed: int = DEMO_SEED
) -> DataFrame:
    """Map each `original` value of the column on distributor header rows to a scrambled `label`."""
    values = orders.filter(col("distributor") & col(column).isNotNull()).select(
        col(column).alias("original")
    )
    return values.distinct().withColumn(
        "label", shuffle_characters(col("original"), seed)
    )


def anonymise_orders(
    orders: DataFrame, columns: Sequence[str] = DEMO_COLUMNS, seed: int = DEMO_SEED
) -> DataFrame:
    """Return the orders with the given columns masked.

    Channels, models and SKUs get numbered labels. Other strings are scrambled if distributors use them and set to
    null otherwise. Each amount is scaled down by its own random factor. Unlisted columns stay readable, and by default
    these include addresses and phone numbers. The output is deterministic for the same rows and seed.
    """
    require_columns(orders, columns, "the orders")
    column_types = {name: orders.schema[name].dataType for name in columns}
    amount_columns = [
        name
        for name, data_type in column_types.items()
        if isinstance(data_type, DoubleType)
    ]
    text_columns = [
        name
        for name, data_type in column_types.items()
        if isinstance(data_type, StringType)
    ]
    require(
        len(amount_columns) + len(text_columns) == len(column_types),
        "only text and amounts can be disguised",
    )

    def materialise_mapping(name: str) -> DataFrame:
        is_numbered = name in LABEL_PREFIXES
        entries = (
            build_label_mapping(orders, [name])
            if is_numbered
            else build_scramble_mapping(orders, name, seed)
        )
        return materialise(entries.select(col("original").alias(name), "label"))

    # Materialise each mapping separately, so that small ones can still be broadcast when another is too large.
    mappings = run_concurrently(
        orders.sparkSession,
        *[partial(materialise_mapping, name) for name in text_columns]
    )
    masked = orders.withColumns(
        {name: mask_amount(name, col("row_id"), seed) for name in amount_columns}
    )
    for name, mapping in zip(text_columns, mappings):
        masked = (
            join_summary(masked, mapping, [name], "left")
            .withColumn(name, col("label"))
            .drop("label")
        )
    return masked
