"""Approximate statistics from mergeable sketches, whose size is independent of the group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from ordermill.functions.nulls import all_not_null
from ordermill.functions.periods import TOTAL_LABEL, period_label

# The relative rank error of each quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13


def estimate_order_value_quartiles(headers: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of `total_usd` per channel and year."""
    return (
        headers.filter(all_not_null("channel", "order_date", "total_usd"))
        .groupBy("channel", year("order_date").alias("order_year"))
        .agg(
            count("*").alias("header_count"),
            F.min("total_usd").alias("minimum"),
            percentile_approx("total_usd", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.max("total_usd").alias("maximum"),
        )
        .select(
            "channel",
            "order_year",
            "header_count",
            "minimum",
            *[
                col("quartiles")[index].alias(name)
                for index, name in enumerate(["q1", "median", "q3"])
            ],
            "maximum",
        )
    )


def estimate_sku_distinct_counts(lines: DataFrame) -> DataFrame:
    """Compute the line count and approximate distinct order and company counts per SKU, by year and overall.

    The overall counts are computed by merging the yearly sketches, so the input is scanned only once.
    """
    yearly_sketches = (
        lines.filter(all_not_null("lineitem_sku", "lineitem_date"))
        .groupBy("lineitem_sku", period_label("lineitem_date", "Y").alias("year"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(xxhash64("order_id"), HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg(xxhash64("billing_company"), HLL_LG_CONFIG_K).alias(
                "companies"
            ),
        )
    )
    return (
        yearly_sketches.withColumn("period", explode(array("year", lit(TOTAL_LABEL))))
        .groupBy("lineitem_sku", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_count"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("company_count"),
        )
    )
