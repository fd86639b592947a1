"""Salting helpers for joins on skewed keys.

Each row gets a `salt` hashed from its identifying columns and is joined on (key, salt). This spreads a hot key across
all tasks, while a rare key is replicated only for the few salts that its rows have.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.withColumn(
        "salt",
        pmod(xxhash64(*id_cols), lit(get_shuffle_partitions(df.sparkSession))).cast(
            "int"
        ),
    )


def salted_aggregate(
    df: DataFrame, key: str, **aggregations: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Aggregate by key and return the result once for each of the key's salts.

    Each aggregation is a (function, column) pair. The function must support two-stage aggregation (`min`, `max`, `sum`).
    """
    partial_df = df.groupBy(key, "salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    key_window = Window.partitionBy(key)
    final_aggs = [
        agg_fn(col(name)).over(key_window).alias(name)
        for name, (agg_fn, _) in aggregations.items()
    ]
    return partial_df.select(key, "salt", *final_aggs)


def replicate_by_salt(
    lookup_df: DataFrame, salted_df: DataFrame, key: str
) -> DataFrame:
    """Replicate each lookup row once for every distinct salt that its key has in `salted_df`."""
    return salted_df.select(key, "salt").distinct().join(lookup_df, key)
