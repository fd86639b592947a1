"""Per-key operations that handle data skew, where one key holds a large share of all rows.

A window partitioned by the key would send all rows of that key through one task. These helpers replace such windows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, row_number

from ordermill.sources.scratch import materialise

# A key with more rows than this is hot, and is processed in blocks of this size.
ROWS_PER_BLOCK = 16_384

Transform = Callable[..., DataFrame]


def is_hot_key() -> Column:
    return col("row_count") > ROWS_PER_BLOCK


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that have too many rows to process in a single task."""
    return (
        df.groupBy(key)
        .agg(count("*").alias("row_count"))
        .filter(is_hot_key())
        .select(key)
    )


def route_hot_keys(
    dfs: Sequence[DataFrame],
    key: str,
    hot_keys_df: DataFrame,
    ordinary_step: Transform,
    hot_step: Transform,
) -> DataFrame:
    """Apply `hot_step` to the rows of any number of hot keys and `ordinary_step` to the rest, then union the results.

    Both steps must give the same result. `ordinary_step` may process a whole key in one task, so needs fewer shuffles.
    """
    if hot_keys_df.isEmpty():
        return ordinary_step(*dfs)
    keys_df = materialise(hot_keys_df.select(key).distinct())
    ordinary_df = ordinary_step(*[df.join(keys_df, key, "left_anti") for df in dfs])
    return ordinary_df.unionByName(
        hot_step(*[df.join(keys_df, key, "left_semi") for df in dfs])
    )


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition rows of non-skewed keys by `key`. By default, Spark chooses the number of partitions."""
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary that has one row per key. Null keys match each other, consistent with `groupBy`.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle, which an
    aggregate on the join keys does not. Null-safe equality forces a separate shuffle of the summary, enabling this.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def get_block_id(position_col: str, block_rows: int = ROWS_PER_BLOCK) -> Column:
    """Return the block ID for an integer position. Block IDs preserve the order of the positions."""
    return floor(col(position_col) / block_rows)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Number each key's rows from 1, ordered by `position_col`, an integer that is unique within the key.

    Rows are numbered within their block and then offset by the row count of the key's preceding blocks. Most keys
    fit in one block and need no offset.
    """
    bucketed_df = df.withColumn("block", get_block_id(position_col, block_rows))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "block")
        .count()
        .select(*keys, "block", F.sum("count").over(preceding_blocks).alias("offset"))
        .filter(col("offset").isNotNull())
    )
    return (
        bucketed_df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*keys, "block").orderBy(position_col)),
        )
        .join(offsets_df, [*keys, "block"], "left")
        .withColumn(output_col, col(output_col) + coalesce("offset", lit(0)))
        .drop("block", "offset")
    )
