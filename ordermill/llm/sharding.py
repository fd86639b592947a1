"""Deterministic shuffling into shards: rows are numbered, and a keyed Feistel network permutes the row numbers.

A row's shard and slot depend only on its row number, the row count and the seed, so no permutation has to be stored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ordermill.functions.arrays import bind
from ordermill.llm.columns import integer_divide, unwrap_row
from ordermill.llm.ordering import assign_row_numbers
from ordermill.validation import require

_FEISTEL_ROUNDS = 8


def permute(index: Column, count: int, seed: int) -> Column:
    """Apply a pseudo-random permutation of 0 .. count - 1 to `index`.

    The Feistel network operates on the smallest near-square grid that holds all indices. Out-of-range results are
    re-encrypted until they are back in range (cycle walking). Each unused cell is visited at most once, which bounds the walk.
    """
    height = math.isqrt(max(count - 1, 0)) + 1
    width = max(-(-count // height), 1)
    unused_cells = height * width - count

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left = integer_divide(cell, width)
        right = cell % width
        return (
            right * height
            + (left + pmod(xxhash64(lit(seed), round_number, right), lit(height)))
            % height
        )

    def encrypt(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), cell, feistel_round)

    def cycle_walk(encrypted: Column) -> Column:
        attempts = array_repeat(
            lit(True), when(encrypted < count, 0).otherwise(unused_cells)
        )
        return aggregate(
            attempts,
            encrypted,
            lambda cell, _: when(cell < count, cell).otherwise(encrypt(cell)),
        )

    return bind(encrypt(index.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a `shard` column and a contiguous, zero-based `slot` within each shard. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on partitioning. Every row gets a unique position, including
    duplicates, ties and rows with nulls; text length is not considered. Existing `shard` or `slot` columns are
    replaced. Empty input produces empty output.
    """
    require(num_shards >= 1, "there must be at least one shard")
    numbered_df, row_count = assign_row_numbers(df, *order_by)
    position = col("position")
    sharded_df = numbered_df.withColumn(
        "position", permute(col("number"), row_count, seed)
    ).withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": integer_divide(position, num_shards),
        }
    )
    return unwrap_row(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")
