"""Deterministic data masking. Results depend on the seed and row values, not on partitioning or task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    rint,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ordermill.functions.arrays import bind

_MANTISSA_BITS = 53


def uniform(seed: int, *keys: Column) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def mask_amount(column: str, row_key: Column, seed: int) -> Column:
    """Multiply the amount by a pseudorandom factor specific to its row and column, and round to cents."""
    return rint(col(column) * uniform(seed, lit(column), row_key) * 100) / 100


def shuffle_characters(text: Column, seed: int) -> Column:
    """Shuffle the characters of a string. Equal inputs produce equal outputs."""

    def permute(text_hash: Column) -> Column:
        keyed_chars = transform(
            split(text, ""),
            lambda character, index: struct(
                xxhash64(text_hash, index).alias("draw"), character.alias("character")
            ),
        )
        return array_join(sort_array(keyed_chars)["character"], "")

    return bind(xxhash64(lit(seed), text), permute)
