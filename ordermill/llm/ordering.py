"""Global ordering without a single-partition sort: sampled boundaries split a table into ranges of similar size."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, AtomicType, VariantType

from ordermill.functions.arrays import nested_literal
from ordermill.llm.columns import integer_divide, wrap_row
from ordermill.llm.salting import get_shuffle_partitions

# Sampling only affects partition balance, never the results.
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class RangePartitioner:
    """Split keys into `count` partitions. Partition i spans splitter i - 1 (inclusive) to splitter i (exclusive)."""

    splitters: Column
    count: int

    def number(self, key: Column) -> Column:
        """Return the partition id for a key, using binary search."""
        steps = array(
            *[lit(1 << bit) for bit in reversed(range(self.count.bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self.splitters, index + step - 1) <= key, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)


def build_range_partitioner(df: DataFrame, key: Column) -> RangePartitioner:
    """Build one range per shuffle partition. The key must be small, as the splitters are embedded in the query plan."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLES) / max(
        df.count(), 1
    )
    sample = df.sample(min(fraction, 1.0), seed=0).select(key.alias("key"))
    keys = col("keys")
    quantiles = transform(
        F.slice(
            sequence(lit(1).cast("long"), lit(num_partitions)), 1, num_partitions - 1
        ),
        lambda i: get(keys, integer_divide(i * size(keys), num_partitions).cast("int")),
    )
    sorted_sample = sample.agg(sort_array(collect_list("key")).alias("keys"))
    splitters = sorted_sample.select(to_json(quantiles)).first()[0]
    return RangePartitioner(
        from_json(lit(splitters), ArrayType(sample.schema["key"].dataType)),
        num_partitions,
    )


def assign_row_numbers(df: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Return each `row` with a consecutive 0-based `number` in the given order (nulls first), and the total row count.

    Ties are broken by the remaining atomic columns, so the numbering does not depend on the input partitioning.
    """
    key = struct(*order_by)
    partitioner = build_range_partitioner(df, key)
    with_range = df.select(wrap_row(), partitioner.number(key).alias("range"))
    partition_sizes = dict(with_range.groupBy("range").count().collect())
    *offsets, total = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(partitioner.count)
        ),
        initial=0,
    )

    atomic_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    window = Window.partitionBy("range").orderBy(
        *[col("row")[name] for name in dict.fromkeys([*order_by, *atomic_cols])]
    )
    row_number = (
        nested_literal(offsets, "array<long>")[col("range")]
        + F.row_number().over(window)
        - 1
    )
    return (
        with_range.repartitionById(partitioner.count, "range").select(
            "row", row_number.alias("number")
        ),
        total,
    )
