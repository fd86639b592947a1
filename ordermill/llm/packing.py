"""Bin-pack document pieces into as few training sequences as possible, without splitting any piece.

A single plan is computed for the whole corpus from the length histogram. Each piece's position is then derived from
its rank among pieces of the same length, so no single process has to hold all pieces, or all pieces of a common length.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from ordermill.llm.columns import integer_divide, unwrap_row
from ordermill.llm.ordering import assign_row_numbers
from ordermill.llm.packing_plan import GroupingConfig, Placement, plan_packing
from ordermill.sources.scratch import materialise
from ordermill.validation import require


def pack_pieces(
    pieces: DataFrame, capacity: int, grouping: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` in it, both contiguous from 0.

    Pieces of equal length are placed in order of `doc_id` (nulls first) and `piece`; duplicate rows are placed
    separately. Other columns pass through, but existing `sequence_id` and `offset` columns are overwritten. Empty input
    yields empty output.
    """
    materialised = materialise(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialised.groupBy(valid_length).count().collect())
    require(None not in histogram, f"every piece needs a length from 1 to {capacity}")

    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity, grouping)
    ]
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))

    numbered, _ = assign_row_numbers(materialised, "length", "doc_id", "piece")
    rank = col("number") - col("first_piece")
    join_condition = (
        (col("row.length") == col("length")) & (rank >= 0) & (rank < col("count"))
    )
    packed = numbered.join(broadcast(plan), join_condition).withColumns(
        {
            "sequence_id": col("first_sequence")
            + integer_divide(rank, col("per_sequence")),
            "offset": col("offset") + rank % col("per_sequence") * col("length"),
        }
    )
    return unwrap_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated `ids`, and the pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
