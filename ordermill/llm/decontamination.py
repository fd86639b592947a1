"""Detect and remove benchmark contamination in training text, including partial, reformatted or lightly edited quotes.

The benchmark is sent to the executors in blocks of bounded size, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, length, sort_array

from ordermill.llm.batches import Kernel, apply_text_kernel
from ordermill.llm.columns import text_or_empty, unwrap_row, wrap_row
from ordermill.llm.qgram_search import MATCH_DTYPE, MatchConfig, PassageIndex
from ordermill.sources.scratch import materialise

# Indexing a block takes about 100 bytes of task memory per character. An item over this limit gets its own block.
BLOCK_CHARS = 2_000_000

_LEAKS_TYPE = (
    "array<struct<item_id long, start long, end long, edits long, coverage double>>"
)

BenchmarkItem = tuple[int | None, str]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a `leaks` column with one entry per benchmark item (`item_id`, `text`) found in the document.

    Each entry contains the `item_id`; `start` and `end`, the 0-based code point offsets spanning all its matches;
    `edits`, the edit distance of its best-matching passage; and `coverage`, the fraction of its passages that matched.

    Null and empty texts never match, on either side. Long texts are not truncated. Rows are searched independently, so
    duplicate rows and null ids pass through; duplicate items count once. An empty benchmark yields no matches, empty
    input yields empty output, and an existing `leaks` column is overwritten.
    """
    return unwrap_row(
        _search_benchmark_blocks(docs, benchmark, matching, block_chars), "leaks"
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows for which `flag_contamination` finds no matches, with all columns unchanged."""
    return unwrap_row(
        _search_benchmark_blocks(docs, benchmark, matching, block_chars).filter(
            F.size("leaks") == 0
        )
    )


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, block_chars: int
) -> DataFrame:
    """Scan the documents once per block, materialising between passes so that a task holds only one block at a time."""
    flagged = docs.select(wrap_row(), array().cast(_LEAKS_TYPE).alias("leaks"))
    for block_index, block in enumerate(_blocks(benchmark, block_chars)):
        block_leaks = apply_text_kernel(
            partial(_make_leak_kernel, block, matching),
            _LEAKS_TYPE,
            text_or_empty("row.text"),
        )
        previous = materialise(flagged) if block_index else flagged
        flagged = previous.withColumn("leaks", sort_array(concat("leaks", block_leaks)))
    return flagged


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[BenchmarkItem]]:
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    num_partitions = (
        items.agg(F.sum(length("text"))).first()[0] or 0
    ) // block_chars + 1
    block, size = [], 0
    for item_id, text in items.distinct().coalesce(num_partitions).toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    if block:
        yield block


def _make_leak_kernel(block: list[BenchmarkItem], matching: MatchConfig) -> Kernel:
    item_ids = pa.array([item_id for item_id, _ in block], pa.int64())
    index = PassageIndex([text for _, text in block], matching)

    def find_leaks(texts: pa.Array) -> pa.Array:
        matches = index.search(texts.to_pylist())
        by_item = pa.table(
            {name: matches[name] for name in MATCH_DTYPE.names}
        ).group_by(["text", "item"], use_threads=False)
        aggregations = [
            ("start", "min"),
            ("end", "max"),
            ("edits", "min"),
            ("passage", "count_distinct"),
        ]
        text_idx, item_idx, *stats, passage_counts = (
            c.to_numpy()
            for c in by_item.aggregate(aggregations).sort_by("text").columns
        )
        fields = [
            item_ids.take(item_idx),
            *stats,
            passage_counts / index.passages_per_item[item_idx],
        ]
        leaks = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits", "coverage"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), leaks
        )

    return find_leaks
