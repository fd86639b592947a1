"""Sort-based exact deduplication of document text.

The normalised bytes are range-partitioned on sampled boundaries, and each task sorts one partition (spilling to disk
if needed). A text is a duplicate if it equals the previous one byte for byte, so hash collisions cannot affect results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
)

from ordermill.llm.columns import WHITESPACE, text_or_empty, unwrap_row
from ordermill.llm.ordering import RangePartitioner, build_range_partitioner
from ordermill.sources.scratch import materialise

_SPLITTER_BYTES = 64

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    return regexp_replace(text, f"[{WHITESPACE}]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    rank: Column | None = None,
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised text).

    Among documents with equal normalised text, the one with the lowest `rank` is kept, with ties broken by smallest id
    (nulls last). Null text is treated as empty, and all empty texts form one group. Duplicate rows each count towards
    the group size, and exactly one row per group is `kept`. Texts are compared in full, regardless of length. Other
    columns are ignored, and empty input yields empty output.
    """
    grouped = _group_duplicates(docs, ["doc_id"], normalise, rank)
    return unwrap_row(grouped, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    rank: Column | None = None,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return unwrap_row(_group_duplicates(docs, ["*"], normalise, rank).filter("kept"))


def _group_duplicates(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    normalise: Normaliser,
    rank: Column | None,
) -> DataFrame:
    priority = struct(
        (lit(0) if rank is None else rank).alias("rank"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    content = normalise(text_or_empty()).cast("binary")
    partitioner = build_range_partitioner(
        docs, _range_partition_key(content, sha2(content, 256), col("doc_id"))
    )
    with_range = (
        docs.select(
            struct(*passthrough_cols).alias("row"),
            priority.alias("claim"),
            content.alias("content"),
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn(
            "range",
            partitioner.number(
                _range_partition_key(
                    col("content"), col("text_sha256"), col("claim.doc_id")
                )
            ),
        )
    )
    runs = materialise(_assign_run_ids(with_range, partitioner))

    # Each partition has two boundaries, so this table has at most two rows per task.
    content_window = Window.partitionBy("edge_content")
    boundary_runs = runs.filter(isnotnull("edge_content")).select(
        "range",
        "run",
        F.min("claim").over(content_window).alias("joint_winner"),
        F.sum("run_size").over(content_window).alias("joint_size"),
    )
    best_priority = coalesce("joint_winner", "run_winner")
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        "row",
        best_priority["doc_id"].alias("keep_id"),
        coalesce("joint_size", "run_size").alias("group_size"),
        (col("opens_run") & (col("claim") == best_priority)).alias("kept"),
        "text_sha256",
    )


def _range_partition_key(content: Column, digest: Column, doc_id: Column) -> Column:
    """Build a partition key from the text prefix, digest and id. The last two limit skew by letting a boundary split
    texts with a common prefix, or even one large duplicate group, while equal texts stay in adjacent partitions.
    """
    return struct(
        substring(content, 1, _SPLITTER_BYTES).alias("head"),
        digest.alias("digest"),
        doc_id.alias("id"),
    )


def _assign_run_ids(df: DataFrame, partitioner: RangePartitioner) -> DataFrame:
    """Sort each partition and number its runs of equal text. Boundary runs keep their text once, in `edge_content`."""
    sorted_window = Window.partitionBy("range").orderBy("content", "claim")
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    boundary_digests = [
        get(partitioner.splitters, col("range") + offset)["digest"]
        for offset in (-1, 0)
    ]
    return (
        df.repartitionById(partitioner.count, "range")
        .withColumn(
            "opens_run", ~lag("content").over(sorted_window).eqNullSafe(col("content"))
        )
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .withColumn(
            "edge_content",
            when(
                col("opens_run") & col("text_sha256").isin(*boundary_digests),
                col("content"),
            ),
        )
        .drop("content")
        .withColumns(
            {
                "run_winner": F.min("claim").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )
