"""Collapse large groups of near-duplicates before pairwise comparison.

A shingle that occurs in only one candidate document adds to that document's size but not to any intersection. Documents
that differ only in such unique shingles, and have the same number of them, are equivalent: any third document is
equally similar to each. Only one representative (`twin`) per equivalence class is therefore compared. This keeps the
cost linear for any number of templated pages that differ only in a name or a number.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    lit,
    sha2,
    size,
    struct,
    when,
)

from ordermill.llm.batches import chunk_by_size
from ordermill.llm.salting import salted_aggregate, replicate_by_salt, with_salt
from ordermill.sources.scratch import materialise

_SHINGLE_BATCH_SIZE = 1 << 20


def group_equivalent_docs(candidates_df: DataFrame) -> DataFrame:
    """Remove each document's unique `shingles` and assign it to an equivalence class.

    Adds the class's smallest id (`twin`) and total copy count (`joint_copies`). Input rows have `doc_id`, `shingles`,
    `n_shingles`, `copies` and `cells`. Equivalent documents must also have the same cells.
    """
    partial_counts_df = candidates_df.select("doc_id", "shingles").mapInArrow(
        _count_shingle_frequencies, "shingle long, doc_id long, holders long"
    )
    doc_freq_df = partial_counts_df.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    )
    unique_shingles_df = doc_freq_df.filter(col("holders") == 1)
    unique_by_doc_df = unique_shingles_df.groupBy("doc_id").agg(
        collect_list("shingle").alias("private")
    )
    pruned_df = (
        candidates_df.join(unique_by_doc_df, "doc_id", "left")
        .withColumn("shingles", array_except("shingles", coalesce("private", array())))
        .withColumn(
            "likeness",
            sha2(struct("n_shingles", "cells", "shingles").cast("string"), 256),
        )
    )
    pruned_df = with_salt(materialise(pruned_df.drop("private")), "doc_id")
    classes_df = salted_aggregate(
        pruned_df,
        "likeness",
        twin=(F.min, col("doc_id")),
        joint_copies=(F.sum, col("copies")),
    )
    return materialise(pruned_df.join(classes_df, ["likeness", "salt"]))


def propagate_links(
    members_df: DataFrame, links_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Propagate each representative's links to the rest of its equivalence class, and add the links within each class."""
    external_links_df = links_df.groupBy(col("doc_id").alias("twin")).agg(
        F.sum("links").alias("outward")
    )
    overlap = size("shingles").cast("long")
    meets_threshold = 100 * overlap >= threshold_percent * (
        2 * col("n_shingles") - overlap
    )
    internal_links = when(
        meets_threshold, col("joint_copies") - col("copies")
    ).otherwise(0)
    inherited_links = coalesce(
        when(col("doc_id") != col("twin"), col("outward")), lit(0)
    )
    propagated_df = members_df.join(
        replicate_by_salt(external_links_df, members_df, "twin"),
        ["twin", "salt"],
        "left",
    ).select(
        "doc_id",
        col("twin").alias("anchor"),
        (internal_links + inherited_links).alias("links"),
    )
    return links_df.unionByName(propagated_df.filter(col("links") > 0))


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate shingle counts per batch instead of exploding them, since near-duplicates share most shingles."""
    for batch in batches:
        for start, end in chunk_by_size(
            batch["shingles"].value_lengths().to_numpy(), _SHINGLE_BATCH_SIZE
        ):
            shingle_sets = batch["shingles"][start:end]
            doc_ids = batch["doc_id"][start:end]
            occurrences = pa.table(
                {
                    "shingle": shingle_sets.flatten(),
                    "doc_id": doc_ids.to_numpy().repeat(shingle_sets.value_lengths()),
                }
            )
            counts = occurrences.group_by("shingle", use_threads=False).aggregate(
                [("doc_id", "min"), ("doc_id", "count")]
            )
            yield from counts.rename_columns(
                ["shingle", "doc_id", "holders"]
            ).to_batches()
