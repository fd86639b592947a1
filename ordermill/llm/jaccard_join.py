"""Exact Jaccard similarity self-join of documents over their word shingles, using PartEnum signatures.

1. Documents with identical shingle sets are collapsed to one representative.
2. Each representative drops as many of its most frequent shared signatures as it safely can. Every remaining shared
   signature assigns it to a *cell*, a candidate bucket keyed by that signature's leader. Similar documents are
   guaranteed to share a cell, and most documents are assigned to none.
3. Only documents assigned to a cell have their sets shuffled. Cells are split into blocks of bounded size, and a task
   verifies one pair of blocks (a tile) at a time. It emits one row per document, not per pair.
4. Connected components merge the matches from all tiles.

Exact duplicates, and near duplicates that differ only in words unique to each, take linear work. Counting links among
other near duplicates is quadratic in the group size, but that work is spread over the cluster in bounded tiles.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from ordermill.llm.batches import apply_text_kernel, slice_text_batches
from ordermill.llm.columns import text_or_empty, unwrap_row, wrap_row
from ordermill.llm.components import connected_components
from ordermill.llm.partenum import SignatureScheme, SimilarityConfig, build_shingle_sets
from ordermill.llm.salting import salted_aggregate, replicate_by_salt, with_salt
from ordermill.llm.signature_buckets import find_shared_signatures
from ordermill.llm.tiles import BLOCK_DOCUMENTS, plan_tiles, verify_tiles
from ordermill.llm.twins import group_equivalent_docs, propagate_links
from ordermill.sources.scratch import materialise

_DOC_STATS_SCHEMA = "doc_id long, n_shingles long, digest binary, signatures long, spare_as_host long, spare_as_guest long"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (its component's smallest id) and `n_links`.

    Shingles are compared by 64-bit hash; barring collisions, there are no false positives or false negatives. Null and
    empty texts have no shingles and no links. Long texts are not truncated. Rows with the same id are treated as one
    document, using the largest shingle set; rows with a null id are excluded. Other columns are ignored, and empty
    input yields empty output.
    """
    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    doc_stats = _with_representatives(
        materialise(_compute_doc_stats(texts, similarity))
    )
    num_docs, num_signatures = doc_stats.agg(count("*"), F.sum("signatures")).first()

    shared_signatures = find_shared_signatures(
        texts, similarity, num_docs, num_signatures or 0
    )
    cell_assignments = materialise(
        _assign_cells(
            shared_signatures, doc_stats.filter(col("doc_id") == col("representative"))
        )
    )
    plan = _hint_shuffle_hash(
        plan_tiles(cell_assignments, block_documents, "digest", "n_shingles", "copies")
    )
    matches = materialise(
        _verify_candidates(
            materialise(_with_shingle_sets(plan, texts, similarity)),
            similarity,
            block_documents,
        )
    )

    components = connected_components(matches, "doc_id", "anchor")
    link_counts = matches.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = link_counts.join(components, "node", "left").withColumnRenamed(
        "node", "representative"
    )
    return doc_stats.join(
        replicate_by_salt(linked, doc_stats, "representative"),
        ["representative", "salt"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, and rows with a null id, with all columns unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    return unwrap_row(
        docs.select(wrap_row(), "doc_id").join(
            _hint_shuffle_hash(duplicate_ids), "doc_id", "left_anti"
        )
    )


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Materialise a table and hint a shuffle hash join for joining it to the texts.

    The table grows with the corpus, so it must not be broadcast; a hash join also avoids a sort.
    """
    return materialise(df).hint("shuffle_hash")


def _compute_doc_stats(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scheme = SignatureScheme(similarity.percent)
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": sets.digests(),
                    "signatures": scheme.signature_count(sets.sizes),
                    "spare_as_host": scheme.spare(sets.sizes, guest=False),
                    "spare_as_guest": scheme.spare(sets.sizes, guest=True),
                }
            )

    stats = texts.mapInArrow(compute_batch_stats, _DOC_STATS_SCHEMA)
    return (
        stats.groupBy("doc_id")
        .agg(F.max(struct(*stats.columns[1:])).alias("largest"))
        .select("doc_id", "largest.*")
    )


def _with_representatives(doc_stats: DataFrame) -> DataFrame:
    """Add the `representative` of each document's shingle set, the number of `copies` of that set, and a `salt`."""
    salted = with_salt(doc_stats, "doc_id")
    non_empty = salted.filter(col("n_shingles") > 0)
    groups = salted_aggregate(
        non_empty,
        "digest",
        representative=(F.min, col("doc_id")),
        copies=(F.sum, lit(1)),
    )
    joined = salted.join(groups.filter(col("copies") > 1), ["digest", "salt"], "left")
    singleton_defaults = {
        "representative": coalesce("representative", "doc_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialise(joined.withColumns(singleton_defaults))


def _assign_cells(
    shared_signatures: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return one row per document and cell.

    All documents rank signatures in the same order, so neither side of a similar pair drops their rarest shared one.
    """
    frequency_window = Window.partitionBy("doc_id", "guest").orderBy(
        desc("crowd"), "leader"
    )
    max_dropped = when(col("guest"), col("spare_as_guest")).otherwise(
        col("spare_as_host")
    )
    ranked = (
        shared_signatures.groupBy(*shared_signatures.columns)
        .count()
        .join(representatives, "doc_id")
        .withColumn("so_far", F.sum("count").over(frequency_window))
    )
    retained = ranked.filter(col("so_far") > max_dropped)
    return retained.select(
        "doc_id", "digest", "copies", "n_shingles", col("leader").alias("cell")
    ).distinct()


def _with_shingle_sets(
    plan: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        shingles = pa.ListArray.from_arrays(sets.bounds, sets.shingles.view("int64"))
        return pa.StructArray.from_arrays(
            [sets.digests(), shingles], ["digest", "shingles"]
        )

    shingled = texts.join(plan, "doc_id").withColumn(
        "set",
        apply_text_kernel(
            lambda: compute_shingles, "digest binary, shingles array<long>", col("text")
        ),
    )
    digest_matches = shingled.filter(col("set.digest") == col("digest"))
    return digest_matches.select(
        "doc_id", "set.shingles", "n_shingles", "copies", "seats"
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Verify small cells directly. In large cells, verify one representative per group of equivalent documents."""
    small_cell_matches = verify_tiles(
        candidates, similarity.percent, col("seat.is_small")
    )
    large_cells = F.filter("seats", lambda assignment: ~assignment["is_small"])["cell"]
    large_cell_docs = (
        candidates.withColumn("cells", large_cells)
        .filter(size("cells") > 0)
        .drop("seats")
    )
    if not large_cell_docs.count():
        return small_cell_matches

    equivalent_docs = group_equivalent_docs(large_cell_docs)
    representatives = equivalent_docs.filter(col("doc_id") == col("twin")).withColumn(
        "copies", col("joint_copies")
    )
    plan = plan_tiles(
        representatives.select("doc_id", "n_shingles", explode("cells").alias("cell")),
        block_documents,
    )
    large_cell_matches = materialise(
        verify_tiles(representatives.join(plan, "doc_id"), similarity.percent)
    )
    return small_cell_matches.unionByName(
        propagate_links(equivalent_docs, large_cell_matches, similarity.percent)
    )
