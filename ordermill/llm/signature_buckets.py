"""Find signatures shared between documents without enumerating document pairs.

There is about one signature for every word or two, and nearly all are unique, so they are not shuffled as individual
rows. A signature's high bits select a bucket (`slot`), its low bits are its fingerprint (`mark`), and each row packs
many fingerprints from one bucket. The number of buckets scales with the corpus. A fingerprint collision only causes an
unnecessary comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.llm.batches import (
    sizes_to_bounds,
    pack_segments,
    slice_text_batches,
    unpack_segments,
)
from ordermill.llm.partenum import (
    SignatureScheme,
    SimilarityConfig,
    mix64,
    build_shingle_sets,
)
from ordermill.llm.salting import get_shuffle_partitions

_SIGNATURES_PER_SLOT = 500_000
_FINGERPRINT_BYTES = 5
# The lowest bit is reserved to distinguish probe (`guest`) signatures from index signatures.
_FINGERPRINT_MASK = np.uint64((1 << 8 * _FINGERPRINT_BYTES) - 2)

# A signature is hot if at least this many sampled documents have it. This affects partitioning, never the matches found.
_SAMPLED_DOCUMENTS = 1_000
_HOT_SAMPLE_THRESHOLD = 4

_SHARED_SIGNATURE_SCHEMA = "doc_id long, guest boolean, leader long, crowd long"


class _HotSignatures(NamedTuple):
    """Hot fingerprints in ascending order, each with a representative document and a count estimated from the sample."""

    marks: np.ndarray
    leaders: np.ndarray
    crowds: np.ndarray

    def find(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's index among the hot fingerprints, or -1 if it is not hot."""
        return (
            pc.index_in(fingerprints & _FINGERPRINT_MASK, pa.array(self.marks))
            .fill_null(-1)
            .to_numpy()
        )


def find_shared_signatures(
    texts_df: DataFrame, config: SimilarityConfig, num_docs: int, num_signatures: int
) -> DataFrame:
    """Return one row per document (`doc_id`) and shared signature, excluding signatures found only on the probe side.

    `guest` flags probe-side rows. Each signature is summarised by a representative document (`leader`) and a document
    count (`crowd`), which are the same on all of its rows. Hot signatures are salted across all buckets and summarised
    from a sample.
    """
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    num_buckets = num_partitions * (
        num_signatures // (num_partitions * _SIGNATURES_PER_SLOT) + 1
    )
    hot_signatures = _sample_hot_signatures(
        texts_df, config, min(_SAMPLED_DOCUMENTS / max(num_docs, 1), 1.0)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, fingerprints, doc_ids in _iter_signatures(batches, config):
            salt = mix64(doc_ids.view(np.uint64)) * (
                hot_signatures.find(fingerprints) >= 0
            )
            buckets = (
                ((signatures >> 8 * _FINGERPRINT_BYTES) + salt) % num_buckets
            ).astype(np.min_scalar_type(num_buckets))
            order = np.argsort(buckets, kind="stable")
            bucket_ids, counts = np.unique(buckets[order], return_counts=True)
            fingerprint_bytes = (
                fingerprints[order]
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :_FINGERPRINT_BYTES]
            )
            bounds = sizes_to_bounds(counts)
            columns = [
                bucket_ids.astype(np.int32),
                pack_segments(fingerprint_bytes.copy(), bounds),
                pack_segments(doc_ids[order], bounds),
            ]
            yield pa.record_batch(columns, ["slot", "marks", "owners"])

    def summarise_bucket(bucket: pa.Table) -> pa.Table:
        return _summarise_shared_signatures(bucket, hot_signatures)

    bucketed_df = texts_df.mapInArrow(
        assign_buckets, "slot int, marks binary, owners binary"
    )
    return (
        bucketed_df.repartitionById(num_partitions, "slot")
        .groupBy("slot")
        .applyInArrow(summarise_bucket, _SHARED_SIGNATURE_SCHEMA)
    )


def _iter_signatures(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the signatures, fingerprints and document ids for each batch of texts."""
    scheme = SignatureScheme(config.percent)
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        (index_sigs, index_rows), (probe_sigs, probe_rows) = scheme.signatures(
            shingle_sets, False
        ), scheme.signatures(shingle_sets, True)
        fingerprints = np.concatenate(
            [index_sigs & _FINGERPRINT_MASK, probe_sigs & _FINGERPRINT_MASK | 1]
        )
        yield np.concatenate([index_sigs, probe_sigs]), fingerprints, batch[
            "doc_id"
        ].to_numpy()[np.concatenate([index_rows, probe_rows])]


def _sample_hot_signatures(
    texts_df: DataFrame, config: SimilarityConfig, fraction: float
) -> _HotSignatures:
    """Collect the hot signatures from a sample of the documents.

    The result holds at most a quarter of the signatures of about a thousand documents, regardless of corpus size.
    """

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, fingerprints, doc_ids in _iter_signatures(batches, config):
            yield pa.record_batch(
                {
                    "mark": (fingerprints & _FINGERPRINT_MASK).view(np.int64),
                    "doc_id": doc_ids,
                }
            )

    sample_df = texts_df.sample(fraction, seed=0).mapInArrow(
        emit_fingerprints, "mark long, doc_id long"
    )
    counts_df = sample_df.groupBy("mark").agg(
        F.min("doc_id").alias("leader"), count("*").alias("seen")
    )
    hot_table = (
        counts_df.filter(col("seen") >= _HOT_SAMPLE_THRESHOLD).toArrow().sort_by("mark")
    )
    fingerprints, leader_ids, sample_counts = (
        column.to_numpy() for column in hot_table.columns
    )
    return _HotSignatures(
        fingerprints.view(np.uint64),
        leader_ids,
        (sample_counts / fraction).astype(np.int64),
    )


def _summarise_shared_signatures(
    bucket: pa.Table, hot_signatures: _HotSignatures
) -> pa.Table:
    fingerprint_bytes = unpack_segments(bucket["marks"].combine_chunks(), "u1")[
        0
    ].reshape(-1, _FINGERPRINT_BYTES)
    fingerprints = (
        np.pad(fingerprint_bytes, [(0, 0), (0, 8 - _FINGERPRINT_BYTES)])
        .view("<u8")
        .ravel()
    )
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    doc_ids = unpack_segments(bucket["owners"].combine_chunks(), np.int64)[0][order]
    is_probe = (fingerprints & 1).astype(bool)

    starts = np.flatnonzero(np.diff((fingerprints >> 1).view(np.int64), prepend=-1))
    sizes = np.diff(starts, append=len(fingerprints))
    leader_ids = np.minimum.reduceat(doc_ids, starts)
    doc_counts = sizes.copy()
    hot_idx = hot_signatures.find(fingerprints[starts])
    is_hot = hot_idx >= 0
    leader_ids[is_hot], doc_counts[is_hot] = (
        hot_signatures.leaders[hot_idx[is_hot]],
        hot_signatures.crowds[hot_idx[is_hot]],
    )
    is_shared = is_hot | (sizes > 1) & ~is_probe[starts]

    row_mask = np.repeat(is_shared, sizes)
    row_leader_ids, row_doc_counts = (
        np.repeat(values[is_shared], sizes[is_shared])
        for values in (leader_ids, doc_counts)
    )
    return pa.table(
        {
            "doc_id": doc_ids[row_mask],
            "guest": is_probe[row_mask],
            "leader": row_leader_ids,
            "crowd": row_doc_counts,
        }
    )
