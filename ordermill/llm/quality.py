"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al. and Bojanowski et al., 2017).

Words and their character n-grams are hashed into an embedding table. Each document is represented by its mean
embedding, which a softmax layer maps to the probability of high quality. The model is trained on a bounded sample with
stochastic gradient descent; scoring covers every word of every document and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from ordermill.llm.batches import (
    Kernel,
    EncodedWords,
    sizes_to_bounds,
    to_code_points,
    index_ranges,
    apply_text_kernel,
    segment_sums,
    split_words,
    slice_text_batches,
)
from ordermill.llm.columns import text_or_empty

_NGRAM_SIZES = range(3, 6)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Replaces a word that repeats the previous word, since mean pooling cannot otherwise detect consecutive repeats.
# It has the same weight as a short word and cannot collide with a real word.
_REPEAT_TOKEN = "\n\n\n"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_documents` labelled documents and `max_bytes` of text."""

    max_documents: int = 3_000
    max_bytes: int = 32 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    updates: int = 12_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a deterministic classifier to predict `labels_df.quality` (0 or 1, joined on `doc_id`) from text alone.

    Null labels and labels with no matching document are ignored, and an id with conflicting labels is treated as 0.
    With no valid labels, the model scores everything 0.5.
    """

    # Training needs many times the sample size in memory, so it runs on an executor and only the weights are collected.
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(batches):
            weights = vars(fit_sgd(pa.Table.from_batches(sample_batches), config))
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in weights.items()}
            )

    sample_df = _sample_labelled_docs(docs_df, labels_df, config).coalesce(1)
    weight_rows = sample_df.mapInArrow(
        fit_partition, "embeddings binary, output binary, bias binary"
    ).collect()
    if not weight_rows:
        return fit_sgd(
            pa.table(
                {"text": pa.array([], pa.string()), "quality": pa.array([], pa.int32())}
            ),
            config,
        )
    embeddings, output, bias = (
        np.frombuffer(values, np.float32) for values in weight_rows[0]
    )
    return QualityModel(
        embeddings.reshape(-1, config.dimensions),
        output.reshape(config.dimensions, -1),
        bias,
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, replacing any existing `score` column.

    Null or empty texts have no features and are scored from the bias alone. Long texts are not truncated. Rows are
    scored independently, so duplicate rows, null ids and empty inputs pass through.
    """
    # The model is linear up to the softmax, so each bucket's contribution to the logits can be precomputed.
    bucket_logits = model.embeddings @ model.output
    bias = model.bias
    return docs_df.withColumn(
        "score",
        apply_text_kernel(
            lambda: make_scoring_kernel(bucket_logits, bias), "double", text_or_empty()
        ),
    )


def make_scoring_kernel(bucket_logits: np.ndarray, bias: np.ndarray) -> Kernel:
    def score_batch(texts: pa.Array) -> pa.Array:
        words = _split_words_marking_repeats(texts)
        buckets, bounds = _subword_buckets(words.distinct, len(bucket_logits))
        logit_sums = words.total(
            segment_sums(bucket_logits.take(buckets, axis=0), bounds).astype(np.float64)
        )
        mean_logits = logit_sums / np.maximum(words.total(np.diff(bounds)), 1)[:, None]
        return pa.array(_softmax(mean_logits + bias)[:, 1])

    return score_batch


def fit_sgd(sample: pa.Table, config: TrainingConfig) -> QualityModel:
    """Fit the model on a table of `text` and `quality` using SGD with linear learning rate decay.

    The bias is floored at the labels' base rate so that a text is not rejected just for containing unseen words.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    targets = np.eye(2, dtype=np.float32)[sample["quality"].to_numpy()]
    bias = np.log1p(targets.sum(axis=0))
    min_bias = bias[1]
    bags = [
        bag
        for batch in slice_text_batches(sample.to_batches())
        for bag in _iter_bag_features(batch["text"], len(embeddings))
    ]
    if not bags:
        return QualityModel(embeddings, output, bias)

    epochs = [rng.permutation(len(bags)) for _ in range(0, config.updates, len(bags))]
    for step, example in enumerate(np.concatenate(epochs)[: config.updates]):
        buckets, weights = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        learning_rate = config.learning_rate * (1 - step / config.updates)
        error = learning_rate * (
            targets[example] - _softmax(doc_embedding @ output + bias)
        )
        # Rescale so the mean embedding takes the same step size for long texts, where each vector has a tiny weight.
        embeddings[buckets] = vectors + np.outer(
            weights / (weights @ weights), output @ error
        )
        output += np.outer(doc_embedding, error)
        bias[1] = max(bias[1] + error[1] - error[0], min_bias)
    return QualityModel(embeddings, output, bias)


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample untruncated labelled texts in order of hashed `doc_id`, up to the configured limits."""
    sort_keys = [xxhash64("doc_id", lit(config.seed)), col("doc_id")]
    valid_labels_df = labels_df.filter(col("quality").isin(0, 1)).join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sampled_labels_df = deduped_labels_df.orderBy(*sort_keys).limit(
        config.max_documents
    )
    texts_df = (
        docs_df.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .distinct()
    )
    text_bytes = octet_length("text")
    return (
        texts_df.filter(text_bytes <= config.max_bytes)
        .withColumn(
            "bytes_so_far", F.sum(text_bytes).over(Window.orderBy(*sort_keys, "text"))
        )
        .filter(col("bytes_so_far") <= config.max_bytes)
        .select("text", "quality")
    )


def _split_words_marking_repeats(texts: pa.Array) -> EncodedWords:
    distinct, codes, bounds = split_words(texts)
    is_repeat = np.diff(codes, prepend=-1, append=-1) == 0
    is_repeat[bounds] = False
    vocabulary = pa.concat_arrays([distinct, pa.array([_REPEAT_TOKEN], distinct.type)])
    return EncodedWords(
        vocabulary, np.where(is_repeat[:-1], len(distinct), codes), bounds
    )


def _subword_buckets(
    words: pa.Array, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its n-grams, with per-word bounds. Spaces mark word boundaries."""
    padded_words = [f" {word} " for word in words.to_pylist()]
    sizes = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
    starts = sizes_to_bounds(sizes)
    chars = to_code_points("".join(padded_words) + " " * max(_NGRAM_SIZES))
    chars_left = np.repeat(starts[1:], sizes) - np.arange(starts[-1])

    hashes = np.zeros((len(chars_left), len(_NGRAM_SIZES) + 1), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    ngram_hash = np.ones(len(chars_left), np.uint32)
    for size in range(1, max(_NGRAM_SIZES) + 1):
        ngram_hash = (
            ngram_hash ^ ngram_hash >> 15 ^ chars[size - 1 : size - 1 + len(chars_left)]
        ) * _HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            (
                hashes[:, _NGRAM_SIZES.index(size)],
                is_valid[:, _NGRAM_SIZES.index(size)],
            ) = (ngram_hash, chars_left >= size)
    # Hash the whole word as the sum of its shortest n-grams, which cover all of its characters.
    hashes[starts[:-1], -1] = (
        segment_sums(hashes[:, 0] * is_valid[:, 0], starts) + 1
    ) * _HASH_MULTIPLIER
    is_valid[starts[:-1], -1] = True

    feature_counts = 1 + sum(np.maximum(sizes - size + 1, 0) for size in _NGRAM_SIZES)
    return hashes[is_valid] >> (33 - bucket_count.bit_length()), sizes_to_bounds(
        feature_counts
    )


def _iter_bag_features(
    texts: pa.Array, bucket_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their weights in its mean embedding."""
    words = _split_words_marking_repeats(texts)
    buckets, bounds = _subword_buckets(words.distinct, bucket_count)
    sizes = np.diff(bounds)
    for codes in np.split(words.codes, words.bounds[1:-1]):
        distinct_buckets, counts = np.unique(
            buckets[index_ranges(bounds[codes], sizes[codes])], return_counts=True
        )
        yield distinct_buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
