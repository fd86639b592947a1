import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ordermill.llm import queries
from ordermill.llm.quality import (
    TrainingConfig,
    fit_sgd,
    score_quality,
    make_scoring_kernel,
    train_classifier,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    read_table_rows,
    very_long_text,
    with_clashing_columns,
)
from tests.support import assert_tables_equal

FAST_TRAINING = TrainingConfig(updates=1500)
LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_examples(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs: 1 for clean text, 0 for text corrupted with symbols or repeated words."""
    rng = random.Random(seed)
    variants = [
        (str, 1),
        (str, 1),
        (lambda word: f"{word}#$", 0),
        (lambda word: f"{word} " * 6, 0),
    ]
    return [
        (" ".join(map(transform, random_text(rng, 40).split())), label)
        for transform, label in rng.choices(variants, k=count)
    ]


def test_subword_features_generalise_to_unseen_words():
    model = fit_sgd(
        pa.table(list(zip(*make_synthetic_examples(200, 1))), ["text", "quality"]),
        FAST_TRAINING,
    )
    texts, labels = zip(*make_synthetic_examples(200, 2))
    score = make_scoring_kernel(model.embeddings @ model.output, model.bias)
    scores = score(pa.array(texts)).to_numpy()
    assert np.mean((scores >= 0.5) == labels) >= 0.98
    assert [score(pa.array([text]))[0].as_py() for text in texts[:9]] == pytest.approx(
        scores[:9]
    )


def test_text_in_unseen_script_is_not_rejected(small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    sample = pa.Table.from_pylist(
        [
            {**row, "text": texts[row["doc_id"]]}
            for row in read_table_rows(small_dir, "labels")
        ]
    )
    model = fit_sgd(sample, FAST_TRAINING)
    scores = make_scoring_kernel(model.embeddings @ model.output, model.bias)(
        pa.array(["", "αυτό είναι ένα απλό κείμενο"])
    )
    assert min(scores.to_pylist()) > 0.7


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scored) == len(read_table_rows(data_dir, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path
):
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_table(spark, small_dir, "labels")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_tables_equal(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, small_dir),
    )


def test_handles_edge_case_rows(spark):
    examples = make_synthetic_examples(80, 3)
    long_text = very_long_text()
    edge_case_rows = [
        (None, "a#$ b#$"),
        (100, None),
        (101, ""),
        (102, long_text),
        (103, long_text[:900] + " spam#$ ham#$" * 200_000),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, [*enumerate(text for text, _ in examples)] * 2 + edge_case_rows
        )
    )
    labels = [
        *enumerate(label for _, label in examples),
        (None, 1),
        (100, 1),
        (101, None),
        (999, 0),
    ]
    model = train_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), FAST_TRAINING
    )
    rows = score_quality(docs, model).select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == 165 and len(set(rows)) == len(scores)
    assert (
        scores[None] < 0.1
        and scores[103] < 0.1
        and scores[102] > 0.9
        and 0 < scores[100] == scores[101] < 1
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = train_classifier(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_quality(make_documents(spark, [(1, "text")]), model).first().score == 0.5
    )
    assert score_quality(make_documents(spark, []), model).collect() == []
