import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from ordermill.llm.queries import read_table
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.scratch import materialise
from tests.llm.corpus import row_multiset, read_table_rows, with_clashing_columns


def test_each_stage_removes_its_target_document(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    high_quality_docs = docs.join(
        read_table(spark, small_dir, "labels").filter("quality = 1"), "doc_id"
    ).orderBy("doc_id")
    rng = random.Random(1)
    words = " ".join(row.text for row in high_quality_docs.collect()).split()

    def sample_text(count: int) -> str:
        return " ".join(rng.choices(words, k=count))

    # Synthetic documents: low-quality text, duplicates and a benchmark leak, plus clean and edge-case rows.
    story = sample_text(300)
    shared_passage = sample_text(60)
    unique_text = sample_text(80)
    injected_texts = {
        -20: f"{story}\n{shared_passage}",
        -19: "$$$ ".join(sample_text(99).split()),
        -18: f"{unique_text}\n{shared_passage}",
        -17: f"{story}\n{shared_passage}",
        -16: f"{story} {shared_passage} more",
        -15: f"{sample_text(50)} {read_table_rows(small_dir, 'benchmark')[0]['text']} {sample_text(50)}",
        -14: sample_text(400_000),
        -13: "",
        -12: None,
        None: sample_text(40),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in injected_texts.items()
    ]
    docs = with_clashing_columns(
        docs.unionByName(spark.createDataFrame([*rows, rows[0]], docs.schema))
    )
    expected = Counter([(-20,), *zip(injected_texts)])
    for (_, stage), removed_id in zip(corpus_pipeline.STAGES, [-19, -17, -16, -15]):
        input_docs = docs
        docs = materialise(stage(spark, docs, small_dir))
        del expected[removed_id,]
        assert docs.dtypes == input_docs.dtypes
        assert (
            row_multiset(docs.filter("doc_id < 0 OR doc_id IS NULL"), "doc_id")
            == expected
        )
    assert row_multiset(
        docs.filter("doc_id = -18"), "text", "n_chars", "removed_lines"
    ) == {(unique_text, len(unique_text), "theirs"): 1}
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert row_multiset(packed.filter("piece = 0"), "doc_id") == row_multiset(
        docs, "doc_id"
    )


def test_all_stages_handle_empty_input(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").filter(lit(False))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, small_dir))
        assert docs.isEmpty()


def test_run_keeps_results_and_deletes_scratch_tables(spark, small_dir, monkeypatch):
    scratch_files = []

    def drop_all_rows(spark, docs, sf_dir):
        assert not any(HadoopPath(spark, path).exists() for path in scratch_files)
        scratch_df = materialise(docs)
        scratch_files.extend(scratch_df.inputFiles())
        return scratch_df.filter(lit(False))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_all_rows), ("second", drop_all_rows)]
    )
    result = corpus_pipeline.run(spark, small_dir)
    assert scratch_files and not any(
        HadoopPath(spark, path).exists() for path in scratch_files
    )
    assert (
        result.collect() == []
        and result.dtypes == read_table(spark, small_dir, "documents").dtypes
    )


def test_pipeline_packs_most_documents_and_filters_low_quality(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, f"{tmp_path}/shards", "--shards", "3"])
    sequences = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {row.shard for row in sequences} == {0, 1, 2} and max(
        len(row.ids) for row in sequences
    ) == 4 * 4096
    packed_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    assert len(packed_ids) > 0.6 * len(read_table_rows(small_dir, "documents"))
    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(small_dir, "labels")
        if row["quality"] == 0
    }
    assert len(packed_ids & low_quality_ids) <= 0.1 * len(low_quality_ids)
