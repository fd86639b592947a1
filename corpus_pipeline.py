"""Turn raw documents into packed training sequences: filter by quality, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output and the input directory, which contains the `labels` and
`benchmark` tables. Every stage returns an empty table for empty input and processes texts of any length without
truncation. All stages except the last preserve the input columns, regardless of their names.

    spark-submit corpus_pipeline.py TABLES OUTPUT --shards 40
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from ordermill.llm.columns import WHITESPACE, unwrap_row, wrap_row
from ordermill.llm.decontamination import drop_leaks
from ordermill.llm.jaccard_join import drop_near_duplicates
from ordermill.llm.line_dedup import remove_duplicate_runs
from ordermill.llm.packing import assemble_sequences, pack_pieces
from ordermill.llm.partenum import SimilarityConfig
from ordermill.llm.quality import score_quality, train_classifier
from ordermill.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    NUM_SHARDS,
    is_held_out,
    read_table,
    training_encoding,
)
from ordermill.llm.sharding import assign_shards, write_shards
from ordermill.llm.tokenization import tokenize_into_pieces
from ordermill.session import get_session
from ordermill.sources.scratch import materialise, scratch_scope, create_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Rows are scored on text only, with null treated as empty."""
    model = train_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return unwrap_row(
        score_quality(docs.select(wrap_row(), "text"), model).filter(
            col("score") >= MIN_QUALITY
        )
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, update `n_chars`, and drop documents that become blank as a result.

    Rows with no removed lines, including those with null or empty text, are returned unchanged.
    """
    deduped_df = remove_duplicate_runs(docs.select(wrap_row(), "doc_id", "text"))
    is_unchanged = col("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | col("text").rlike(f"[^{WHITESPACE}]")
    )
    return unwrap_row(filtered_df.withColumn("n_chars", n_chars), "text", "n_chars")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with no words or a null id are kept. Rows sharing an id count as one document and are kept or dropped together.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with the benchmark. Only the text is checked; null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and its position in a sequence.

    Each input row is treated as a separate document, and null text as empty.
    """
    pieces = tokenize_into_pieces(docs, training_encoding(), SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage writes its output to shared storage for the next stage to read.

    A stage's intermediate tables are released as soon as its output is written, so they do not accumulate.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = create_work_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shuffled sequences as Parquet shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument("--shards", type=int, default=NUM_SHARDS)
    parser.add_argument("--seed", type=int, default=0)
    args = parser.parse_args(arguments)
    sequences = materialise(
        assemble_sequences(run(get_session("corpus pipeline"), args.tables))
    )
    write_shards(
        assign_shards(sequences, args.shards, args.seed, order_by=["sequence_id"]),
        args.output,
    )


if __name__ == "__main__":
    main()
