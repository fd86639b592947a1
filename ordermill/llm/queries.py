"""Predefined queries on the text tables. Each takes a session and a data directory, and reads its tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size

from ordermill.llm.columns import text_or_empty
from ordermill.llm.decontamination import flag_contamination
from ordermill.llm.exact_dedup import find_exact_duplicates
from ordermill.llm.jaccard_join import find_near_duplicates
from ordermill.llm.line_dedup import remove_duplicate_runs
from ordermill.llm.packing import pack_pieces
from ordermill.llm.partenum import SimilarityConfig
from ordermill.llm.quality import score_quality, train_classifier
from ordermill.llm.sharding import assign_shards
from ordermill.llm.style_tree import extract_main_text
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.tokenization import TokenizerConfig, tokenize_into_pieces
from ordermill.llm.vocabularies import read_word_pieces, tokenizer_file
from ordermill.llm.warc import write_archive
from ordermill.sources.scratch import create_work_folder

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 4096
NUM_SHARDS = 40
RECORD_FRAME_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_encoding() -> TokenizerConfig:
    return TokenizerConfig(tokenizer_file("word_bpe_49k.json"), end_id=1)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisits, and read the record metadata back via the index."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"), create_work_folder(spark, "warc")
    )
    records_df = archive.records(archive.index())
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three lines, or of 200 characters, that already occurred earlier in the corpus."""
    return remove_duplicate_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match 80 characters of a benchmark item within five edits, and locate the matches."""
    flagged_df = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position and token id checksum."""
    pieces_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), training_encoding(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a classifier trained without the held-out labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs_df,
        train_classifier(
            docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
        ),
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, marking the longest original as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), rank=-length(text_or_empty())
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedily matched word pieces, using a public 32,000-piece vocabulary."""
    vocabulary = read_word_pieces(tokenizer_file("piece_bpe_32k.model"))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count, returning each one's position, record size and checksum."""
    payload = text_or_empty().cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(payload).cast("long") + RECORD_FRAME_BYTES).alias("size"),
        crc32(payload).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records_df, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )
