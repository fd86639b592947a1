"""Load and parse the stores' CSV order exports.

Spark's CSV reader maps fields by position and does not number records, but each export has its own column order
and line items must stay in sequence. Files are therefore loaded whole, one per row, and split into records and
fields with column expressions. The same code handles a folder, a stream, and a Parquet table of packed files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from ordermill import schemas
from ordermill.concurrency import ensure_min_partitions
from ordermill.functions.arrays import nested_literal
from ordermill.functions.numbers import parse_as
from ordermill.functions.order_fields import DEFAULT_STORE_PATTERN, store_from_file_name
from ordermill.sources.folders import InputFolder
from ordermill.sources.tables import STREAM_OPTIONS, read_table, stream_table

REQUIRED_COLUMNS = ("name", "created_at", "currency")

_CSV_SUFFIX = ".csv"

# A quote starts a quoted section only at the beginning of a field; anywhere else it is a literal character. Possessive
# quantifiers never backtrack, so matching takes linear time and constant stack space on fields of any length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"?+'
_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"
_RECORD_PATTERN = rf'((?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def load_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Load one row per file, regardless of name or size, from an export folder or `.parquet` table of packed files."""
    if location.endswith(".parquet"):
        return ensure_min_partitions(read_table(spark, location, schemas.EXPORT_FILES))
    return InputFolder(spark, location, _CSV_SUFFIX, _to_text_files).load()


def watch_export_files(spark: SparkSession, location: str) -> DataFrame | InputFolder:
    """Return a streaming source for `load_export_files` rows. Each file is emitted once, and again if it changes."""
    if location.endswith(".parquet"):
        packed_df = stream_table(spark, location, schemas.EXPORT_FILES)
        return packed_df.repartition(spark.sparkContext.defaultParallelism, "file_name")
    return InputFolder(spark, location, _CSV_SUFFIX, _to_text_files)


def is_csv_file() -> Column:
    return col("file_name").endswith(_CSV_SUFFIX)


def inspect_export_files(
    files: DataFrame, store_pattern: str = DEFAULT_STORE_PATTERN
) -> DataFrame:
    """Return each file's validation status, with counts of records and missing columns for importable files."""
    is_importable = col("problem").isNull()
    valid_count = size(
        F.filter("records", lambda record: size(_split_fields(record)) == col("width"))
    )
    return (
        _parse_file_headers(ensure_min_partitions(files), store_pattern)
        .withColumn("good_records", when(is_importable, valid_count).cast("long"))
        .select(
            "file_name",
            "store",
            coalesce("problem", lit("ok")).alias("status"),
            "good_records",
            (size("records") - col("good_records")).alias("bad_records"),
            when(
                is_importable, size(F.filter("places", lambda index: index < 0))
            ).alias("absent_columns"),
        )
    )


def parse_export_files(
    files: DataFrame, store_pattern: str = DEFAULT_STORE_PATTERN
) -> DataFrame:
    """Parse files into one row per data record, with typed export columns, plus one row per skipped file.

    Skipped files and records with the wrong field count have a `reason`. Split the result with `accepted_records` and
    `rejected_records`; materialise it first, so that the files are parsed only once.
    """
    # Give each skipped file a single null record so that it still produces a row.
    records = when(col("problem").isNull(), col("records")).otherwise(
        array(lit(None).cast("string"))
    )
    records_df = _parse_file_headers(files, store_pattern).select(
        "file_name",
        "landed_at",
        "store",
        "problem",
        "width",
        "places",
        posexplode(records).alias("index", "record"),
    )
    # Repartition before parsing fields to avoid skew, since one file may hold a large share of all records.
    records_df = records_df.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    has_valid_width = size("fields") == col("width")
    aligned_df = records_df.withColumn("fields", _split_fields(col("record"))).select(
        "file_name",
        when(col("problem").isNull(), col("index") + 1).cast("long").alias("row_no"),
        "landed_at",
        "store",
        coalesce("problem", when(~has_valid_width, "wrong_field_count")).alias(
            "reason"
        ),
        when(~has_valid_width, col("record")).alias("record"),
        when(
            has_valid_width,
            transform("places", lambda index: _unquote_field(get("fields", index))),
        ).alias("cells"),
    )
    cells = col("cells")
    typed_columns = {
        field.name: parse_as(cells[i], field.dataType)
        for i, field in enumerate(schemas.EXPORT_FIELDS)
    }
    return aligned_df.withColumns(typed_columns).drop("cells")


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).drop("reason", "record")


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return skipped files (with a null `row_no`) and rejected records (with their raw text)."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "row_no", "reason", "record"
    )


def _to_text_files(files: DataFrame) -> DataFrame:
    """Decode file contents as text. Deleted files are ignored, so deleting a file does not delete its orders."""
    return files.filter(isnotnull("content")).select(
        col("path").alias("file_name"),
        col("modified_at").alias("landed_at"),
        col("content").cast("string").alias("content"),
    )


def _parse_file_headers(files: DataFrame, store_pattern: str) -> DataFrame:
    """Return each file's data records, header field count, export column positions and validation error, if any."""
    text = ltrim("content", lit(_BYTE_ORDER_MARK))
    header = transform(
        _split_fields(replace(lower(get("records", 0)), lit(" "), lit("_"))),
        _unquote_field,
    )
    has_missing_column = (
        size(
            array_except(
                nested_literal(REQUIRED_COLUMNS, "array<string>"), col("header")
            )
        )
        > 0
    )
    rejection_reason = (
        when(~is_csv_file(), "not_csv")
        .when(col("store").isNull(), "no_store")
        .when(col("header").isNull(), "empty")
        .when(has_missing_column, "missing_column")
    )
    column_positions = transform(
        nested_literal(schemas.EXPORT_FIELDS.names, "array<string>"),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    return (
        files.select(
            "file_name",
            "landed_at",
            store_from_file_name(store_pattern).alias("store"),
            when(is_csv_file(), regexp_extract_all(text, lit(_RECORD_PATTERN))).alias(
                "records"
            ),
        )
        .withColumn("header", header)
        .select(
            "file_name",
            "landed_at",
            "store",
            rejection_reason.alias("problem"),
            size("header").alias("width"),
            column_positions.alias("places"),
            F.slice("records", 2, size("records")).alias("records"),
        )
    )


def _split_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_PATTERN)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    """Remove CSV quoting from a field, returning null if it is empty."""
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})', 1)
    unquoted = concat(
        replace(quoted_text, lit('""'), lit('"')),
        regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", ""),
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
