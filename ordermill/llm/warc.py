"""WARC archives with indexed random access.

The writer stores each record's file, offset, length, URL and digest in a Parquet index. A reader selects entries with
any DataFrame operation; tasks then sort them and coalesce nearby records into a single range read, so the cost scales
with the selection rather than the size of the archive.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.columns import text_or_empty, integer_divide
from ordermill.llm.salting import salted_aggregate, replicate_by_salt, with_salt
from ordermill.llm.warc_records import (
    Page,
    decode_record,
    compute_digest,
    encode_record,
)
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.scratch import materialise
from ordermill.validation import require

TARGET_FILE_BYTES = 128 << 20
# Skipping a gap costs another request, which is slower than reading this many unwanted bytes.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20

_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)

Row = dict[str, Any]


@dataclass(frozen=True)
class Archive:
    """A directory with `records/*.warc.gz` and `index/`. Only files listed in the index belong to the archive."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Read the index: `page_id`, `url`, `record_type`, `payload_digest`, `file`, `offset`, `length` per record."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, entries: DataFrame) -> DataFrame:
        """Read one record per index entry and verify it against the entry's digest.

        `page_id` and `url` come from the index. The other columns are decoded from the record: `record_type`,
        `refers_to`, `payload_digest`, `payload_bytes` and `payload`, which is null for a revisit.
        """
        records_uri = self.records_address()
        return (
            entries.select(*_INDEX_SCHEMA.names)
            .repartition("file", integer_divide(col("offset"), MAX_READ_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                lambda batches: _read_records(_rows(batches), records_uri),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def pages(self, entries: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `html` for the index entries, resolving revisits to their response records."""
        responses = self.index().where(col("record_type") == "response")
        locations = responses.groupBy("payload_digest").agg(
            F.min(struct("file", "offset", "length")).alias("place")
        )
        salted = with_salt(
            entries.select(*[name for name, _ in _PAGE_FIELDS]), "page_id", "url"
        )
        resolved = salted.join(
            replicate_by_salt(locations, salted, "payload_digest"),
            ["payload_digest", "salt"],
        )
        records = self.records(resolved.select("*", "place.*"))
        return records.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def records_address(self) -> str:
        """Return the records directory as a URI that tasks can open."""
        return HadoopPath(self.spark, self.folder).child("records").arrow_address()


def write_archive(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> Archive:
    """Write one record per page, with its UTF-8 HTML as the payload, and the index. The archive must not exist yet.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
    and the others as revisits, which omit the payload. Rows tied for that id, such as duplicate rows, are all
    responses; a null id sorts lowest. Null HTML becomes an empty payload, and payloads are never truncated. A null URL
    is `about:blank` in the record and stays null in the index. Other columns are ignored. Empty input gives an empty
    index.

    Files are named by partition id and content hash and appear only when complete, so task retries are idempotent.
    """
    archive = Archive(pages.sparkSession, directory)
    archive_path = HadoopPath(archive.spark, directory)
    require(
        not archive_path.child("index").exists(),
        f"{directory} holds an archive already",
    )
    archive_path.child("records").make_folder()
    records_uri = archive.records_address()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            yield _write_warc_file(chain([first_row], rows), records_uri, warc_date)

    sorted_pages = _with_revisit_targets(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "payload"
    )
    sorted_pages.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{directory}/index")
    return archive


def coalesce_reads(entries: Iterable[Row]) -> Iterator[list[Row]]:
    """Group index entries into range reads. The entries must be sorted by file and offset."""
    group, requested_bytes = [], 0
    for entry in entries:
        requested_bytes += entry["length"]
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end(group[-1]) > MAX_GAP_BYTES
            or max(_end(entry) - group[0]["offset"], requested_bytes) > MAX_READ_BYTES
        ):
            yield group
            group, requested_bytes = [], entry["length"]
        group.append(entry)
    if group:
        yield group


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `payload` and, for revisits, the `original` page it refers to."""
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    salted = with_salt(
        payloads.withColumn("content", unhex(sha2("payload", 256))), "page_id", "url"
    )
    payload_stats = salted_aggregate(
        salted.where(length("payload") >= min_revisit_bytes),
        "content",
        copies=(F.sum, lit(1)),
        original=(F.max, struct("page_id", "url")),
    )
    duplicates = materialise(payload_stats.where(col("copies") > 1))
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    ).alias("original")
    return salted.join(duplicates, ["content", "salt"], "left").select(
        "page_id", "url", "payload", original
    )


def _write_warc_file(
    pages: Iterator[Row], records_uri: str, warc_date: str
) -> pa.RecordBatch:
    """Write pages until the file reaches the target size, and return their index entries."""
    fs, directory = FileSystem.from_uri(records_uri)
    temp_path = f"{directory}/{uuid.uuid4().hex}.open"
    entries, content_hash = [], hashlib.sha1()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=MAX_READ_BYTES
    ) as stream:
        for row in pages:
            page, original = Page(row["page_id"], row["url"]), row["original"] and Page(
                **row["original"]
            )
            digest = compute_digest(row["payload"])
            member = encode_record(page, row["payload"], digest, warc_date, original)
            entry = {
                "record_type": "revisit" if original else "response",
                "payload_digest": digest,
            }
            entries.append(
                {
                    **page._asdict(),
                    **entry,
                    "offset": stream.tell(),
                    "length": len(member),
                }
            )
            stream.write(member)
            content_hash.update(member)
            if stream.tell() >= TARGET_FILE_BYTES:
                break
    file_name = (
        f"{TaskContext.get().partitionId():05d}-{content_hash.hexdigest()}.warc.gz"
    )
    fs.move(temp_path, f"{directory}/{file_name}")
    return pa.RecordBatch.from_pylist(
        [{**entry, "file": file_name} for entry in entries], _INDEX_SCHEMA
    )


def _read_records(entries: Iterator[Row], records_uri: str) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(records_uri)
    for group in coalesce_reads(entries):
        start = group[0]["offset"]
        with fs.open_input_file(f"{directory}/{group[0]['file']}") as file:
            buffer = file.read_at(_end(group[-1]) - start, start)
        records = (
            decode_record(
                buffer[e["offset"] - start : _end(e) - start], e["payload_digest"]
            )
            for e in group
        )
        yield pa.RecordBatch.from_pylist(
            [entry | record._asdict() for entry, record in zip(group, records)],
            _RECORD_SCHEMA,
        )


def _end(entry: Row) -> int:
    return entry["offset"] + entry["length"]


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
