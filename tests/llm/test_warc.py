import base64
import gzip
import hashlib
from collections import Counter

import pytest

from ordermill.errors import InvalidInputError
from ordermill.llm import queries
from ordermill.llm.warc import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    coalesce_reads,
    write_archive,
)
from ordermill.llm.warc_records import (
    Page,
    decode_record,
    compute_digest,
    encode_record,
)
from tests.llm.corpus import (
    row_multiset,
    read_table_rows,
    very_long_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_query_returns_record_metadata_for_each_page(spark, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_rows(data_dir, "pages")
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    result = queries.warc_round_trip(spark, data_dir)
    assert row_multiset(result, *result.columns[:5]) == Counter(expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages: one payload mimics a record boundary, and one URL attempts header injection.
    rows = [
        (1, "http://a.test/1", "<p>é</p>"),
        (5, "http://a.test/x\r\nWARC-Type: revisit", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        *[(2, "http://a.test/2", "\r\n\r\nWARC/1.1\r\n\x00")] * 2,
        (3, "http://b.test/3", None),
        (4, "http://b.test/4", ""),
        (6, "http://b.test/6", very_long_text()),
    ]
    archive_dir = tmp_path / "an archive"
    archive = write_archive(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(archive_dir),
        min_revisit_bytes=1,
    )
    index = archive.index()
    assert row_multiset(archive.pages(index), "*") == Counter(
        (page_id, url, html or "") for page_id, url, html in rows
    )
    revisits = archive.records(index).filter("record_type = 'revisit'")
    revisit_rows = row_multiset(
        revisits, "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert revisit_rows == {(1, 5, 9, None): 1, (None, 5, 9, None): 1}
    assert row_multiset(archive.pages(index.filter("page_id = 1")), "html") == {
        ("<p>é</p>",): 1
    }

    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (archive_dir / "records").iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)
        and decompressed.count("<p>é</p>".encode()) == 1
    )
    with pytest.raises(InvalidInputError, match="already"):
        write_archive(spark.createDataFrame(rows[:1], PAGES_SCHEMA), str(archive_dir))


def test_coalesces_nearby_records_into_one_read():
    locations = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 20 + MAX_GAP_BYTES, 10),
        ("a", 31 + 2 * MAX_GAP_BYTES, 10),
    ]
    locations += [("b", 0, MAX_READ_BYTES), ("b", MAX_READ_BYTES, 5)]
    entries = [
        dict(zip(("file", "offset", "length"), location)) for location in locations
    ]
    assert [len(group) for group in coalesce_reads(entries)] == [3, 1, 1, 1]


def test_rejects_truncated_record_and_digest_mismatch():
    member = encode_record(
        Page(1, None), b"text", compute_digest(b"text"), "2020-01-01T00:00:00Z", None
    )
    with pytest.raises(InvalidInputError, match="damaged"):
        decode_record(member[:-9], compute_digest(b"text"))
    with pytest.raises(InvalidInputError, match="promises"):
        decode_record(member, compute_digest(b"other"))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert archive.records(archive.index()).count() == 0
