"""Encode and decode WARC 1.1 records. Each is a separate gzip member, so it can be read from its byte range alone."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

from ordermill.errors import InvalidInputError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A decoded WARC record. A revisit has no payload; its size and digest describe the payload it refers to."""

    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page: Page, payload: bytes, digest: str, warc_date: str, original: Page | None
) -> bytes:
    """Encode a response record, or a revisit record if an `original` page with the same payload is given."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def decode_record(member: bytes, expected_digest: str) -> Record:
    """Decode one record. Raises `InvalidInputError` if it is corrupt or its payload digest does not match."""
    try:
        warc_header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
        fields = _fields(warc_header)
        http_header, _, payload = body[: int(fields["content-length"])].partition(
            _BLANK_LINE
        )
        if fields["warc-type"] == "revisit":
            refers_to = (
                int(fields["refers-to-page-id"])
                if "refers-to-page-id" in fields
                else None
            )
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            record = Record(
                "revisit",
                refers_to,
                int(_fields(http_header)["content-length"]),
                digest,
                None,
            )
        else:
            record = Record(
                fields["warc-type"],
                None,
                len(payload),
                compute_digest(payload),
                payload,
            )
    except (zlib.error, KeyError, ValueError) as error:
        raise InvalidInputError(
            f"the record of payload {expected_digest} is damaged: {error!r}"
        ) from error
    if record.payload_digest != expected_digest:
        raise InvalidInputError(
            f"the index promises payload {expected_digest}, but the record has {record.payload_digest}"
        )
    return record


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _target_uri(page: Page) -> str:
    """Percent-encode the page's URL, so that a line break in it cannot terminate the header."""
    return quote(page.url or "about:blank", safe=string.punctuation)


def _record_id(page: Page, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page.url} {page.page_id} {digest} {warc_date}').urn}>"
