"""Serialise and parse individual WARC 1.1 (ISO 28500) records.

Every header is derived from the page, so the same page always produces the same bytes. Two extension fields store
the page id and the id of the page that a revisit refers to.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents don't match its digests, lengths or manifest."""


class Capture(NamedTuple):
    """Identifies a page in the archive. ``key`` is unique per record."""

    page_id: int | None
    url: str | None
    key: str

    @property
    def target_uri(self) -> str:
        """The URL with everything but printable ASCII percent-encoded to prevent header injection."""
        return quote(self.url or f"urn:page:{self.page_id}", safe=string.punctuation)


class PageRecord(NamedTuple):
    """A parsed response or revisit record. A revisit has the length and digest of a payload stored elsewhere."""

    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def digest(content: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def _record_id(key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"


def _build_record(
    record_type: str, key: str, date: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        **fields,
    }
    fields |= {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        file_name,
        date,
        fields,
        b"software: greffe\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a payload-free revisit record if an ``original`` with the same payload is given."""
    block = _HTTP_HEAD % len(payload)
    fields = {
        "WARC-Target-URI": page.target_uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_record("response", page.key, date, fields, block + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.key),
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_record("revisit", page.key, date, fields, block)


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def read_records(stream: BinaryIO) -> Iterator[PageRecord]:
    """Yield the page records of an uncompressed archive, validating each against its digests."""
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip():
            lines.append(line)
        fields = _parse_header_fields(lines)
        block = stream.read(int(fields.get("content-length", 0)))
        is_well_formed = (
            version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if not is_well_formed or digest(block) != fields.get("warc-block-digest"):
            raise CorruptArchiveError(f"damaged record {fields.get('warc-record-id')}")
        if fields["warc-type"] == "warcinfo":
            continue
        header, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["warc-type"] == "response"
        if is_response and digest(payload) != fields["warc-payload-digest"]:
            raise CorruptArchiveError(
                f"wrong payload digest in record {fields['warc-record-id']}"
            )
        page_id = fields.get("warc-page-id")
        refers_to = fields.get("warc-refers-to-page-id")
        yield PageRecord(
            page_id=page_id and int(page_id),
            url=fields["warc-target-uri"],
            record_type=fields["warc-type"],
            payload_bytes=(
                len(payload)
                if is_response
                else int(_parse_header_fields(header.splitlines())["content-length"])
            ),
            payload_digest=fields["warc-payload-digest"].removeprefix("sha1:"),
            refers_to=refers_to and int(refers_to),
            payload=payload if is_response else None,
        )
