"""Serialize and parse WARC 1.1 records (ISO 28500), with deterministic headers and digests verified on read."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_DOUBLE_CRLF = b"\r\n\r\n"

RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long,
    payload_digest string"""


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None = None,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` identifies the page that stores the payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    digest = _sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _build_target_uri(
                original["page_id"], original["url"]
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(_WARC_VERSION, fields) + block + _DOUBLE_CRLF


def parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield a tuple matching ``RECORD_SCHEMA`` for each record. Raises ``ValueError`` on a digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != _WARC_VERSION.encode():
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = _parse_header_fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        http_header, _, payload = block.partition(_DOUBLE_CRLF)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        is_revisit = fields["WARC-Type"] == "revisit"
        digests_match = fields[
            "WARC-Block-Digest"
        ] == f"sha1:{_sha1_base32(block)}" and (
            is_revisit or digest == _sha1_base32(payload)
        )
        if not digests_match or stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
        metadata = (
            int(fields["Page-ID"]),
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
        )
        if is_revisit:
            payload_length = int(
                _parse_header_fields(http_header.splitlines()[1:])["Content-Length"]
            )
            yield *metadata, int(
                fields["Refers-To-Page-ID"]
            ), None, payload_length, digest
        else:
            yield *metadata, None, payload, len(payload), digest


def _format_header(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _DOUBLE_CRLF
    )


def _parse_header_fields(lines) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL to prevent header injection through line breaks. Fall back to a URN if it is missing."""
    return quote(url, _URI_SAFE_CHARS) if url else f"urn:page:{page_id}"


def _build_record_id(page_id: int, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{payload_digest}').urn}>"
