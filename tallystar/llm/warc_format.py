"""Serialize and parse WARC 1.1 records. Each is a separate, independently readable gzip member."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
FILE_INFO = "warcinfo"

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# ASCII punctuation that is not percent-encoded in a target URI.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(date: str, shard: int, file_index: int) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    headers = {"Content-Type": "application/warc-fields"}
    block = b"software: tallystar\r\nformat: WARC File Format 1.1\r\n"
    return _record(
        FILE_INFO, _record_id("file", date, shard, file_index), date, headers, block
    )


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    copy_index: int,
) -> bytes:
    """Build a response record, or a revisit if `original_id` names a page with the same payload.

    Headers and digests depend only on the arguments. `copy_index` distinguishes the records of rows
    with the same id and payload; revisits refer to copy 0.
    """
    digest = sha1_base32(payload)
    headers = {
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = _format_headers("HTTP/1.1 200 OK", http_headers)
    record_id = _record_id(date, page_id, digest, copy_index)
    if original_id is None:
        return _record(RESPONSE, record_id, date, headers, http_head + payload)
    headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    headers["WARC-Truncated"] = "length"
    headers["WARC-Refers-To"] = _record_id(date, original_id, digest, 0)
    headers["Refers-To-Page-ID"] = original_id
    return _record(REVISIT, record_id, date, headers, http_head)


def read_pages(compressed_file: BinaryIO) -> Iterator[dict]:
    """Yield a file's responses and revisits. Raises `ValueError` on a length or digest mismatch."""
    with gzip.open(compressed_file) as stream:
        while first_line := stream.readline():
            if first_line.rstrip() != _VERSION.encode():
                raise ValueError(f"Expected a WARC record, found {first_line[:40]!r}.")
            headers = _parse_headers(
                iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            )
            block = stream.read(int(headers["Content-Length"]))
            _verify_digest(headers, "WARC-Block-Digest", block)
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(
                    f"Record {headers['WARC-Record-ID']} has the wrong length."
                )
            if headers["WARC-Type"] != FILE_INFO:
                yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_head, _, payload = block.partition(b"\r\n\r\n")
    if headers["WARC-Type"] == RESPONSE:
        _verify_digest(headers, "WARC-Payload-Digest", payload)
    page_id = headers.get("Page-ID")
    original_id = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": original_id and int(original_id),
        "payload_bytes": int(
            _parse_headers(http_head.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if headers["WARC-Type"] == RESPONSE else None,
    }


def _record(
    record_type: str, record_id: str, date: str, headers: Mapping, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    fields |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers(_VERSION, fields) + block + b"\r\n\r\n", 6, mtime=0
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _format_headers(first_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_headers(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _verify_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    if headers[header_name] != f"sha1:{sha1_base32(data)}":
        raise ValueError(f"Record {headers['WARC-Record-ID']} fails its {header_name}.")
