"""Serialize and parse WARC 1.1 warcinfo, response and revisit records."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Non-alphanumeric characters allowed unescaped in a URI.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;=-._~"


class Capture(NamedTuple):
    """The key that identifies a page's record. ``sha1`` is the digest of its full payload."""

    page_id: int | None
    url: str | None
    sha1: bytes

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url or "about:blank", safe=_URI_SAFE_CHARS)

    @property
    def record_id(self) -> str:
        """An id that is deterministic across tasks and retries, so a revisit can reference its response without reading it."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.page_id, self.url, self.sha1.hex()))).urn}>"


class Record(NamedTuple):
    """A parsed record. ``payload_bytes`` and ``payload_digest`` describe the full payload, which a revisit omits."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        _WARC_VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def format_warcinfo(first_capture: Capture, date: str) -> bytes:
    """Serialize the warcinfo record that starts a file, deriving its id from the file's first capture."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, first_capture.record_id).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        headers, b"software: thermogate\r\nformat: WARC File Format 1.1\r\n"
    )


def format_capture(
    capture: Capture, date: str, payload: bytes, original: Capture | None
) -> bytes:
    """Serialize a response record or, if ``original`` is given, a revisit record that omits the payload."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{_base32(capture.sha1)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = original.record_id
        headers["WARC-Refers-To-Target-URI"] = original.uri
        headers["WARC-Refers-To-Date"] = date
    return _format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _parse_headers(data: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """Return the first line, the headers keyed by lowercase name, and the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    first_line, *lines = data[start:end].decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return first_line, headers, end + len(_BLANK_LINE)


def parse_captures(data: bytes) -> Iterator[Record]:
    """Yield responses and revisits from complete records. Raise ``ValueError`` on invalid framing or a digest mismatch."""
    position = 0
    while position < len(data):
        version, headers, start = _parse_headers(data, position)
        end = start + int(headers["content-length"])
        position = end + len(_BLANK_LINE)
        if not version.startswith("WARC/") or data[end:position] != _BLANK_LINE:
            raise ValueError("broken WARC record")
        record_type = headers["warc-type"]
        page_id = headers.get("warc-page-id")
        if record_type not in (RESPONSE, REVISIT):
            continue
        _, http_headers, start = _parse_headers(data, start)
        payload = data[start:end] if record_type == RESPONSE else None
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if (
            record_type == RESPONSE
            and _base32(hashlib.sha1(payload).digest()) != digest
        ):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
        yield Record(
            record_id=headers["warc-record-id"],
            record_type=record_type,
            page_id=page_id and int(page_id),
            url=headers["warc-target-uri"],
            payload_bytes=(
                len(payload)
                if record_type == RESPONSE
                else int(http_headers["content-length"])
            ),
            payload_digest=digest,
            refers_to_record=headers.get("warc-refers-to"),
            payload=payload,
        )
