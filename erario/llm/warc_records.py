"""Serialize, parse and validate individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_REQUIRING_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 64 << 20
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_FIELD_NAME_PATTERN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,19}")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)


class InvalidRecord(ValueError):
    """Raised when a record fails validation. The message is a short error code."""


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, and the content block without its HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def serialize(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize ``headers`` and ``block`` as a record, skipping ``None`` values and adding ``Content-Length``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def parse(content: bytes) -> Record:
    """Parse ``content`` as exactly one record, validating its headers, length and digests."""
    raw_header, separator, rest = content.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_header.decode(errors="replace"))
    if not separator or not all(headers.get(name) for name in _MANDATORY_FIELDS):
        raise InvalidRecord("missing_header")
    record_type = headers["warc-type"]
    length = headers["content-length"]
    if (
        record_type in _TYPES_REQUIRING_TARGET
        and "warc-target-uri" not in headers
        or record_type == "revisit"
        and "warc-profile" not in headers
    ):
        raise InvalidRecord("missing_header")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise InvalidRecord("bad_date")
    if not _LENGTH_PATTERN.fullmatch(length) or rest[int(length) :] != _BLANK_LINE:
        raise InvalidRecord("bad_length")

    payload = block = rest[: int(length)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _check_digest(headers.get("warc-block-digest"), block)
    # Revisit, truncated and segmented records declare the full payload's digest but store only part or none of it.
    if (
        record_type != "revisit"
        and "warc-truncated" not in headers
        and "warc-segment-number" not in headers
    ):
        _check_digest(headers.get("warc-payload-digest"), payload)
    return Record(headers, payload)


def stated_size(opening: bytes) -> int:
    """Return the total size of the record that starts with ``opening``, as declared by its header.

    Returns 0 if the header is invalid, or the maximum header size if it is incomplete.
    """
    raw_header, separator, _ = opening.partition(_BLANK_LINE)
    if not separator:
        return _MAX_HEADER_BYTES
    try:
        length = _parse_header_fields(raw_header.decode(errors="replace")).get(
            "content-length", ""
        )
    except InvalidRecord:
        return 0
    return (
        len(raw_header) + int(length) + 2 * len(_BLANK_LINE)
        if _LENGTH_PATTERN.fullmatch(length)
        else 0
    )


def _parse_header_fields(header_text: str) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(" ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise InvalidRecord("bad_version")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if (
            not colon
            or not _FIELD_NAME_PATTERN.fullmatch(name)
            or name in fields
            and name in _MANDATORY_FIELDS
        ):
            raise InvalidRecord("bad_header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _check_digest(expected_digest: str | None, data: bytes) -> None:
    """Verify ``data`` against a base32 or hex digest. Digests with an unknown algorithm are not checked."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if value.rstrip("=") not in (base32(digest).lower().rstrip("="), digest.hex()):
            raise InvalidRecord("bad_digest")
