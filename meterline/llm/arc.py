"""Read ARC files, the web archive format that preceded WARC.

A file starts with a version block that defines the format of subsequent header lines. Each record
consists of a header line, a content block of the declared length, and a line break.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import Any, BinaryIO

from pyspark.sql import DataFrame

from meterline.llm.archives import (
    BLOCK_FIELDS,
    MAX_BLOCK_BYTES,
    parse_block,
    read_records,
)

VERSION_BLOCK_PREFIX = "filedesc:"

# Old crawlers left spaces in URLs and media types, so the match relies on the fixed-format fields.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>.+?) (?P<ip>[^ ]{1,45}) (?P<date>[0-9]{14}) (?P<media_type>.{0,255}?) "
)
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,10})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + r"(?:[0-9]+|-) [^ ]+ [^ ]+ [0-9]+ [^ ]+ "
        + _LENGTH_PATTERN
    ),
}
_FIELDS = (
    "version int, url string, ip string, fetched_at timestamp_ntz, media_type string"
)


def read_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse records from version 1 or 2 ARC files, given as ``path`` and ``content`` columns.

    Returns the columns from ``read_records`` and ``parse_block``, plus ``version``, ``url``,
    ``ip``, ``fetched_at`` and ``media_type``. Files may be concatenated, even across versions.

    A malformed record produces one row with ``problem`` set to ``bad_header``, ``bad_length``
    or ``bad_version``, and parsing resumes at the next header line.
    """
    return read_records(
        archives, _parse_records, f"{_FIELDS}, {BLOCK_FIELDS}", payloads
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    version, is_resyncing = 1, False
    while line := stream.readline():
        if not line.strip():
            continue
        header_end = stream.tell()
        record = _parse_record(line.decode(errors="backslashreplace"), stream, version)
        is_malformed = "problem" in record
        if not (is_malformed and is_resyncing):
            yield {"offset": header_end - len(line), **record}
        if is_malformed:
            stream.seek(header_end)
        version = record.get("version", version)
        is_resyncing = is_malformed


def _parse_record(line: str, stream: BinaryIO, version: int) -> dict[str, Any]:
    # A version block's header is parsed before the version is known; the v1 pattern matches both.
    is_version_block = line.startswith(VERSION_BLOCK_PREFIX)
    header = _HEADER_PATTERNS[1 if is_version_block else version].fullmatch(line)
    if not header or not (fetched_at := _parse_timestamp(header["date"])):
        return {"problem": "bad_header"}
    length = int(header["length"])
    block = stream.read(min(length, MAX_BLOCK_BYTES))
    # Writers disagree on whether the blank line after a version block is part of its length.
    if len(block) < length or not (is_version_block or stream.read(1) in b"\n"):
        return {"url": header["url"], "problem": "bad_length"}
    if is_version_block:
        version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
        if not version:
            return {"url": header["url"], "problem": "bad_version"}
    return {
        "version": version,
        "url": header["url"],
        "ip": header["ip"],
        "fetched_at": fetched_at,
        "media_type": "text/plain" if is_version_block else header["media_type"],
        **parse_block(block),
    }


def _parse_timestamp(digits: str) -> datetime | None:
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None
