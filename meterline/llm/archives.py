"""Shared ARC and WARC helpers for streaming records and parsing their HTTP response blocks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.llm.batches import records_to_batches, iter_rows

# A record must fit in a single Spark value.
MAX_BLOCK_BYTES = 2**31 - 2**20
BLOCK_FIELDS = (
    "http_head binary, payload binary, payload_bytes long, payload_digest string, "
    "head_digest string, block_digest string, payload_key binary"
)

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


def read_records(
    archives: DataFrame,
    parse: Callable[[BinaryIO], Iterator[dict[str, Any]]],
    fields: str,
    include_payloads: bool = True,
) -> DataFrame:
    """Parse plain or gzipped files into rows of ``path``, ``offset``, ``problem`` and ``fields``.

    A task holds one raw file in memory and decompresses it record by record. Offsets are in
    uncompressed bytes. Null or empty files produce no records. A corrupt or truncated gzip file
    produces its readable records, followed by a row with ``problem`` set to ``bad_gzip``.
    If ``include_payloads`` is false, payloads are dropped within the task.
    """
    full_schema = StructType.fromDDL(
        f"path string, offset long, {fields}, problem string"
    )
    schema = StructType(
        [field for field in full_schema if include_payloads or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for file in iter_rows(batches):
            content = file["content"] or b""
            stream = io.BytesIO(content)
            if content.startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            try:
                for record in parse(stream):
                    yield {"path": file["path"], **record}
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield {"path": file["path"], "problem": "bad_gzip"}

    return archives.select("path", "content").mapInArrow(
        lambda batches: records_to_batches(
            iter_records(batches), arrow_schema, "payload"
        ),
        schema,
    )


def parse_block(block: bytes) -> dict[str, Any]:
    """Split a block into its HTTP header (if any) and payload, and compute their digests.

    Digests are Base32-encoded SHA-1, following web archive convention. Since SHA-1 has known
    collisions, duplicate payloads are identified by ``payload_key``, their SHA-256 hash.
    """
    header_length = (
        _HTTP_HEADER_END.search(block).end() if block.startswith(b"HTTP/") else 0
    )
    payload = block[header_length:]
    return {
        "http_head": block[:header_length],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _sha1_base32(payload),
        "head_digest": _sha1_base32(block[:header_length]),
        "block_digest": _sha1_base32(block),
        "payload_key": hashlib.sha256(payload).digest(),
    }


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
