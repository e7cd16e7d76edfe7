"""Convert ARC archives to WARC 1.1 files and read WARC files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    translate,
    when,
)

from meterline.llm.arc import VERSION_BLOCK_PREFIX, read_arc
from meterline.llm.archives import (
    BLOCK_FIELDS,
    MAX_BLOCK_BYTES,
    parse_block,
    read_records,
)
from meterline.llm.binary_files import write_gzip_members
from meterline.operators.lookup import LookupTable
from meterline.sources.folders import Folder
from meterline.sources.scratch import materialize_as_table, temporary_folder

ARCHIVES, PROBLEMS = "archives", "problems"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


def convert_arc(
    archives: DataFrame,
    path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Convert ARC files (``path`` and ``content`` columns) to WARC files in a new folder.

    A version block becomes a ``warcinfo`` record, an HTTP exchange a ``response`` and anything else
    a ``resource``. Record IDs are derived from the source record, so they are stable across runs.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the highest ``precedence`` keeps the payload and the others become ``revisit`` records.
    ``precedence`` is an expression over the columns of ``read_arc``, with nulls ranked lowest. By
    default, the earliest response is kept.

    The files are parsed twice, first for digests only, and only duplicate payloads are looked up.
    Output is written to ``archives`` as ``.warc.gz`` files with one gzip member per record.
    Corrupt records are listed in the Parquet table ``problems``. Null and empty files produce no
    records, and other input columns are ignored.
    """
    spark = archives.sparkSession
    if precedence is None:
        precedence = lit("1970-01-01").cast("timestamp_ntz") - col("fetched_at")
    with Folder(spark, path).creating() as staging_dir, temporary_folder(
        spark, "arc"
    ) as temp_dir:
        ranked = read_arc(archives, payloads=False).withColumn("precedence", precedence)
        unused_cols = ["http_head", "payload_digest", "head_digest", "block_digest"]
        digests = materialize_as_table(
            _with_warc_metadata(ranked).drop(*unused_cols), temp_dir
        )
        corrupt_records = digests.filter(isnotnull("problem")).select(
            "path", "offset", "url", "problem"
        )
        corrupt_records.write.parquet((staging_dir / PROBLEMS).path)

        originals = _build_originals_lookup(
            digests.filter(col("payload_bytes") >= min_revisit_bytes)
        )
        records = _with_warc_metadata(read_arc(archives)).filter(isnull("problem"))
        joined = originals.attach(records, keep_unmatched=True)
        write_gzip_members(
            joined.select(_serialize_warc_record()), staging_dir / ARCHIVES, ".warc.gz"
        )


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse WARC files (``path`` and ``content`` columns) into one row per record.

    Returns the columns of ``read_records`` and ``parse_block``, plus a ``headers`` map with
    lowercase keys. If a block does not match its declared SHA-1, ``problem`` is set to
    ``bad_digest``. After a ``bad_header`` or ``bad_length``, parsing resumes at the next record.
    """
    fields = f"headers map<string, string>, {BLOCK_FIELDS}"
    return read_records(archives, _parse_records, fields, payloads)


def build_inventory(archives: DataFrame, label: Column) -> DataFrame:
    """Return one row per valid WARC response or revisit, with its resolved payload metadata.

    ``label`` is an expression over the columns of ``read_warc`` that identifies a record. It is
    returned with ``payload_bytes``, ``payload_digest``, ``record_type`` and, for a revisit, the
    original response's label as ``refers_to``. Sizes and digests are computed from the stored
    bytes, and are null if the original response is missing.
    """
    headers = col("headers")
    payload_cols = ["payload_bytes", "payload_digest"]
    valid_records = read_warc(archives, payloads=False).filter(isnull("problem"))
    records = materialize_as_table(
        valid_records.select(
            label.alias("label"),
            *payload_cols,
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder"
            ),
        )
    )
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit").drop(*payload_cols)
    referenced = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    )
    originals = referenced.select(
        "holder", *payload_cols, col("label").alias("refers_to")
    ).distinct()
    resolved = LookupTable(originals, ["holder"]).attach(revisits, keep_unmatched=True)
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _with_warc_metadata(records: DataFrame) -> DataFrame:
    """Add the WARC record type, ID and date to each ARC record."""
    record_type = (
        when(col("url").startswith(VERSION_BLOCK_PREFIX), "warcinfo")
        .when(F.length("http_head") > 0, "response")
        .otherwise("resource")
    )
    date = concat(translate(col("fetched_at").cast("string"), " ", "T"), lit("Z"))
    file_name = substring_index("path", "/", -1)
    uuid_name = concat_ws(" ", file_name, "offset", "url", date, "block_digest")
    return records.withColumns(
        {"type": record_type, "date": date, "id": _uuid5_record_id(uuid_name)}
    )


def _uuid5_record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record ID."""
    hex_digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        hex_digest.substr(*span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def _build_originals_lookup(records: DataFrame) -> LookupTable:
    """Map each duplicated response payload to the record retained as its original."""
    original = F.max(struct("precedence", "id", "url", "date")).alias("keeper")
    duplicates = (
        records.filter(col("type") == "response")
        .groupBy("type", "payload_key")
        .agg(original, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    fields = [
        col("keeper")[name].alias(f"original_{name}") for name in ("id", "url", "date")
    ]
    return LookupTable(
        duplicates.select("type", "payload_key", *fields), ["type", "payload_key"]
    )


def _serialize_warc_record() -> Column:
    """Serialize a WARC record to bytes, omitting headers with null values."""
    is_revisit = col("original_id") != col("id")
    is_capture = col("type") != "warcinfo"
    http_head = col("http_head")
    block = when(is_revisit, http_head).otherwise(concat(http_head, "payload"))
    block_digest = when(is_revisit, col("head_digest")).otherwise(col("block_digest"))
    http_content_type = when(
        col("type") == "response", "application/http; msgtype=response"
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(col("type")),
        "WARC-Record-ID": col("id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": when(is_capture, _escape_uri("url")),
        "WARC-IP-Address": when(
            is_capture & ~col("ip").isin("-", "0.0.0.0"), col("ip")
        ),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _escape_uri("original_url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original_date")),
        "WARC-Payload-Digest": when(is_capture, concat(lit("sha1:"), "payload_digest")),
        "WARC-Block-Digest": concat(lit("sha1:"), block_digest),
        "Content-Type": coalesce(
            http_content_type, nullif("media_type", lit("no-type"))
        ),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
    blank_line = lit((2 * _LINE_END).encode())
    header = concat_ws(_LINE_END, lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, blank_line, block, blank_line)


def _escape_uri(url_col: str) -> Column:
    return regexp_replace(regexp_replace(url_col, " ", "%20"), "\r", "%0D")


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    is_resyncing = False
    while line := stream.readline():
        if line.strip() and (line.startswith(b"WARC/") or not is_resyncing):
            offset = stream.tell() - len(line)
            record = (
                _parse_record(stream)
                if line.startswith(b"WARC/")
                else {"problem": "bad_header"}
            )
            yield {"offset": offset, **record}
            is_resyncing = "problem" in record


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="backslashreplace"):
        if line[0] in " \t" and name in headers:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()

    block_offset = stream.tell()
    length = headers.get("content-length", "")
    if length.isdecimal() and len(length) <= 10:
        block = stream.read(min(int(length), MAX_BLOCK_BYTES))
        if len(block) == int(length) and stream.read(1) in b"\r\n":
            record = {"headers": headers, **parse_block(block)}
            algorithm, _, expected = (
                headers.get("warc-block-digest", "").upper().partition(":")
            )
            digest_mismatch = (
                algorithm == "SHA1"
                and len(expected) == 32
                and expected != record["block_digest"]
            )
            return {**record, "problem": "bad_digest"} if digest_mismatch else record
    stream.seek(block_offset)
    return {"headers": headers, "problem": "bad_length"}
