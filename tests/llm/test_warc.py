"""Tests for ARC/WARC parsing and conversion, using synthetic valid and corrupt archives."""

import base64
import gzip
import hashlib
import uuid
import zlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from meterline.llm.arc import read_arc
from meterline.llm.binary_files import read_files
from meterline.llm.warc import convert_arc, build_inventory, read_warc
from tests.llm.corpus import make_df_with_conflicting_columns
from tests.support import assert_same_rows, collect_column, make_df, collect_tuples

FILES_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(version, url, block, day=1, length=None):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    length = len(block) if length is None else length
    header = f"{url} 192.0.2.7 199612{day:02d}235959 text/html{v2_fields} {length}\n"
    return header.encode() + block + b"\n"


def make_arc_file(version, *records):
    file_header = make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Test\nURL ...\n" % version
    )
    return file_header + b"".join(records)


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_gzip_members(directory):
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_read_arc_splits_v1_and_v2_records_by_declared_length(spark):
    binary_payload = (
        bytes(range(256))
        + b"\n"
        + make_arc_record(1, "http://inner.example/", b"not a record")
    )
    arc_v1 = make_arc_file(
        1,
        make_arc_record(1, "http://a.example/two words", HTTP_HEADER + binary_payload),
        make_arc_record(1, "dns:a", b""),
    )
    arc_v2 = make_arc_file(
        2, make_arc_record(2, "http://b.example/", HTTP_HEADER + "é".encode())
    )
    files = [
        ("plain", arc_v1 + arc_v2),
        ("packed", gzip.compress(arc_v1) + gzip.compress(arc_v2)),
    ]
    records_df = read_arc(
        make_df(spark, FILES_SCHEMA, [*files, ("null", None), ("empty", b"")])
    )
    captures_df = records_df.filter("url NOT LIKE 'filedesc:%' OR problem IS NOT NULL")
    expected = [
        (1, "http://a.example/two words", HTTP_HEADER, binary_payload),
        (1, "dns:a", b"", b""),
        (2, "http://b.example/", HTTP_HEADER, "é".encode()),
    ]
    assert_same_rows(
        captures_df.select("version", "url", "http_head", "payload"), expected * 2
    )
    metadata = set(collect_tuples(captures_df.select("ip", "fetched_at", "media_type")))
    assert metadata == {("192.0.2.7", datetime(1996, 12, 1, 23, 59, 59), "text/html")}


def test_convert_arc_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = make_arc_record(1, "http://good.example/", HTTP_HEADER + b"fine")
    bad_length_record = make_arc_record(1, "http://long.example/", b"short", length=20)
    files = [
        (
            "a",
            make_arc_file(
                1,
                b"no header\nat all\n",
                valid_record,
                bad_length_record,
                valid_record,
                make_arc_record(1, "x:y", b"", day=40),
            ),
        ),
        ("b", make_arc_file(1, valid_record, valid_record[:-4])),
        (
            "c",
            gzip.compress(make_arc_file(1, valid_record))
            + gzip.compress(valid_record)[:20],
        ),
        ("d", make_arc_record(1, "filedesc://d", b"9 0 Test\n")),
    ]
    convert_arc(make_df(spark, FILES_SCHEMA, files), str(tmp_path / "out"))
    problems_df = spark.read.parquet(str(tmp_path / "out/problems")).select(
        "path", "problem"
    )
    file_a_problems = [("a", "bad_header"), ("a", "bad_length"), ("a", "bad_header")]
    other_problems = [("b", "bad_length"), ("c", "bad_gzip"), ("d", "bad_version")]
    assert_same_rows(problems_df, file_a_problems + other_problems)
    assert (
        sum(
            b"good.example" in member
            for member in read_gzip_members(tmp_path / "out/archives")
        )
        == 4
    )


def test_response_record_matches_warc_spec(spark, tmp_path):
    file_header = make_arc_file(2)
    block = HTTP_HEADER + b"<p>hi</p>"
    files = [
        ("in/old.arc", file_header + make_arc_record(2, "http://a.example/", block))
    ]
    convert_arc(make_df(spark, FILES_SCHEMA, files), str(tmp_path / "out"))
    uuid_name = f"old.arc {len(file_header)} http://a.example/ 1996-12-01T23:59:59Z {digest(block)}"
    expected_headers = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name)}>",
        "WARC-Date: 1996-12-01T23:59:59Z",
        "WARC-Target-URI: http://a.example/",
        "WARC-IP-Address: 192.0.2.7",
        f"WARC-Payload-Digest: sha1:{digest(b'<p>hi</p>')}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    warcinfo, response = read_gzip_members(tmp_path / "out/archives")
    assert warcinfo.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert (
        response
        == "\r\n".join(expected_headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


@pytest.mark.usefixtures("any_limits")
def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    payloads = dict(enumerate([b"x", b"x", *[b"\0\xff same"] * 3, b"y" * 2**24], 1))
    files = [
        (
            f"{n}",
            make_arc_file(1, make_arc_record(1, f"http://{n}", HTTP_HEADER + p, n)),
        )
        for n, p in payloads.items()
    ]
    arc_files_df = make_df_with_conflicting_columns(
        spark, files, FILES_SCHEMA, "type", "id"
    )
    convert_arc(arc_files_df, str(tmp_path / "out"), min_revisit_bytes=2)
    warc_files_df = read_files(spark, str(tmp_path / "out/archives"))
    types_and_refs = {
        n: ("revisit", "http://3") if n in (4, 5) else ("response", None)
        for n in payloads
    }
    expected = [
        (f"http://{n}", len(p), digest(p), *types_and_refs[n])
        for n, p in payloads.items()
    ]
    assert_same_rows(
        build_inventory(warc_files_df, col("headers")["warc-target-uri"]), expected
    )
    assert (
        sum(
            b"same" in member for member in read_gzip_members(tmp_path / "out/archives")
        )
        == 1
    )


def test_read_warc_validates_lengths_and_digests(spark):
    def make_warc_record(block, length, digest_input):
        headers = f"content-length: {length}\r\nX: a\r\n b\r\n"
        headers += f"WARC-Block-Digest: sha1:{digest(digest_input)}"
        return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"

    valid_record = make_warc_record(b"WARC/1.0", 8, b"WARC/1.0")
    content = (
        b"junk\n"
        + valid_record
        + make_warc_record(b"abc", 3, b"abd")
        + make_warc_record(b"abc", 12, b"abc")
        + valid_record
    )
    records_df = read_warc(make_df(spark, FILES_SCHEMA, [("a", content)]))
    assert collect_column(records_df, "problem") == [
        "bad_header",
        None,
        "bad_digest",
        "bad_length",
        None,
    ]
    assert collect_column(records_df, records_df["headers"]["x"])[1] == "a b"


def test_empty_input_produces_no_records(spark, tmp_path):
    convert_arc(make_df(spark, FILES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(read_files(spark, str(tmp_path / "out/archives"))).isEmpty()
