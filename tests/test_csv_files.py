"""Tests for reading CSV files from storage. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from meterline.schemas import RECORD_FILES
from meterline.sources.csv_files import file_lines, read_file_records
from meterline.sources.csv_sources import DeliveryTableSource
from tests.odd_tables import random_csv
from tests.support import (
    assert_same_rows,
    collect_column,
    make_delivery,
    make_df,
    get_physical_plan,
    collect_tuples,
    write_parquet,
)


def parse_expected_records(file_name, text):
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records = [
        record for record in csv.reader(io.StringIO(text, newline=None)) if record
    ]
    return [
        (file_name, record_no, len(records[0]), fields)
        for record_no, fields in enumerate(records)
    ]


def read(spark, directory):
    file_name = substring_index("file_path", "/", -1)
    return read_file_records(spark, str(directory)).select(
        file_name, "record_no", "header_fields", "fields"
    )


@pytest.mark.usefixtures("any_limits")
def test_parses_each_file_with_its_own_header(spark, tmp_path):
    rng, expected = random.Random(5), []
    for file_index in range(12):
        text = random_csv(rng, 20)
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += parse_expected_records(f"{file_index}.csv", text)
    assert_same_rows(read(spark, tmp_path), expected)


@pytest.mark.usefixtures("tight_limits")
def test_handles_split_boundaries_inside_quoted_fields(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    tokens = ["a", "bb", ",", ",", ",", '"', '""', "\n", "\n", "\r\n", "\r"]
    random_text = "".join(random.Random(6).choices(tokens, k=6_000))
    embedded_csv = "1,2,3\n\n" * 150
    text = f'\n"head\ner",b\n0,"{embedded_csv}"\n{random_text}x"\nlast,record'
    (tmp_path / "large.csv").write_bytes(text.encode())
    assert_same_rows(read(spark, tmp_path), parse_expected_records("large.csv", text))


def test_small_files_are_read_without_a_shuffle(spark, tmp_path):
    (tmp_path / "small.csv").write_text("name,amount\nAda,1\n")
    assert "Exchange" not in get_physical_plan(read(spark, tmp_path))


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    text = 'name,note\nAda,"two\nlines"\n'
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "b.csv").write_text(text)
    expected = parse_expected_records("a.csv.gz", text) + parse_expected_records(
        "b.csv", text
    )
    assert_same_rows(read(spark, tmp_path), expected)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 100)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 201)]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    lines_df = file_lines(spark, str(tmp_path)).select("line_no", "line_text")
    assert sorted(collect_tuples(lines_df)) == list(enumerate(lines, 1))


def test_file_ids_are_assigned_in_path_order(spark, tmp_path):
    for name in "cab":
        (tmp_path / f"{name}.csv").write_text(name)
    lines_df = file_lines(spark, str(tmp_path)).select("file_id", "line_text")
    assert_same_rows(lines_df, [(1, "a"), (2, "b"), (3, "c")])


def test_file_lines_raises_on_hidden_file(spark, tmp_path):
    (tmp_path / "_trips.csv").write_text("a line")
    with pytest.raises(OSError, match="_trips.csv would be skipped"):
        file_lines(spark, str(tmp_path))


@pytest.mark.parametrize("is_stored", [False, True])
def test_large_delivery_is_distributed_across_partitions(spark, tmp_path, is_stored):
    csv_texts = [
        "name,amount\n" + "".join(f"Ada,{n}\n" for n in range(size))
        for size in (200_000, 5)
    ]
    rows = [make_delivery(*id_and_text) for id_and_text in enumerate(csv_texts)]
    files_df = make_df(spark, RECORD_FILES, rows)
    if is_stored:
        files_df = spark.read.parquet(
            write_parquet(tmp_path / "files.parquet", RECORD_FILES, rows)
        )
    partition_counts_df = (
        DeliveryTableSource(files_df).records().groupBy(spark_partition_id()).count()
    )
    assert max(collect_column(partition_counts_df, "count")) < 50_000
