"""Read CSV files as text records, parsing each file with its own header.

Spark's CSV reader applies one schema to all files, and cannot split a file whose fields may contain
line breaks. The functions in this module return the following columns instead:

``file_id``, ``file_path``, ``landed_at``
    The delivered file. A file on storage is identified by its path, size and modification time.
``positions``, ``header_fields``
    The index of each column name in the file's header, and the number of header fields.
``record_no``
    Starts at 1. Every file also has a header row 0, so that files without records still appear.
``record_text``, ``fields``
    The raw record text, and all of its fields, unquoted.
``problem``
    Why only row 0 was returned for the file: ``not_found``, ``hidden``, ``unreadable`` (including
    invalid UTF-8) or ``oversized_record``. Null if the file was read successfully.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    when,
)

from meterline import settings
from meterline.functions import csv_text
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_row_number
from meterline.operators.shaping import with_columns_once
from meterline.schemas import FILE_IDENTITY
from meterline.sources.folders import Folder
from meterline.sources.scratch import materialize
from meterline.sources.split_files import (
    PROBLEM_COL,
    UNREADABLE,
    with_line_positions,
    assign_line_numbers,
    assemble_records,
    with_file_identity,
)

FILE = FILE_IDENTITY.names
_COMPRESSED_SUFFIX = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\z"


def read_file_records(
    spark: SparkSession,
    path: str | list[str],
    keep_carriage_returns: bool = False,
    scratch: Folder | None = None,
) -> DataFrame:
    """Read records from the UTF-8 files that Spark discovers under the given paths or globs.

    Small files are read whole, without a shuffle. The rest are read as lines and materialized in
    ``scratch``. With ``keep_carriage_returns``, only LF ends a line and CR is ordinary text.
    """
    is_small = fits_single_task(
        spark, col("_metadata.file_name"), col("_metadata.file_size")
    )
    small_files = with_file_identity(
        spark.read.text(path, wholetext=True).filter(is_small)
    )
    records = parse_whole_files(
        small_files.withColumn(PROBLEM_COL, _null_problem()), keep_carriage_returns
    )

    large_files = with_file_identity(
        spark.read.format("binaryFile").load(path).filter(~is_small)
    )
    if large_files.isEmpty():
        return records
    lines = spark.read.text(
        path, lineSep="\n" if keep_carriage_returns else None
    ).filter(~is_small)
    return records.unionByName(
        parse_split_files(large_files, with_line_positions(lines), scratch)
    )


def file_lines(
    spark: SparkSession, path: str, scratch: Folder | None = None
) -> DataFrame:
    """Read lines from a path or glob, with ``file_id`` in path order and ``line_no`` in line order."""
    Folder(spark, path).refuse_hidden_files()
    lines = assign_line_numbers(
        with_line_positions(spark.read.text(str(path))), scratch
    ).drop("file_id")
    files = with_row_number(
        materialize(lines.select("file_path").distinct()), "file_id", ["file_path"]
    )
    return (
        LookupTable(files, ["file_path"])
        .attach(lines)
        .select(*FILE, "line_no", "line_text")
    )


def fits_single_task(
    spark: SparkSession, file_name: Column, file_size: Column
) -> Column:
    """Check if a file fits in one task. Excludes compressed files, whose full size is unknown."""
    return (file_size <= settings.WHOLE_FILE_MAX_BYTES.of(spark)) & ~file_name.rlike(
        _COMPRESSED_SUFFIX
    )


def parse_whole_files(
    files: DataFrame, keep_carriage_returns: bool = False
) -> DataFrame:
    """Parse records from files that have either their full text in ``value`` or a ``problem``."""
    is_valid_utf8 = coalesce(F.is_valid_utf8("value"), lit(False))
    problem = coalesce(PROBLEM_COL, when(~is_valid_utf8, UNREADABLE))
    return with_fields(
        explode_records(files, col("value"), problem, keep_carriage_returns)
    )


def parse_split_files(
    files: DataFrame, lines: DataFrame, scratch: Folder | None
) -> DataFrame:
    """Parse records from the lines of split files. A file without records still gets a row 0."""
    numbered_records, failed_files = assemble_records(lines, scratch)
    records = with_fields(numbered_records)
    header_records = records.filter(col("record_no") == 0)
    headers = LookupTable(
        header_records.select("file_id", *_header_columns("fields")), ["file_id"]
    )
    unparsed_files = failed_files.attach(
        headers.not_matching(files.select(FILE)), keep_unmatched=True
    )
    parsed_records = headers.attach(records).withColumn(PROBLEM_COL, _null_problem())
    return parsed_records.unionByName(
        parse_whole_files(unparsed_files.withColumn("value", lit("")))
    )


def explode_records(
    files: DataFrame,
    text: Column,
    problem: Column | None = None,
    keep_carriage_returns: bool = False,
) -> DataFrame:
    """Explode each file's text into one row per record, parsing the header once per file."""
    problem = _null_problem() if problem is None else problem
    text = csv_text.strip_byte_order_mark(text)
    if not keep_carriage_returns:
        text = csv_text.normalize_line_endings(text)
    records = when(problem.isNull(), csv_text.split_records(text))
    records_by_file = files.select(
        *FILE, problem.alias(PROBLEM_COL), records.alias("texts")
    )
    header = coalesce(
        csv_text.split_fields(get("texts", 0)), array().cast("array<string>")
    )
    return (
        with_columns_once(records_by_file, {"header": header})
        .select(*FILE, PROBLEM_COL, "texts", *_header_columns("header"))
        .select("*", posexplode_outer("texts").alias("record_no", "record_text"))
        .withColumn("record_no", coalesce("record_no", lit(0)).cast("long"))
        .drop("texts")
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` column parsed from ``record_text``."""
    return records.withColumn("fields", csv_text.split_fields(col("record_text")))


def _null_problem() -> Column:
    return lit(None).cast("string")


def _header_columns(header_col: str) -> list[Column]:
    positions = csv_text.positions_by_name(col(header_col))
    return [positions.alias("positions"), size(header_col).alias("header_fields")]
