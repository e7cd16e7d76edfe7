"""Assign line and CSV record numbers in files that are too large for a single task.

Spark reads such files in splits: byte ranges of bounded size, identified by their start offset.
Every window here covers either the lines of one split, or one summary row per split of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    is_valid_utf8,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    sort_array,
    struct,
    timestamp_add,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from meterline import settings
from meterline.functions.csv_text import ends_in_quotes
from meterline.operators.lookup import LookupTable
from meterline.schemas import FILE_IDENTITY
from meterline.sources.folders import Folder
from meterline.sources.scratch import materialize_as_table

PROBLEM_COL = "problem"
PROBLEMS = NOT_FOUND, HIDDEN, UNREADABLE, OVERSIZED_RECORD = (
    "not_found",
    "hidden",
    "unreadable",
    "oversized_record",
)

_FILE_COLUMNS = FILE_IDENTITY.names
_SPLIT_KEYS = ["file_id", "split"]
# A file segment (a line or a split) starts either outside or inside a quoted field.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}


def file_identity_columns(
    path: Column, size: Column, modified: Column
) -> dict[str, Column]:
    """Build the ``file_id``, ``file_path`` and ``landed_at`` (UTC) columns for a stored file.

    The ID is a hash of path, size and modification time, so a redelivered file counts as new.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return {
        "file_id": xxhash64(path, modified, size),
        "file_path": path,
        "landed_at": timestamp_add("MICROSECOND", unix_micros(modified), epoch),
    }


def with_file_identity(scan: DataFrame) -> DataFrame:
    """Add the source file's ``file_identity_columns`` to each row of a scan."""
    metadata_cols = (
        col(f"_metadata.file_{field}")
        for field in ("path", "size", "modification_time")
    )
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    return scan.withColumns(file_identity_columns(*metadata_cols)).withColumn(
        "file_path", decoded_path
    )


def with_line_positions(text_scan: DataFrame) -> DataFrame:
    """Return lines with their file, ``split`` and a ``line_order`` increasing within the split."""
    return with_file_identity(text_scan).select(
        *_FILE_COLUMNS,
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_order"),
        col("value").alias("line_text"),
    )


def assign_line_numbers(
    positioned_lines: DataFrame, scratch: Folder | None
) -> DataFrame:
    """Return each line's file columns, 1-based ``line_no`` and ``line_text``."""
    ranked_lines = positioned_lines.withColumn(
        "place", row_number().over(_split_window())
    )
    # Materialize the scan, because a second scan might split the files differently.
    lines = materialize_as_table(ranked_lines, scratch)
    offsets = lines.groupBy(*_SPLIT_KEYS).agg(
        _sum_over_earlier_splits(F.count("*")).alias("offset")
    )
    line_no = (col("offset") + col("place")).alias("line_no")
    return (
        LookupTable(offsets, _SPLIT_KEYS)
        .attach(lines)
        .select(*_FILE_COLUMNS, line_no, "line_text")
    )


def assemble_records(
    positioned_lines: DataFrame, scratch: Folder | None
) -> tuple[DataFrame, LookupTable]:
    """Assemble lines into CSV records, and return them with a lookup of problems by file.

    Each record has its file columns, a 0-based ``record_no`` and ``record_text``.

    A task cannot know whether its split starts inside a quoted field, so it evaluates both cases.
    Per-split summaries then determine the actual quote state and the record offset. Only multiline
    records are shuffled a second time.

    Their size is checked first, since one unclosed quote can turn the rest of a large file into a
    single record. A file with an oversized record, a null line or invalid UTF-8 yields no records.
    """
    lines = materialize_as_table(_track_quote_states(positioned_lines), scratch)
    lines = LookupTable(_resolve_split_states(lines), _SPLIT_KEYS).attach(lines)
    lines = lines.withColumn(
        "record_no", col("offset") + _select_by_quote_state("records") - 1
    )
    text = col("line_text")
    is_multiline = _select_by_quote_state("continues") | _select_by_quote_state("open")

    size = F.sum(octet_length(text) + 1).alias("size")
    record_sizes = lines.filter(is_multiline).groupBy("file_id", "record_no").agg(size)
    oversized = record_sizes.filter(
        col("size") > settings.RECORD_MAX_BYTES.of(lines.sparkSession)
    )
    unreadable = lines.filter(text.isNull() | ~is_valid_utf8(text))
    problems = unreadable.select("file_id", lit(UNREADABLE).alias(PROBLEM_COL)).union(
        oversized.select("file_id", lit(OVERSIZED_RECORD))
    )
    failed_files = LookupTable(
        problems.groupBy("file_id").agg(F.max(PROBLEM_COL).alias(PROBLEM_COL)),
        ["file_id"],
    )

    valid_lines = failed_files.not_matching(lines)
    single_line_records = valid_lines.filter(~is_multiline & (text != ""))
    sorted_lines = sort_array(collect_list(struct("split", "line_order", "line_text")))
    records = (
        valid_lines.filter(is_multiline)
        .groupBy(*_FILE_COLUMNS, "record_no")
        .agg(array_join(sorted_lines["line_text"], "\n").alias("record_text"))
        .union(single_line_records.select(*_FILE_COLUMNS, "record_no", text))
    )
    return records, failed_files


def _track_quote_states(lines: DataFrame) -> DataFrame:
    """Add three columns for each possible initial quote state of a line's split.

    ``continues_*`` and ``open_*`` indicate whether the line starts and ends inside quotes, and
    ``records_*`` is the running count of records started in the split.
    """
    text, window = col("line_text"), _split_window()
    end_states = {
        f"open_{state}": ends_in_quotes(text, in_quotes)
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    lines = _propagate_quote_state(lines.withColumns(end_states), window)
    continuation_flags = {
        f"continues_{state}": lag(f"open_{state}", 1, in_quotes).over(window)
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    starts_record = {
        state: ~col(f"continues_{state}") & (text != "")
        for state in _INITIAL_QUOTE_STATES
    }
    counts = {
        f"records_{state}": count_if(starts_record[state]).over(
            _cumulative_frame(window)
        )
        for state in _INITIAL_QUOTE_STATES
    }
    return lines.withColumns(continuation_flags).withColumns(counts)


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's actual initial quote state (``begins_inside``) and record ``offset``."""
    summary_cols = [
        f"{prefix}_{state}"
        for prefix in ("open", "records")
        for state in _INITIAL_QUOTE_STATES
    ]
    last_line_aggs = [max_by(name, "line_order").alias(name) for name in summary_cols]
    return (
        _propagate_quote_state(
            lines.groupBy(*_SPLIT_KEYS).agg(*last_line_aggs), _file_window()
        )
        .withColumn(
            "begins_inside", lag("open_if_outside", 1, False).over(_file_window())
        )
        .withColumn(
            "offset", _sum_over_earlier_splits(_select_by_quote_state("records"))
        )
        .select(*_SPLIT_KEYS, "begins_inside", "offset")
    )


def _propagate_quote_state(segments: DataFrame, order: WindowSpec) -> DataFrame:
    """Convert ``open_*`` from a per-segment quote state to a cumulative one over the window.

    A segment either sets, preserves or toggles the quote state. The state at any point is therefore
    the last value that was set, with all subsequent toggles applied.
    """
    open_if_outside = col("open_if_outside")
    open_if_inside = col("open_if_inside")
    is_flipped = col("flipped")
    flip_count = count_if(open_if_outside & ~open_if_inside).over(
        _cumulative_frame(order)
    )
    fixed_state = when(open_if_outside == open_if_inside, open_if_outside != is_flipped)
    last_fixed_state = last(fixed_state, ignorenulls=True).over(
        _cumulative_frame(order)
    )
    cumulative_states = {
        f"open_{state}": coalesce(last_fixed_state, lit(in_quotes)) != is_flipped
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    return (
        segments.withColumn("flipped", flip_count % 2 == 1)
        .withColumns(cumulative_states)
        .drop("flipped")
    )


def _select_by_quote_state(prefix: str) -> Column:
    if_inside = col(f"{prefix}_if_inside")
    if_outside = col(f"{prefix}_if_outside")
    return when(col("begins_inside"), if_inside).otherwise(if_outside)


def _sum_over_earlier_splits(count: Column) -> Column:
    preceding_window = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(count).over(preceding_window), lit(0))


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEYS).orderBy("line_order")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("split")


def _cumulative_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
