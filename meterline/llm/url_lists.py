"""Point-in-time URL blocklist filtering for captures, using only built-in Spark functions.

Each list is a changelog of timestamped entries. An entry is valid until the next entry for the same
list and pattern, which converts the log into validity intervals. Each capture is then joined on
its domains and path prefixes to the intervals that contain its fetch time.

This as-of join runs as an equi-join. Time is bucketed at several scales, and each interval is
indexed at the scale matching its length, where it spans at most two buckets. A capture probes one
bucket per scale, so it matches only a few intervals per pattern regardless of history length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    ceil,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
)

from meterline.llm.carrying import ROW_COL, pack_columns, unpack_columns
from meterline.llm.words import extract_words
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_adjacent_value
from meterline.operators.shaping import with_columns_once

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
# In ascending priority, to break ties between entries with the same pattern and timestamp.
_ACTIONS = [REMOVE, ALLOW, BLOCK]

# An optional scheme and user, then the host, an optional port, and the path up to any query.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
# Bucket width grows 32x per scale; at the largest scale, one bucket covers the whole time range.
_SCALE_BITS, _TIME_BITS = 5, 40
_CAPTURE_KEYS = ["host", "path", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` block and allow intervals; a null end means open-ended.

    An entry has a ``list_name``, a ``pattern`` such as ``example.org`` or ``example.org/forum``,
    an ``action`` (block, allow or remove) and an ``effective_at`` timestamp. Entries missing a
    host, a known action or a timestamp are ignored, and duplicates have no effect. On equal
    timestamps, block takes precedence over allow, and allow over remove.
    """
    keys = ["list_name", "host", "path"]
    parsed = entries.select(
        "list_name",
        *_host_and_path(col("pattern")),
        col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        array_position(lit(_ACTIONS), col("action")).cast("int").alias("strength"),
    )
    changes = (
        parsed.filter(
            isnotnull("host") & isnotnull("valid_from") & (col("strength") > 0)
        )
        .groupBy(*keys, "valid_from")
        .agg(element_at(lit(_ACTIONS), F.max("strength")).alias("action"))
    )
    intervals = with_adjacent_value(
        changes, "valid_to", col("valid_from"), ["valid_from"], keys, following=True
    )
    return intervals.filter(col("action") != REMOVE).select(
        *keys, "action", "valid_from", "valid_to"
    )


def with_blocklist_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Check each row's ``url`` against the list entries active at its ``fetched_at``.

    A pattern matches its host and all subdomains case-insensitively, and matches path prefixes on
    whole segments. Scheme, user, port, query and fragment are ignored. Matching entries are ranked
    by longest path, then longest host, then block before allow, then list name. Adds ``blocked``
    and, from the top-ranked entry if there is one, ``list_name``, ``pattern``, ``valid_from`` and
    ``valid_to``. Timestamps are compared as wall-clock values.

    A null or hostless URL matches nothing. A null timestamp is checked against the lists' latest
    state. Duplicate rows are preserved, either input may be empty, and output columns overwrite
    input columns of the same name.
    """
    flagged = _apply_url_lists(captures, entries)
    return unpack_columns(
        flagged, "blocked", "list_name", "pattern", "valid_from", "valid_to"
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that ``with_blocklist_status`` flags as blocked, leaving columns unchanged."""
    return unpack_columns(_apply_url_lists(captures, entries).filter("NOT blocked"))


def _apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    keyed = captures.select(
        pack_columns(captures),
        *_host_and_path(col("url")),
        col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
    )
    precedence = struct(-col("segments"), -col("labels"), ~col("blocked"), "list_name")
    entry = struct("blocked", "list_name", "pattern", "valid_from", "valid_to")
    best_matches = (
        _join_active_entries(
            keyed.drop(ROW_COL),
            _build_interval_index(build_validity_intervals(entries)),
        )
        .groupBy(*_CAPTURE_KEYS)
        .agg(min_by(entry, precedence).alias("entry"))
    )
    status_lookup = LookupTable(
        best_matches.select(*_CAPTURE_KEYS, "entry.*"), _CAPTURE_KEYS
    )
    return status_lookup.attach(keyed, keep_unmatched=True).fillna(False, ["blocked"])


def _build_interval_index(intervals: DataFrame) -> LookupTable:
    """Index each interval by pattern, scale and the one or two time buckets it overlaps."""
    start = _to_seconds(col("valid_from"))
    end = _to_seconds(col("valid_to"))
    scale = ceil(length(F.bin(end - start)) / _SCALE_BITS).cast("int") * _SCALE_BITS
    bucketed = intervals.withColumn("scale", scale).select(
        concat("host", "path").alias("pattern"),
        "scale",
        explode(sequence(_time_bucket(start), _time_bucket(end))).alias("period"),
        size(_host_labels()).alias("labels"),
        size(_path_segments()).alias("segments"),
        (col("action") == BLOCK).alias("blocked"),
        "list_name",
        "valid_from",
        "valid_to",
    )
    return LookupTable(bucketed, ["pattern", "scale", "period"])


def _join_active_entries(captures: DataFrame, interval_index: LookupTable) -> DataFrame:
    """Join each capture to every matching entry that was active at its fetch time."""
    # Probe only the depth and scale combinations that occur in the lists. Their number depends
    # on pattern length, not on the number of patterns.
    shapes = (
        interval_index.table.select("labels", "segments", "scale").distinct().collect()
    )
    shape = explode(lit(sorted(map(list, shapes))).cast("array<array<int>>"))
    num_labels, num_segments, scale = (col("shape")[index] for index in range(3))
    domain = array_join(F.slice("all_labels", -num_labels, num_labels), ".")
    fetched_at = col("fetched_at")
    probes = (
        with_columns_once(
            captures, {"all_labels": _host_labels(), "all_segments": _path_segments()}
        )
        .withColumn("shape", shape)
        .filter(
            (num_labels <= size("all_labels")) & (num_segments <= size("all_segments"))
        )
        .withColumn("scale", scale)
        .select(
            *_CAPTURE_KEYS,
            concat_ws("/", domain, F.slice("all_segments", 1, num_segments)).alias(
                "pattern"
            ),
            "scale",
            _time_bucket(_to_seconds(fetched_at)).alias("period"),
        )
    )
    has_started = fetched_at.isNull() | (col("valid_from") <= fetched_at)
    not_expired = isnull("valid_to") | (fetched_at < col("valid_to"))
    return interval_index.attach(probes).filter(has_started & not_expired)


def _host_and_path(url: Column) -> list[Column]:
    """Extract the lowercase host without a trailing dot and the path without empty segments."""
    host = rtrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    segments = extract_words(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/[^/]+")
    return [nullif(host, lit("")).alias("host"), array_join(segments, "").alias("path")]


def _host_labels() -> Column:
    return split("host", r"\.")


def _path_segments() -> Column:
    return extract_words("path", "[^/]+")


def _to_seconds(timestamp: Column) -> Column:
    """Encode a timestamp as unsigned ``_TIME_BITS``-bit seconds; null maps to the maximum."""
    epoch_seconds = (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast("long")
    max_seconds = lit((1 << _TIME_BITS) - 1)
    return greatest(least(epoch_seconds + (1 << _TIME_BITS - 1), max_seconds), lit(0))


def _time_bucket(seconds: Column) -> Column:
    return call_function("shiftright", seconds, col("scale"))
