"""Detect benchmark contamination with a prefix-filtered set similarity join, using Spark built-ins.

Each benchmark item is split into sliding word windows, and each window is represented as a set of
(shingle, offset) pairs. A document span of the same length matches if it contains enough of that
set. If ``m`` of ``n`` shingles are required, a match must contain at least one of any
``n - m + 1``. Only that prefix of each window's shingles, the rarest in the corpus, is therefore
joined to the documents, so common phrases never become candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from meterline.llm.carrying import TEXT_KEY_COL, pack_columns, text_key, unpack_columns
from meterline.llm.words import (
    BARE_WORD_PATTERN,
    count_matches,
    lower_ascii,
    null_to_empty,
    word_window,
    extract_words,
)
from meterline.operators.lookup import LookupTable
from meterline.operators.shaping import with_columns_once
from meterline.sources.scratch import materialize_as_table, temporary_folder


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. A ``containment`` of 1 requires an exact match of the window's words.

    An item shorter than ``window_words`` is one window, and a window shorter than
    ``shingle_words`` is one shingle. Lower containment also matches copies with substituted words.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                f"{self} needs sizes of at least 1 and a containment in (0, 1]"
            )


def with_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate each row with the spans of its ``text`` that match a benchmark window.

    Words are runs of digits, letters and non-ASCII characters, compared ignoring ASCII case. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (zero-based, end-exclusive word positions), ``items`` (the
    distinct ``item_id`` values as sorted strings) and ``contaminated``.

    Null or empty text in a document or item has no words and matches nothing. A null ``item_id``
    becomes the empty string, and rows with the same id form one item. Duplicate documents are
    preserved, either input may be empty, and results replace same-named input columns.
    """
    n_words = count_matches("text", BARE_WORD_PATTERN).alias("n_words")
    keyed_df = docs_df.select(pack_columns(docs_df), text_key(), n_words)
    joined_df = _build_contamination_lookup(docs_df, benchmark_df, config).attach(
        keyed_df, keep_unmatched=True
    )
    result_cols = {
        "n_hit": coalesce("n_hit", lit(0)).cast("long"),
        "hit_spans": coalesce("hit_spans", array()),
        "items": coalesce("items", array()),
        "contaminated": isnotnull("n_hit"),
    }
    return unpack_columns(joined_df.withColumns(result_cols), "n_words", *result_cols)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the columns unchanged."""
    keyed_df = docs_df.select(pack_columns(docs_df), text_key())
    return unpack_columns(
        _build_contamination_lookup(docs_df, benchmark_df, config).not_matching(
            keyed_df
        )
    )


def _normalized_words() -> Column:
    return extract_words(lower_ascii(col("text")), BARE_WORD_PATTERN).alias("words")


def _build_contamination_lookup(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> LookupTable:
    """Build one lookup row per contaminated text. Word and item counts bound the array sizes."""
    with temporary_folder(docs_df.sparkSession, "decontamination") as folder:
        windows_df = materialize_as_table(
            _benchmark_windows(benchmark_df, config.window_words), folder
        )
        matches_df = materialize_as_table(
            _find_window_matches(docs_df, windows_df.drop("item").distinct(), config),
            folder,
        )

        item_lookup = LookupTable(windows_df.select("window_id", "item"), ["window_id"])
        items_df = item_lookup.attach(
            matches_df.select(TEXT_KEY_COL, "window_id").distinct()
        ).drop("window_id")
        positions_df = matches_df.select(
            TEXT_KEY_COL, explode(sequence("first", "last")).alias("place")
        )
        per_text_df = (
            items_df.unionByName(positions_df, allowMissingColumns=True)
            .groupBy(TEXT_KEY_COL)
            .agg(
                *[
                    sort_array(collect_set(name)).alias(f"{name}s")
                    for name in ("item", "place")
                ]
            )
        )
        spans = _positions_to_spans(col("places")).alias("hit_spans")
        summary_df = per_text_df.select(
            TEXT_KEY_COL, "items", size("places").alias("n_hit"), spans
        )
        return LookupTable(summary_df, [TEXT_KEY_COL])


def _benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    items_df = benchmark_df.select(
        null_to_empty(col("item_id").cast("string")).alias("item"), _normalized_words()
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    return (
        items_df.withColumn("start", explode(starts))
        .select("item", F.slice("words", col("start"), window_size).alias("window"))
        .filter(size("window") > 0)
        .distinct()
        .withColumn("window_id", unhex(sha2(concat_ws(" ", "window"), 256)))
    )


def _find_window_matches(
    docs_df: DataFrame, windows_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``first`` and ``last`` word positions of each span that matches a window."""
    window_size = size("window")
    sets_df = _shingle_sets(windows_df, config)
    # Safe to collect: there are at most shingle_words distinct widths.
    widths = [width for (width,) in sets_df.select("width").distinct().collect()]
    shingles_df = _document_shingles(
        docs_df, sorted(widths) or [1], config.window_words - 1
    )
    prefix_lookup = LookupTable(
        _select_prefix_shingles(sets_df, shingles_df), ["shingle"]
    )
    # The hashes alone can still be broadcast when the benchmark windows are too large to broadcast.
    hash_lookup = LookupTable(
        prefix_lookup.table.select("shingle").distinct(), ["shingle"]
    )

    start = col("place") - col("offset")
    candidates_df = (
        prefix_lookup.attach(hash_lookup.attach(shingles_df))
        .filter(window_size <= col("n_words"))
        .filter(start.between(0, col("n_words") - window_size))
    )
    span_words = F.slice("context", start - col("context_start") + 1, window_size)
    return (
        with_columns_once(candidates_df, {"stretch": span_words})
        .filter(_count_shared_shingles(config.shingle_words) >= col("needed"))
        .select(
            TEXT_KEY_COL,
            "window_id",
            start.alias("first"),
            (start + window_size - 1).alias("last"),
        )
        .distinct()
    )


def _shingle_sets(windows_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per window and shingle, with the set size and minimum required overlap."""
    window = col("window")
    width = least(size(window), lit(config.shingle_words))
    set_size = size(window) - width + 1
    min_overlap = greatest(ceil(F.round(set_size * config.containment, 9)), lit(1))
    shingle = xxhash64(*word_window(window, col("offset"), config.shingle_words))
    return (
        windows_df.withColumns(
            {"width": width, "set_size": set_size, "needed": min_overlap}
        )
        .withColumn("offset", explode(sequence(lit(0), col("set_size") - 1)))
        .withColumn("shingle", shingle)
    )


def _document_shingles(
    docs_df: DataFrame, widths: Sequence[int], radius: int
) -> DataFrame:
    """Return every document shingle, with the words within ``radius`` of its start as ``context``.

    The context is enough to verify a candidate, so full texts are never joined back or shuffled.
    With a broadcast join, Spark's generated code slices the context only for matching rows.
    """
    words, pos = col("words"), col("place")
    hashes = [xxhash64(*word_window(words, pos, width)) for width in widths]
    shingle = explode(array_distinct(array(*hashes))) if hashes[1:] else hashes[0]
    context_start = greatest(pos - radius, lit(0))
    return (
        docs_df.select(text_key(), _normalized_words())
        # posexplode_outer keeps Spark from tokenising each text again to check for an empty array.
        .select("*", posexplode_outer(words).alias("place", "word")).select(
            TEXT_KEY_COL,
            pos,
            shingle.alias("shingle"),
            size(words).alias("n_words"),
            context_start.alias("context_start"),
            F.slice(words, context_start + 1, 2 * radius + 1).alias("context"),
        )
    )


def _select_prefix_shingles(sets_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Select each window's ``n - m + 1`` rarest shingles, dropping those absent from the corpus."""
    benchmark_lookup = LookupTable(
        sets_df.groupBy("shingle").agg(count("*").alias("in_windows")), ["shingle"]
    )
    grouped_matches = benchmark_lookup.attach(shingles_df.select("shingle")).groupBy(
        "shingle", "in_windows"
    )
    frequency_lookup = LookupTable(
        grouped_matches.agg(count("*").alias("in_corpus")), ["shingle"]
    )
    rank_window = Window.partitionBy("window_id").orderBy(
        "in_corpus", "in_windows", "offset"
    )
    return (
        frequency_lookup.attach(sets_df, keep_unmatched=True)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= col("set_size") - col("needed") + 1)
        .filter(isnotnull("in_corpus"))
        .select("shingle", "window_id", "window", "offset", "set_size", "needed")
    )


def _count_shared_shingles(width: int) -> Column:
    """Count shingles that match word for word at the same offset in the span and the window."""

    def matches_at(offset: Column) -> Column:
        span_shingle, window_shingle = (
            word_window(col(name), offset, width) for name in ("stretch", "window")
        )
        return concat_ws(" ", *span_shingle) == concat_ws(" ", *window_shingle)

    return size(F.filter(sequence(lit(0), col("set_size") - 1), matches_at))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous spans (end-exclusive)."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
