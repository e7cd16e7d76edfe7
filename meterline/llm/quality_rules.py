"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes that a document is good or bad, or abstains. No single rule decides the outcome: a
label model estimates each rule's accuracy from agreement across the corpus, without ground truth,
and documents are filtered on their posterior probability of being good.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.carrying import (
    ROW_COL,
    TEXT_KEY_COL,
    pack_columns,
    text_key,
    unpack_columns,
)
from meterline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from meterline.llm.words import (
    NON_WHITESPACE_PATTERN,
    count_matches,
    let,
    null_to_empty,
    build_shingles,
    extract_words,
)
from meterline.operators.lookup import LookupTable
from meterline.sources.scratch import materialize_as_table, temporary_folder

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The model is fitted on vote pattern counts, and there can be up to 3 ** len(rules) patterns.
MAX_RULES = 11

# Matches most characters in prose. Listing the letters uses a table lookup, which is faster than ranges.
_PLAIN_TEXT_PATTERN = f"[{ascii_lowercase}{whitespace}]+"
# Character classes counted after the plain text is removed.
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]+",
    "n_capitals": r"\p{Lu}+",
    "n_non_letters": r"[^\p{L}\p{M}]+",
}
# Letters, optionally hyphenated or quoted, with at most one trailing punctuation mark.
_WELL_FORMED_WORD_PATTERN = (
    r"""[("'“‘«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[)"”»]?[.,;:!?]?[)"'”’»]?"""
)
# Skips well-formed words without backtracking and matches through the next malformed word.
_NEXT_MALFORMED_WORD_PATTERN = (
    rf"\G(?:[a-z]*+\s|{_WELL_FORMED_WORD_PATTERN}(?:\s|\z))*+\S+"
)
_SENTENCE_END_PATTERN = r"""[\p{L}\p{M}\p{N})"'”’»][.!?。][)"'”’»]?\z"""
_SENTENCE_END_CHARS = 3


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that votes good up to ``good_up_to`` and bad from ``bad_from``, inclusive.

    ``measure`` builds an expression over the columns from ``compute_text_metrics``. The rule
    abstains when the value is null or between the thresholds.
    """

    name: str
    measure: Callable[[], Column]
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        value = self.measure()
        label = when(value <= self.good_up_to, GOOD).when(value >= self.bad_from, BAD)
        return label.otherwise(ABSTAIN)


def share(numerator: str, denominator: str, at_least: int = 1) -> Callable[[], Column]:
    """Build a ratio metric that is null when the denominator is below ``at_least``."""
    return lambda: when(
        col(denominator) >= at_least, try_divide(numerator, denominator)
    )


RULES = (
    QualityRule("symbols", share("n_symbols", "n_words"), 0.02, 0.1),
    QualityRule("non_letters", share("n_non_letters", "word_chars"), 0.08, 0.25),
    QualityRule("odd_words", share("n_odd_words", "n_words"), 0.1, 0.35),
    QualityRule("capitals", share("n_capitals", "word_chars"), 0.1, 0.3),
    QualityRule("unfinished_lines", share("n_unfinished_lines", "n_lines"), 0.0, 0.7),
    QualityRule(
        "repeated_lines", share("n_dup_lines", "n_lines", at_least=3), 0.1, 0.3
    ),
    QualityRule("repeated_passages", share("n_repeat_words", "n_words"), 0.1, 0.3),
    QualityRule("stutter", share("n_echoes", "n_words"), 0.1, 0.25),
    # In prose, vocabulary size grows at least as fast as the square root of the word count.
    QualityRule(
        "small_vocabulary", lambda: try_divide(sqrt("n_words"), "n_distinct"), 0.3, 0.6
    ),
)


@dataclass(frozen=True)
class QualityResult:
    """The scored documents and the fitted label model."""

    rows: DataFrame
    model: LabelModel


def compute_text_metrics(
    docs: DataFrame, carry: Sequence[str] | None = None
) -> DataFrame:
    """Return the packed row and the metrics used by the rules, in one scan with no shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in any 8-word window that occurs more than once. ``n_echoes`` counts words that match
    either of the previous two words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed_docs = docs.select(
        pack_columns(docs, carry),
        null_to_empty(text).alias("text"),
        extract_words(text).alias("words"),
        regexp_replace(null_to_empty(text), _PLAIN_TEXT_PATTERN, "").alias("rest"),
        F.filter(
            split(null_to_empty(text), "\n"),
            lambda line: line.rlike(NON_WHITESPACE_PATTERN),
        ).alias("lines"),
    )

    def is_repeated_word(word: Column, index: Column) -> Column:
        return (word == get(words, index - 1)) | (word == get(words, index - 2))

    def lacks_sentence_end(line: Column) -> Column:
        suffix = substring(
            rtrim(line, lit(whitespace)), -_SENTENCE_END_CHARS, _SENTENCE_END_CHARS
        )
        return ~suffix.rlike(_SENTENCE_END_PATTERN)

    def count_chars(pattern: str) -> Column:
        return length("rest") - length(regexp_replace("rest", pattern, ""))

    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        **{
            name: count_chars(pattern) for name, pattern in _CHAR_COUNT_PATTERNS.items()
        },
        "n_distinct": size(array_distinct(words)),
        "n_odd_words": count_matches(text, _NEXT_MALFORMED_WORD_PATTERN),
        "n_echoes": size(F.filter(words, is_repeated_word)),
        "n_repeat_words": when(
            _has_duplicate_window_hash(words), _count_words_in_repeats(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_unfinished_lines": size(F.filter(lines, lacks_sentence_end)),
    }
    return parsed_docs.select(
        ROW_COL, *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] | None = None,
) -> QualityResult:
    """Add the text metrics, ``votes``, ``p_good``, ``base_failed`` and ``kept`` to each row.

    A document fails the base check if it has fewer than 20 words or more than 30% of its words are
    in repeated windows. It is kept if it passes and ``p_good`` is at least ``min_probability``. The
    metrics are materialized once with the ``carry`` columns (all by default), so no text is shuffled.

    Only ``text`` is read. Null text is treated as empty and therefore rejected. Duplicate rows are
    each scored and counted in the fit. Empty input returns no rows, and output columns overwrite
    input columns of the same name.
    """
    metrics = materialize_as_table(compute_text_metrics(docs, carry))
    scored_docs, model = _apply_quality_rules(metrics, rules, min_probability)
    return QualityResult(
        unpack_columns(scored_docs, *scored_docs.drop(ROW_COL).columns), model
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    metrics = compute_text_metrics(
        docs.select(text_key(), "text"), carry=[TEXT_KEY_COL]
    )
    with temporary_folder(docs.sparkSession, "quality") as temp_dir:
        scored_docs, _ = _apply_quality_rules(
            materialize_as_table(metrics, temp_dir), rules, min_probability
        )
        rejected_keys = LookupTable(
            unpack_columns(scored_docs.filter("NOT kept")).distinct(), [TEXT_KEY_COL]
        )
    return unpack_columns(
        rejected_keys.not_matching(docs.select(pack_columns(docs), text_key()))
    )


def _apply_quality_rules(
    metrics: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> tuple[DataFrame, LabelModel]:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules, not {len(rules)}")
    docs_with_votes = metrics.withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in docs_with_votes.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    scored_docs = docs_with_votes.withColumns(
        {
            "p_good": model.posterior(col("votes")),
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        }
    )
    passes_filter = ~col("base_failed") & (col("p_good") >= min_probability)
    return scored_docs.withColumn("kept", passes_filter), model


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash, so most texts can skip the exact count."""

    def combine_hashes(window_hashes: Column, width: int) -> Column:
        shifted_hashes = F.slice(window_hashes, width + 1, size(window_hashes))
        return zip_with(
            window_hashes, shifted_hashes, lambda left, right: xxhash64(left, right)
        )

    hashes = words
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(combine_hashes, width=2**power))
    return size(array_distinct(hashes)) < size(words)


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words in repeated windows, sorting the windows to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            adjacent_matches = [
                get(sorted_windows, index + offset)["words"] == window["words"]
                for offset in (-1, 1)
            ]
            return adjacent_matches[0] | adjacent_matches[1]

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = build_shingles(words, REPEAT_WINDOW)
    indexed_windows = transform(
        windows,
        lambda window, index: struct(window.alias("words"), index.alias("start")),
    )
    return let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
