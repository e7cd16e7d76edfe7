"""DuckDB reference queries for the results that can be expressed in SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_SPACED_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Compares every document n-gram with every benchmark n-gram.
BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_BARE_WORDS} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_BARE_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0),
stretches AS (
    SELECT doc, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc, item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, phrase)),
found AS (
    SELECT doc, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc)"""

# The quality_verdicts columns that do not depend on the fitted model.
BASE_QUALITY_COUNTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_SPACED_WORDS} AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc, unnest(generate_series(1, len(words) - 7)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ')
            FOR i IN generate_series(1, len(words) - 7)]) AS phrase
    FROM docs),
repeated AS (SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
covered AS (
    SELECT doc, count(DISTINCT place) AS repeats
    FROM (SELECT doc, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)"""
