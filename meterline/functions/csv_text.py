"""Parse CSV text into records and fields.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks
and doubled quotes. Other quotes and backslashes are literal, and nothing is trimmed. Text after a
closing quote is appended to the field, and an unclosed quote extends to the end of the input.

``from_csv`` is unsuitable because it needs the schema in advance and does not expose a record's
field count. The patterns use possessive quantifiers, so matching takes linear time and constant
stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    get,
    lit,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,]*+'
_FIELD_TO_LINE_END = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\n]*+'
_LINE_WITHOUT_QUOTES = r'[^\n"]++(?!")'
_RECORD = (
    rf"{_LINE_WITHOUT_QUOTES}|(?=[^\n]){_FIELD_TO_LINE_END}(?:,{_FIELD_TO_LINE_END})*+"
)
_CLOSED_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_STRICT_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!")[^,]*+)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_records(text: Column) -> Column:
    """Split LF-delimited CSV text into records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def positions_by_name(header: Column) -> Column:
    """Map each header name to its index, using the last occurrence of a duplicate name."""

    def is_last_occurrence(entry: Column) -> Column:
        return ~array_contains(
            F.slice(header, entry["at"] + 2, size(header)), entry["name"]
        )

    entries = transform(
        header, lambda name, index: struct(name.alias("name"), index.alias("at"))
    )
    return map_from_entries(F.filter(entries, is_last_occurrence))


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at an index, or null if it is empty or missing or the index is null."""
    return nullif(get(fields, index), lit(""))


def is_well_quoted(record: Column) -> Column:
    """Return whether every quoted field is closed and followed by a comma or end of record."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a physical line ends inside an open quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = ~text.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)
