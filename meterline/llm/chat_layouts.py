"""Normalise chat records in different JSON layouts to canonical turns by schema fingerprinting.

A record's nested field paths, such as ``messages[].role``, are hashed into a fingerprint, which
selects a layout. A layout only declares which fields hold the turns; the Spark schema and the
extraction expressions are derived from it, so supporting a new source takes one line.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from meterline.llm.batches import configure_arrow_batch_size
from meterline.llm.carrying import pack_columns, unpack_columns
from meterline.llm.words import let, null_to_empty
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import nulls_last, with_row_number
from meterline.operators.shaping import with_columns_once

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class TurnSpec:
    """Spec for one turn, with either a fixed ``role`` or one read from the field ``role_at``.

    The text is the ``text_at`` fields joined by blank lines. A path ending in ``?`` is optional.
    If all text fields are optional, the turn is omitted when they are all missing or empty.
    """

    text_at: Sequence[str]
    role: str | None = None
    role_at: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths this spec reads."""
        return [*self.text_at, *filter(None, [self.role_at])]

    def turns(self, value: Column) -> Column:
        """Extract an array of at most one turn from a parsed value."""
        parts = [concat_ws("", _get_nested_field(value, path)) for path in self.text_at]
        text = array_join(array_remove(array(*parts), ""), "\n\n")
        role = null_to_empty(
            _get_nested_field(value, self.role_at) if self.role_at else lit(self.role)
        )
        if self.aliases:
            role = coalesce(_literal_map(self.aliases)[role], role)
        turn = struct(role.alias("role"), text.alias("text"))
        is_optional = all(path.endswith("?") for path in self.text_at)
        return array_repeat(turn, (text != "").cast("int") if is_optional else 1)


@dataclass(frozen=True)
class ForEachSpec:
    """Spec that applies ``steps`` to each element of the array field ``at``."""

    at: str
    steps: Sequence[TurnSpec | ForEachSpec]

    def paths(self) -> list[str]:
        """Return the field paths this spec reads."""
        return [f"{self.at}[].{path}" for step in self.steps for path in step.paths()]

    def turns(self, value: Column) -> Column:
        """Extract a flattened array of turns from a parsed value."""
        return flatten(
            transform(
                _get_nested_field(value, self.at),
                lambda x: _extract_turns(self.steps, x),
            )
        )


Layouts = Mapping[str, Sequence[TurnSpec | ForEachSpec]]

_SYSTEM_PROMPT = TurnSpec(["system?"], SYSTEM)
_ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_PROMPT,
        ForEachSpec("messages", [TurnSpec(["content"], role_at="role")]),
    ],
    "message_parts": [
        _SYSTEM_PROMPT,
        ForEachSpec("messages", [TurnSpec(["content[].text"], role_at="role")]),
    ],
    "speakers": [
        _SYSTEM_PROMPT,
        ForEachSpec(
            "conversations",
            [TurnSpec(["value"], role_at="from", aliases=_ROLE_ALIASES)],
        ),
    ],
    "exchanges": [
        _SYSTEM_PROMPT,
        ForEachSpec(
            "dialog.exchanges",
            [TurnSpec(["request"], USER), TurnSpec(["reply"], ASSISTANT)],
        ),
    ],
    "turns": [ForEachSpec("turns", [TurnSpec(["text"], role_at="role")])],
    "instruction": [
        _SYSTEM_PROMPT,
        TurnSpec(["instruction", "input?"], USER),
        TurnSpec(["output"], ASSISTANT),
    ],
    "completion": [
        _SYSTEM_PROMPT,
        TurnSpec(["prompt"], USER),
        TurnSpec(["completion"], ASSISTANT),
    ],
    "question": [
        _SYSTEM_PROMPT,
        TurnSpec(["context?", "question"], USER),
        TurnSpec(["answer"], ASSISTANT),
    ],
}


def with_canonical_turns(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and ``turns`` (role and text) of each JSON ``record``.

    The fingerprint only includes paths declared by a layout, so metadata fields are ignored.
    Records that are null, are invalid JSON or match no layout exactly are kept with null layout and
    turns. Null roles and texts become empty strings. Runs in one scan with no shuffle. Duplicates
    are preserved, empty input gives empty output, and results replace same-named input columns.
    """
    configure_arrow_batch_size(records_df.sparkSession)
    known_paths = sorted(
        {
            path.rstrip("?")
            for steps in layouts.values()
            for path in _collect_paths(steps)
        }
    )
    paths = array_intersect(lit(known_paths), field_paths(col("record")))
    fingerprint = sha2(array_join(paths, "\n"), 256).alias("fingerprint")
    fingerprinted_df = records_df.select(
        pack_columns(records_df), "record", fingerprint
    )
    layout = _literal_map(_layout_by_fingerprint(layouts))[col("fingerprint")]

    def parse_if_matched(name: str, steps: Sequence[TurnSpec | ForEachSpec]) -> Column:
        parsed = from_json("record", _schema_from_paths(_collect_paths(steps)))
        return when(
            col("layout") == name,
            let(parsed, lambda value: _extract_turns(steps, value)),
        )

    turns = coalesce(
        *[parse_if_matched(name, steps) for name, steps in layouts.items()]
    )
    canonical_df = with_columns_once(
        fingerprinted_df.withColumn("layout", layout), {"turns": turns}
    )
    return unpack_columns(canonical_df, "fingerprint", "layout", "turns")


def count_unknown_layouts(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Count unmatched records by their ``paths``, to show which layouts still need declaring."""
    unmatched_df = with_canonical_turns(records_df.select("record"), layouts).filter(
        isnull("layout")
    )
    return unmatched_df.groupBy(field_paths(col("record")).alias("paths")).count()


def collect_turns(df: DataFrame, max_turns: int = 256) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into canonical ``turns`` arrays.

    To bound memory usage, conversations longer than ``max_turns`` are split across rows with a
    zero-based ``part``. Null roles and texts become empty strings, and null ``conv_id`` rows form
    one conversation. Null turns sort last, role and text break ties, and duplicates are preserved.
    """
    turns_df = df.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    counts_df = df.groupBy("conv_id").count()
    oversized_ids = LookupTable(
        counts_df.filter(col("count") > max_turns).drop("count"), ["conv_id"]
    )
    sort_keys = [*nulls_last("turn"), "role", "text"]
    parts_df = oversized_ids.not_matching(turns_df).withColumn(
        "part", lit(0).cast("long")
    )
    if oversized_ids.row_count:
        # Salt with the input partition id to spread large numbers of identical rows across tasks.
        salted_df = oversized_ids.matching(turns_df).withColumn(
            "origin", spark_partition_id()
        )
        ranked_df = with_row_number(
            salted_df, "place", [*sort_keys, "origin"], within=["conv_id"]
        )
        part = floor((col("place") - 1) / max_turns)
        parts_df = parts_df.union(ranked_df.select(*turns_df.columns, part))
    sortable_turn = struct(*nulls_last("turn"), struct("role", "text").alias("said"))
    turns = sort_array(collect_list(sortable_turn))["said"]
    return parts_df.groupBy("conv_id", "part").agg(turns.alias("turns"))


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a JSON string; empty for null or invalid JSON."""

    def iter_leaf_paths(value: Any, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for key, child in value.items():
                name = json.dumps(key) if not key or set(key) & set(".[") else key
                yield from iter_leaf_paths(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                yield from iter_leaf_paths(child, f"{path}[]")
        elif path:
            yield path

    def extract_paths(text: str | None) -> list[str]:
        try:
            return sorted(set(iter_leaf_paths(json.loads(text or ""), "")))
        except (ValueError, RecursionError):
            return []

    def extract_batch_paths(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_paths(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    return arrow_udf(extract_batch_paths, "array<string>")(record)


def _layout_by_fingerprint(layouts: Layouts) -> dict[str, str]:
    """Map fingerprints to layout names, with one per subset of a layout's optional fields."""
    layout_names: dict[str, str] = {}
    for name, steps in layouts.items():
        required = {path for path in _collect_paths(steps) if not path.endswith("?")}
        optional = {path.rstrip("?") for path in _collect_paths(steps)} - required
        for subset_size in range(len(optional) + 1):
            for subset in combinations(optional, subset_size):
                signature = "\n".join(sorted(required.union(subset)))
                existing = layout_names.setdefault(
                    hashlib.sha256(signature.encode()).hexdigest(), name
                )
                if existing != name:
                    raise ValueError(
                        f"the layouts {existing} and {name} cannot be told apart"
                    )
    return layout_names


def _collect_paths(steps: Sequence[TurnSpec | ForEachSpec]) -> list[str]:
    return [path for step in steps for path in step.paths()]


def _extract_turns(steps: Sequence[TurnSpec | ForEachSpec], value: Column) -> Column:
    return concat(*[step.turns(value) for step in steps])


def _get_nested_field(value: Column, path: str) -> Column:
    for name in path.rstrip("?").replace("[]", "").split("."):
        value = value[name]
    return value


def _schema_from_paths(paths: Sequence[str]) -> DataType:
    """Build a nested schema with a string field at each path."""
    if not any(paths):
        return StringType()
    schema = StructType()
    parts = sorted(path.rstrip("?").partition(".") for path in paths)
    for name, group in groupby(parts, key=lambda part: part[0]):
        child_type = _schema_from_paths([subpath for *_, subpath in group])
        schema.add(
            name.removesuffix("[]"),
            ArrayType(child_type) if name.endswith("[]") else child_type,
        )
    return schema


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
