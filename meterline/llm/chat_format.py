"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.llm.batches import rebatch_by_size, records_to_batches
from meterline.llm.carrying import pack_columns, unpack_columns
from meterline.llm.chat_layouts import ASSISTANT, LAYOUTS, Layouts, with_canonical_turns
from meterline.llm.words import let
from meterline.operators.lookup import LookupTable
from meterline.operators.shaping import union_all, with_columns_once

_DIGEST_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped to prevent injection of these or the ``reserved`` special tokens: a
    backslash follows each token's first character, and backslashes are doubled. This is lossless.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls()}
        for token in self._controls():
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} needs two characters, no backslash, and after its first "
                    "character none that a control string begins with"
                )

    def escape(self, text: Column) -> Column:
        """Escape all special tokens and backslashes in the text."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls()
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of formatted ``text`` and ``loss_spans`` over assistant text."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.start), self.escape(turn["role"]), lit(self.separator)
            )
            body = self.escape(turn["text"])
            is_assistant = turn["role"] == ASSISTANT
            return struct(
                header.alias("head"), body.alias("body"), is_assistant.alias("learned")
            )

        def accumulate_spans(acc: Column, part: Column) -> Column:
            start = acc["length"] + length(part["head"])
            end = start + length(part["body"])
            span = struct(start.alias("start"), end.alias("end"))
            spans = concat(
                acc["spans"], array_repeat(span, part["learned"].cast("int"))
            )
            return struct((end + len(self.end)).alias("length"), spans.alias("spans"))

        def assemble(parts: Column) -> Column:
            end = lit(self.end)
            texts = transform(
                parts, lambda part: concat(part["head"], part["body"], end)
            )
            empty_spans = array().cast("array<struct<start: int, end: int>>")
            initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
            spans = aggregate(parts, initial_acc, accumulate_spans)["spans"]
            return struct(
                array_join(texts, "").alias("text"), spans.alias("loss_spans")
            )

        return let(transform(turns, render_turn), assemble)

    def parse(self, text: Column) -> Column:
        """Parse formatted text into an array of turns."""

        def parse_turn(block: Column) -> Column:
            after_start = substr(block, lit(len(self.start) + 1))
            role = substring_index(after_start, self.separator, 1)
            body = substring_index(block, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(array_remove(split(text, re.escape(self.end)), ""), parse_turn)

    def under_mask(self, text: Column, spans: Column) -> Column:
        """Return the unescaped text within the loss spans, concatenated without a separator."""
        pieces = transform(
            spans, lambda s: substr(text, s["start"] + 1, s["end"] - s["start"])
        )
        return self.unescape(array_join(pieces, ""))

    def _controls(self) -> list[str]:
        return [self.start, self.separator, self.end, *self.reserved]


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Apply ``with_canonical_turns`` and add the formatted ``text`` and its ``loss_spans``.

    Each span is a zero-based, end-exclusive code point range over one escaped assistant message.
    Both columns are null if no layout matches. Requires no shuffle and never truncates text.
    """
    canonical_df = with_canonical_turns(records_df, layouts)
    packed_df = canonical_df.select(pack_columns(canonical_df), "turns")
    rendered_df = with_columns_once(
        packed_df, {"rendered": template.render(col("turns"))}
    )
    return unpack_columns(rendered_df.select("*", "rendered.*"), "text", "loss_spans")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows and compute counts and checksums per ``conv_id``, in ``part`` order.

    Returns ``n_turns``, ``turns_sha256`` (over role, newline, text and newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (over the text in the loss spans) and ``formatted_chars``,
    for reconciliation with the source data. Rows with null text are skipped. Only multi-part
    conversations are shuffled; their parts are hashed sequentially, as SHA-256 requires.
    """
    text, turns = col("text"), col("turns")
    lines = transform(turns, lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parts_df = (
        formatted_df.where(text.isNotNull())
        .select(
            "conv_id", "part", text, "loss_spans", template.parse(text).alias("turns")
        )
        .select(
            "conv_id",
            "part",
            size(turns).alias("n_turns"),
            array_join(lines, "").alias("lines"),
            template.under_mask(text, col("loss_spans")).alias("learned"),
            length(text).alias("formatted_chars"),
        )
    )
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_FIELDS)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    counts_df = formatted_df.groupBy("conv_id").count()
    multipart_ids = LookupTable(
        counts_df.where(col("count") > 1).drop("count"), ["conv_id"]
    )
    multipart_df = multipart_ids.matching(parts_df).repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "part")

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records_to_batches(_iter_digests(batches), arrow_schema, "turns_sha256")

    return union_all(
        df.mapInArrow(compute_digests, schema)
        for df in (multipart_ids.not_matching(parts_df), sorted_df)
    )


def _iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    parts = (
        part
        for batch in rebatch_by_size(batches, "lines")
        for part in batch.to_pylist()
    )
    for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["learned"].encode())
            part["loss_chars"] = len(part["learned"])
            totals = {name: total + part[name] for name, total in totals.items()}
        hashes = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **hashes}
