"""All conversations in these tests are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, struct, to_json

from meterline.llm.chat_format import (
    ChatTemplate,
    compute_conversation_digests,
    format_chats,
)
from meterline.llm.chat_layouts import (
    LAYOUTS,
    TurnSpec,
    collect_turns,
    count_unknown_layouts,
    with_canonical_turns,
)
from meterline.llm.tables import SCHEMAS
from tests.llm.corpus import make_df_with_conflicting_columns
from tests.support import assert_same_rows, collect_column, make_df, collect_tuples

RECORDS_SCHEMA = "record string"
CONVERSATION = [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": "Yes?"}]
RECORDS_BY_FORMAT = {
    "messages": {
        "messages": [{"content": t["text"], "role": t["role"]} for t in CONVERSATION]
    },
    "message_parts": {
        "messages": [
            {"role": "user", "content": [{"type": "text", "text": "H"}, {"text": "i"}]},
            {"role": "assistant", "content": [{"text": "Yes?"}]},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "bot", "value": "Yes?"},
        ]
    },
    "exchanges": {"dialog": {"exchanges": [{"request": "Hi", "reply": "Yes?"}]}},
    "turns": {"turns": CONVERSATION},
    "instruction": {"system": None, "instruction": "Hi", "input": "", "output": "Yes?"},
    "completion": {
        "completion": "Yes?",
        "prompt": "Hi",
        "meta": {"prompt": [1, {"a": 2}]},
    },
    "question": {"question": "Hi", "answer": "Yes?"},
}


def records(spark, *values):
    return make_df(spark, RECORDS_SCHEMA, [(json.dumps(value),) for value in values])


def test_all_layouts_normalize_to_same_canonical_turns(spark):
    normalized_df = with_canonical_turns(records(spark, *RECORDS_BY_FORMAT.values()))
    assert collect_tuples(normalized_df.select("layout", "turns")) == [
        (name, CONVERSATION) for name in LAYOUTS
    ]
    assert len(set(collect_column(normalized_df, "fingerprint"))) == len(LAYOUTS)


def test_optional_fields_add_or_extend_turns(spark):
    record = {"system": "Be brief.", "instruction": "Add.", "input": "1 1", "output": 2}
    (turns,) = collect_column(with_canonical_turns(records(spark, record)), "turns")
    expected = [("system", "Be brief."), ("user", "Add.\n\n1 1"), ("assistant", "2")]
    assert [tuple(turn.values()) for turn in turns] == expected


def test_unknown_layouts_are_preserved_and_parsed_once_registered(spark):
    pair_record = json.dumps({"pair": {"q": "Hi", "a": "Yes?"}})
    texts = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        '{"prompt": "alone"}',
        '{"pair.q": 1}',
        pair_record,
        pair_record,
    ]
    records_df = make_df_with_conflicting_columns(
        spark, zip(texts), RECORDS_SCHEMA, "turns", "text", "rendered"
    )
    formatted_df = format_chats(records_df)
    assert (
        collect_tuples(formatted_df.select("layout", "text", "rendered"))
        == [(None, None, "rendered")] * 8
    )
    assert (["pair.a", "pair.q"], 2) in collect_tuples(
        count_unknown_layouts(records_df)
    )

    layouts = {
        **LAYOUTS,
        "pair": [TurnSpec(["pair.q"], "user"), TurnSpec(["pair.a"], "assistant")],
    }
    assert (
        collect_column(with_canonical_turns(records_df, layouts), "turns")
        == [None] * 6 + [CONVERSATION] * 2
    )
    with pytest.raises(ValueError, match="cannot be told apart"):
        with_canonical_turns(records_df, {**layouts, "again": layouts["pair"]})


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ())]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    control_tokens = [template.start, template.separator, template.end]
    fragments = [
        *control_tokens,
        *[token[1:] for token in control_tokens],
        *"\\\\<[$\n\r a\N{TAXI}",
        "</s>",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", make_random_text()]),
                "text": make_random_text(),
            }
            for _ in range(3)
        ]
        for _ in range(300)
    ]
    formatted_df = format_chats(
        records(spark, *[{"turns": turns} for turns in chats]), template
    )
    assert all(
        text.count(token) == 3
        for text in collect_column(formatted_df, "text")
        for token in control_tokens
    )
    assert collect_column(formatted_df, template.parse(col("text"))) == chats
    assistant_texts = [
        "".join(t["text"] for t in turns if t["role"] == "assistant") for turns in chats
    ]
    assert (
        collect_column(
            formatted_df, template.under_mask(col("text"), col("loss_spans"))
        )
        == assistant_texts
    )


def compute_expected_digests(rows):
    def sort_key(row):
        return row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id in {row[0] for row in rows}:
        turns = [
            sort_key(row)[2:] for row in sorted(rows, key=sort_key) if row[0] == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("count", [0, 400])
def test_large_conversation_is_chunked_and_aggregated_into_one_digest(spark, count):
    rng = random.Random(2)
    roles = ["user", "assistant", None]
    texts = [None, "a", "é\\"]
    column_values = [[1, 1, 1, 2, None], [None, *range(60)], roles, texts]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
    chunks_df = collect_turns(
        make_df(spark, SCHEMAS["conversations"], rows), max_turns=16
    )
    formatted_df = format_chats(
        chunks_df.withColumn("record", to_json(struct("turns")))
    )
    assert formatted_df.filter("size(turns) > 16").isEmpty()
    digests_df = compute_conversation_digests(formatted_df).drop("formatted_chars")
    assert_same_rows(digests_df, compute_expected_digests(rows))
