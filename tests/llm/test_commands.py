"""All inputs in these tests, including the credential, are synthetic."""

import os

import pytest

from meterline.llm.__main__ import main
from meterline.llm.queries import TOKENIZER_NAME
from tests.llm.corpus import prose
from tests.llm.test_warc import make_arc_file
from tests.support import NOON, collect_column, make_df

INPUT_SCHEMA = (
    "doc_id long, text string, source string, weight double, quality int, item_id long, "
    "url string, fetched_at timestamp_ntz, "
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
TEXT = f"{prose(1)} password=hunter2hunter2"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner whose default source table has the columns of every input."""
    row = (
        1,
        TEXT,
        "a",
        1.0,
        1,
        1,
        "a.example",
        NOON,
        "spam",
        "a.example",
        "block",
        NOON,
    )
    table_path = str(tmp_path / "table")
    target_dir = tmp_path / "target"
    make_df(spark, INPUT_SCHEMA, [row] * 2).write.parquet(table_path)

    def run_command(command, source=table_path):
        main(
            [
                *command.format(table_path).split(),
                "--source",
                str(source),
                "--target",
                str(target_dir),
            ]
        )
        return target_dir

    return run_command


@pytest.mark.parametrize(
    "command, texts",
    [
        ("filter-urls --entries {}", []),
        ("filter-quality", [TEXT] * 2),
        ("score-quality --labels {}", [TEXT] * 2),
        ("mask-secrets", [f"{prose(1)} password=[SECRET]"] * 2),
        ("deduplicate", [TEXT]),
        ("decontaminate --benchmark {}", []),
        ("mix --weights {} --share 1.5", [TEXT] * 3),
    ],
)
def test_command_writes_output_table(spark, run, command, texts):
    assert collect_column(spark.read.parquet(str(run(command))), "text") == texts


def test_tokenize_writes_shards(run):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    assert (
        run(f"tokenize --tokenizer {tokenizer_path} --end-id 2") / "shards/00000000.rpt"
    ).exists()


def test_arc_to_warc_converts_archives(run, tmp_path):
    (tmp_path / "old.arc").write_bytes(make_arc_file(1))
    assert (
        run("arc-to-warc", tmp_path / "old.arc") / "archives/00000000.warc.gz"
    ).exists()


def test_format_chat_formats_jsonl_records(spark, run, tmp_path):
    (tmp_path / "chats.jsonl").write_text('{"prompt": "Hi", "completion": "Yes?"}')
    formatted_df = spark.read.parquet(str(run("format-chat", tmp_path / "chats.jsonl")))
    assert collect_column(formatted_df, "layout") == ["completion"]
