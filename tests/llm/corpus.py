"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

import random
from pathlib import Path

import duckdb

from meterline.llm.tables import SCHEMAS
from meterline.sources.datasets import table_path
from tests.support import make_df, write_parquet

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha ké li mo nu pa qui ro sü ta ve wo xi yo zan".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two WORDS",
    "É İ ß \N{KELVIN SIGN} \N{TAXI}\N{NO-BREAK SPACE}x \x00 \x85 \N{LINE SEPARATOR} end\n",
    "x" * 70_000,
]


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=120):
    """Generate ``count`` words as capitalized sentences with occasional line breaks."""
    rng, sentences = random.Random(seed), []
    while count > 0:
        length = min(count, rng.randint(6, 16))
        sentence = " ".join(words(rng, length)).capitalize()
        sentences.append(sentence + rng.choice([". ", ". ", ".\n"]))
        count -= length
    return "".join(sentences).strip()


def make_doc_rows(texts):
    """Return one row per text, plus two duplicates of the last: one exact, one with a null ID."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, rows[-1][1])]


def make_df_with_conflicting_columns(spark, rows, schema, *col_names):
    """Build a DataFrame with extra string columns that collide with internal and output names."""
    col_names = ("row", "a.b", *col_names)
    extra_schema = "".join(f", `{name}` string" for name in col_names)
    return make_df(spark, schema + extra_schema, [(*row, *col_names) for row in rows])


def write_corpus(data_dir, **tables):
    for name, rows in tables.items():
        write_parquet(table_path(data_dir, name), SCHEMAS[name], rows)
    return str(data_dir)


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()
