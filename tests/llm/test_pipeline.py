"""The injected duplicates, benchmark leaks and low-quality documents are synthetic."""

import runpy

import corpus_pipeline
from meterline.llm.token_shards import read_token_shards
from meterline.sources.scratch import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    make_df_with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_column

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    benchmark_text = prose(100, 30)
    long_text = prose(101, 20_000)
    clean = [(n, prose(n), [None, "a", "b"][n % 3]) for n in range(30)] + [
        (30, long_text, "a")
    ]
    low_quality = [
        (40, prose(40).replace(" ", "## "), "a"),
        *[(41, text, "b") for text in EDGE_CASE_TEXTS],
    ]
    duplicates = [clean[1], (50, clean[2][1], "a"), (None, *clean[3][1:])]
    duplicates.append((51, f"{long_text} More.", "b"))
    contaminated = [(60, f"{prose(60)} {benchmark_text} {prose(61)}", "a")]
    docs_df = make_df_with_conflicting_columns(
        spark,
        clean + low_quality + duplicates + contaminated,
        DOCS_SCHEMA,
        "kept",
        "size",
        "words",
    )
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)])
    columns = docs_df.columns
    ids_by_stage = {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = sorted(collect_column(docs_df, "doc_id"), key=str)

    def get_sorted_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    assert ids_by_stage["quality_rules"] == get_sorted_ids(
        clean + duplicates + contaminated
    )
    assert ids_by_stage["near_dedup"] == get_sorted_ids(clean + contaminated)
    assert ids_by_stage["decontamination"] == get_sorted_ids(clean)
    assert set(ids_by_stage["source_mix"]) <= set(get_sorted_ids(clean)) and len(
        ids_by_stage["source_mix"]
    ) > len(clean)
    assert ids_by_stage["token_shards"] == ids_by_stage["source_mix"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, documents=[], benchmark=[])
    ).isEmpty()


def test_script_writes_tokens_at_contiguous_offsets(spark, tmp_path, monkeypatch):
    documents = [(n, prose(n), "en", str(n % 2), None) for n in range(12)]
    source_dir = write_corpus(tmp_path, documents=documents, benchmark=[])
    target_dir = tmp_path / "tokens"
    monkeypatch.setattr(
        "sys.argv", ["script", "--source", source_dir, "--target", str(target_dir)]
    )
    monkeypatch.setattr("meterline.session.build_session", lambda name: spark)
    runpy.run_module("corpus_pipeline", run_name="__main__")
    token_rows = read_token_shards(spark, str(target_dir)).orderBy("start").collect()
    next_offset = 0
    for row in token_rows:
        assert row["start"] == next_offset
        next_offset += row["n_tokens"]
    assert len(token_rows) == 18
