"""Tests for the batch, incremental and reload record jobs, using synthetic names and errors."""

import gzip
import logging
import os
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from meterline import settings
from meterline.records.errors import ExtractError, LoadError, TransformError, stage
from meterline.records.etl import RunCounts, get_loaded_tables, run_etl
from meterline.records.incremental import RecordStore
from meterline.records.reload import LatestRecords
from meterline.records.validation import ValidationRules
from meterline.schemas import RECORD_FILES
from meterline.sources.csv_sources import DeliveryTableSource, NamedFiles, GlobSource
from meterline.sources.folders import Folder
from meterline.sources.scratch import get_shared_folder
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    make_delivery,
    get_file_mtimes,
    make_df,
    collect_tuples,
)

DIRTY_CSV = """id,name,amount,note
1,Ada,10.50,plain
2,,3.00,no name
3,Bo,abc,bad amount
4,,abc,fails both
5, ,7,name is one space
6,0,-2.5,name is zero
7,Cy,,empty amount
8,"Di ""D"", Jr",1e3,quoted

9,Eve,4,"two
lines"
10,Flo,5
11,Gus,6,long,surplus
1,Ada,10.50,plain
12,Hal
"""


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "dirty.csv").write_text(DIRTY_CSV)
    (folder / "extra.csv").write_text("branch,amount,name,id\nNorth,1_000,Ivy,13\n")
    (folder / "no_amount.csv").write_text("id,name,amt\n14,Jo,1\n15,,2\n")
    (folder / "no_name.csv").write_text("id,note\n16,nobody\n")
    return folder


def source(spark, *deliveries):
    return DeliveryTableSource(make_df(spark, RECORD_FILES, deliveries))


def get_file_statuses(tables):
    return dict(
        collect_tuples(
            tables.files().select(substring_index("file_path", "/", -1), "status")
        )
    )


def test_etl_splits_input_into_clean_rejected_and_failed(
    spark, inbox, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "meterline"):
        result = run_etl(spark, str(inbox), str(tmp_path / "out"), "STAGING")

    assert result.counts == RunCounts(4, 1, 15, 9, 3, 3, 9)
    assert_same_rows(
        result.tables.clean().select("id", "name", "amount", "note", "other_fields"),
        [
            *[("1", "Ada", 10.5, "plain", [])] * 2,
            ("5", " ", 7.0, "name is one space", []),
            ("6", "0", -2.5, "name is zero", []),
            ("8", 'Di "D", Jr', 1000.0, "quoted", []),
            ("9", "Eve", 4.0, "two\nlines", []),
            ("10", "Flo", 5.0, None, []),
            ("11", "Gus", 6.0, "long", []),
            ("13", "Ivy", 1000.0, None, [("branch", "North")]),
        ],
    )
    assert_same_rows(
        result.tables.rejected().select("record_text", "amount", "reject_reason"),
        [
            ("2,,3.00,no name", "3.00", "missing_name"),
            ("4,,abc,fails both", "abc", "missing_name"),
            ("16,nobody", None, "missing_name"),
            ("3,Bo,abc,bad amount", "abc", "invalid_amount"),
            ("7,Cy,,empty amount", None, "invalid_amount"),
            ("12,Hal", None, "invalid_amount"),
        ],
    )
    assert collect_column(result.tables.failed_files(), "file_path")[0].endswith(
        "no_amount.csv"
    )
    assert "STAGING" in caplog.text
    assert "Kept 9 of 15 records and loaded 9" in caplog.text

    partition_path = tmp_path / "out/v00000001/rejected/reject_reason=invalid_amount"
    assert sorted(collect_column(spark.read.parquet(str(partition_path)), "id")) == [
        "12",
        "3",
        "7",
    ]


def test_etl_is_idempotent(spark, inbox, tmp_path):
    def run_and_collect():
        tables = run_etl(spark, str(inbox / "dirty.csv"), str(tmp_path / "out")).tables
        return [
            df.toArrow() for df in (tables.clean(), tables.rejected(), tables.files())
        ]

    for first, second in zip(run_and_collect(), run_and_collect()):
        assert_same_rows(first, second)


@pytest.mark.parametrize("name", ["missing.csv", "missing.parquet", "missing*.csv"])
def test_missing_source_fails_before_any_write(spark, tmp_path, name):
    with pytest.raises(ExtractError, match="^extract failed"):
        run_etl(spark, str(tmp_path / name), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_unreadable_source_raises_extract_error(spark, tmp_path):
    (tmp_path / "files.parquet").write_text("this is no Parquet file")
    with pytest.raises(ExtractError):
        run_etl(spark, str(tmp_path / "files.parquet"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_unwritable_target_raises_load_error(spark, inbox):
    with pytest.raises(LoadError, match="^load failed"):
        run_etl(spark, str(inbox), str(inbox / "dirty.csv"))


@pytest.mark.parametrize("name", ["_march.csv", ".march.csv", "march [1],*.csv"])
def test_explicit_path_allows_hidden_files_and_glob_characters(spark, tmp_path, name):
    (tmp_path / name).write_text(DIRTY_CSV)
    assert (
        run_etl(spark, str(tmp_path / name), str(tmp_path / "out")).counts.loaded == 8
    )


@pytest.mark.usefixtures("any_limits")
def test_each_file_in_folder_is_reported_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = RecordStore(spark, str(tmp_path / "store"))
    inbox.mkdir()
    files = {
        "plain.csv": (b"name,amount\nAda,1", "loaded"),
        "zero bytes.csv": (b"", "loaded"),
        "blank.csv": (b"\n\n", "loaded"),
        "blank.csv.gz": (gzip.compress(b"\n\n"), "loaded"),
        "empty.csv.gz": (gzip.compress(b""), "loaded"),
        "latin.csv": (b"name,amount\nAda,1\nCaf\xe9,2", "unreadable"),
        "_march.csv": (b"name,amount\nBo,2", "hidden"),
        ".april.csv": (b"name,amount\nCy,3", "hidden"),
    }
    for name, (content, _) in {**files, "_SUCCESS": (b"", None)}.items():
        (inbox / name).write_bytes(content)
    added = store.load_new_files(GlobSource(spark, str(inbox)))
    assert get_file_statuses(added) == {
        name: status for name, (_, status) in files.items()
    }
    assert added.files().count() == len(files) and added.clean().count() == 1
    assert store.load_new_files(GlobSource(spark, str(inbox))) is None


@pytest.mark.usefixtures("any_limits")
def test_file_list_source_isolates_failures_per_file(spark, inbox, tmp_path, caplog):
    (inbox / "_good.csv.gz").write_bytes(gzip.compress(DIRTY_CSV.encode()))
    (inbox / "cut.csv.gz").write_bytes(gzip.compress(DIRTY_CSV.encode())[:-20])
    expected = {
        "_good.csv.gz": "loaded",
        "cut.csv.gz": "unreadable",
        "extra.csv": "loaded",
        "no_amount.csv": "failed",
        "*.csv": "not_found",
    }
    file_source = NamedFiles.at(
        spark, *[str(inbox / name) for name in [*expected, "extra.csv"]]
    )
    result = run_etl(spark, file_source, str(tmp_path / "out"))
    assert get_file_statuses(result.tables) == expected and result.counts.loaded == 9
    assert f"extract failed: file:{inbox}/*.csv: not_found" in caplog.text


def test_run_with_no_readable_files_preserves_existing_tables(spark, inbox, tmp_path):
    target = str(tmp_path / "out")
    run_etl(spark, str(inbox / "extra.csv"), target)
    (tmp_path / "hidden").mkdir()
    (tmp_path / "hidden/_march.csv").write_text(DIRTY_CSV)
    for unreadable_source in (
        str(tmp_path / "hidden"),
        NamedFiles.at(spark, str(inbox / "missing.csv")),
    ):
        with pytest.raises(ExtractError, match="no file that could be read"):
            run_etl(spark, unreadable_source, target)
    assert collect_column(get_loaded_tables(spark, target).clean(), "name") == ["Ivy"]


def test_failure_at_any_rename_preserves_existing_tables(
    spark, inbox, tmp_path, monkeypatch
):
    target = str(tmp_path / "out")
    original_publish = Folder.publish_as
    run_etl(spark, str(inbox / "extra.csv"), target)

    def failing_publish(staged, destination):
        if next(rename_counter) == failure_index:
            raise OSError("stopped for the test")
        original_publish(staged, destination)

    monkeypatch.setattr(Folder, "publish_as", failing_publish)
    for failure_index in range(4):
        rename_counter = count()
        with pytest.raises(Exception, match="stopped for the test"):
            run_etl(spark, str(inbox / "dirty.csv"), target)
        assert collect_column(get_loaded_tables(spark, target).clean(), "name") == [
            "Ivy"
        ]
    run_etl(spark, str(inbox / "dirty.csv"), target)
    assert get_loaded_tables(spark, target).clean().count() == 8


@pytest.mark.usefixtures("tight_limits")
def test_unclosed_quote_fails_only_affected_file(spark, inbox, tmp_path, configure):
    configure(settings.RECORD_MAX_BYTES, 1_000)
    (inbox / "runaway.csv").write_text('name,amount\nAda,1\n"Bo,2\n' + "Cy,3\n" * 500)
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(scratch_dir.rglob("*.parquet"))
    result = run_etl(spark, str(inbox), str(tmp_path / "out"))
    assert get_file_statuses(result.tables)["runaway.csv"] == "oversized_record"
    assert result.counts == RunCounts(5, 2, 15, 9, 3, 3, 9)
    assert set(scratch_dir.rglob("*.parquet")) == files_before


def test_backlog_is_split_by_files_per_run_limit(spark, inbox, tmp_path, configure):
    configure(settings.FILES_PER_RUN, 15)
    for i in range(26):
        (inbox / f"{i}.csv").write_text("name,amount\nAda,1")
    store = RecordStore(spark, str(tmp_path / "store"))
    added = store.load_new_files(GlobSource(spark, str(inbox)))
    assert store.has_run(2) and not store.has_run(3)
    assert (added.files().count(), added.clean().count()) == (30, 35)


def test_stage_error_preserves_cause():
    with pytest.raises(TransformError, match="^transform failed") as exc_info, stage(
        TransformError
    ):
        raise KeyError("amount")
    assert isinstance(exc_info.value.__cause__, KeyError)


def test_validation_rules_support_custom_columns(spark):
    rules = ValidationRules(required=("payer", "branch"), numeric=("net", "tax"))
    rows = [("a", "b", "1", "2"), ("a", "", "x", "2"), ("a", "b", "1", None)]
    df = make_df(spark, "payer string, branch string, net string, tax string", rows)
    assert_same_rows(rules.clean(df), [("a", "b", 1.0, 2.0)])
    assert collect_column(rules.rejected(df), "reject_reason") == [
        "missing_branch",
        "invalid_tax",
    ]
    assert_same_rows(rules.counts(df), [(3, 1, 0, 1, 0, 1)])


def test_files_are_loaded_exactly_once_after_interrupted_run(spark, tmp_path):
    text = "name,amount\nAda,1\n,2\n"
    files = [
        make_delivery(1, text, "same.csv"),
        make_delivery(2, ""),
        make_delivery(3, text, "same.csv"),
    ]
    RecordStore(spark, str(tmp_path)).load_new_files(source(spark, *files[:2]))
    first_run_mtimes = get_file_mtimes(tmp_path)

    RecordStore(spark, str(tmp_path)).write_new_files(source(spark, *files))
    store = RecordStore(spark, str(tmp_path))
    assert collect_column(store.tables().clean(), "file_id") == [1]

    assert collect_column(
        store.load_new_files(source(spark, *files)).files(), "file_id"
    ) == [3]
    assert sorted(collect_column(store.tables().clean(), "file_id")) == [1, 3]
    assert sorted(collect_column(store.tables().rejected(), "file_id")) == [1, 3]
    final_mtimes = get_file_mtimes(tmp_path)
    assert first_run_mtimes.items() <= final_mtimes.items()

    assert store.load_new_files(source(spark, *files)) is None
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_processed_files_are_not_reopened(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = RecordStore(spark, str(tmp_path / "store"))
    inbox.mkdir()
    processed_file = inbox / "first.csv.gz"
    processed_file.write_bytes(gzip.compress(b"name,amount\nAda,1"))
    store.load_new_files(GlobSource(spark, str(inbox)))

    # Corrupt the file while preserving its size and modification time.
    file_stat = processed_file.stat()
    processed_file.write_bytes(b"?" * file_stat.st_size)
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    (inbox / "a+b {2} 100%.csv").write_text("name,amount\nBo,2")
    added = store.load_new_files(GlobSource(spark, str(inbox)))
    assert collect_column(added.files(), "file_path") == [
        f"file:{inbox}/a+b {{2}} 100%.csv"
    ]
    assert sorted(collect_column(store.tables().clean(), "name")) == ["Ada", "Bo"]


def test_reload_keeps_latest_valid_version_per_path(spark, tmp_path, caplog):
    next_day = NOON + timedelta(1)
    stale_time = datetime(2020, 1, 1)
    latest = LatestRecords(spark, str(tmp_path))
    paths = ["replaced", "emptied", "broken", "tied"]
    initial_files = [
        make_delivery(file_id, "name,amount\nold,1", path)
        for file_id, path in enumerate(paths)
    ]
    latest.merge(source(spark, *initial_files))
    updates = source(
        spark,
        make_delivery(10, "name,amount\nnew,2\nnew,2", "replaced", next_day),
        make_delivery(11, "name,amount\n,2", "emptied", next_day),
        make_delivery(12, "name,amt\nnew,2", "broken", next_day),
        make_delivery(13, "name,amount\nnew,2", "tied"),
    )
    latest.merge(updates)
    mtimes_after_merge = get_file_mtimes(tmp_path)
    assert "Left out 1 files, among them broken" in caplog.text

    latest.merge(updates)
    latest.merge(
        source(spark, make_delivery(20, "name,amount\nstale,3", "emptied", stale_time))
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_merge
    assert_same_rows(
        latest.read().select("file_path", "name"),
        [("replaced", "new"), ("replaced", "new"), ("broken", "old"), ("tied", "new")],
    )
