import json

import pytest

from meterline.catalog import QUERIES
from meterline.cli import main
from meterline.plans.copies import StoreCopies
from meterline.records.incremental import RecordStore
from meterline.records.reload import LatestRecords
from meterline.sources.datasets import table_path
from meterline.trips.store import TripStore
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    get_file_mtimes,
    make_message,
    trip,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def payments(tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text("name,amount\nAda,1\n,2\n")
    return path


def test_etl_reads_source_path_from_env_var(
    run, payments, tmp_path, monkeypatch, caplog
):
    monkeypatch.setenv("DATA_FILEPATH", str(payments))
    monkeypatch.setenv("PIPELINE_ENV", "STAGING")
    counts = json.loads(run("etl", "--target", tmp_path / "out"))
    assert (counts["total"], counts["kept"], counts["loaded"]) == (2, 1, 1)
    assert "environment STAGING" in caplog.text


def test_etl_requires_source(tmp_path, monkeypatch, capsys):
    monkeypatch.delenv("DATA_FILEPATH", raising=False)
    with pytest.raises(SystemExit):
        main(["etl", "--target", str(tmp_path)])
    assert "--source" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_etl_logs_failed_stage_and_exits_nonzero(tmp_path, caplog):
    assert (
        main(
            [
                "etl",
                "--source",
                str(tmp_path / "missing.csv"),
                "--target",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "extract failed" in caplog.text


def test_incremental_loads_are_idempotent(spark, run, payments, tmp_path):
    for command in ("load-new", "reload") * 2:
        run(command, "--source", payments, "--target", tmp_path / command)
    assert RecordStore(spark, str(tmp_path / "load-new")).tables().clean().count() == 1
    assert LatestRecords(spark, str(tmp_path / "reload")).read().count() == 1


def test_store_round_trips_through_csv_after_append_and_upsert(spark, run, tmp_path):
    store_path = tmp_path / "store"
    feed = [make_message(1, 2, pickup_zone="corrected")]
    data_dir = write_tables(
        tmp_path, new_trips=[trip(received_at=NOON)], trip_feed=feed
    )
    run("generate", "--rows", 30, "--seed", 1, "--target", store_path)
    for _ in range(2):
        run(
            "append",
            "--source",
            table_path(data_dir, "new_trips"),
            "--target",
            store_path,
            "--load",
            "a",
        )
    run("upsert", "--source", table_path(data_dir, "trip_feed"), "--target", store_path)
    assert "v00000001" in run("compact", "--target", store_path)
    export_result = json.loads(
        run("export-csv", "--source", store_path, "--target", tmp_path / "csv")
    )
    counts_json = run(
        "import-csv",
        "--source",
        export_result["trips_path"],
        "--target",
        tmp_path / "back",
    )

    assert json.loads(counts_json) == {"loaded": 31, "refused": 0}
    imported_df = spark.read.parquet(str(tmp_path / "back/v00000001/trips"))
    assert_same_rows(imported_df, TripStore(spark, str(store_path)).read())
    assert collect_column(imported_df.filter("trip_id = 2"), "pickup_zone") == [
        "corrected"
    ]


def test_load_files_treats_paths_literally(run, payments, tmp_path):
    counts = json.loads(
        run("load-files", payments, tmp_path / "*.csv", "--target", tmp_path / "o")
    )
    assert (counts["files"], counts["failed_files"], counts["loaded"]) == (2, 1, 1)


def test_copy_persists_and_stays_in_sync_until_dropped(spark, run, tmp_path):
    store_path = tmp_path / "store"
    data_dir = write_tables(tmp_path, trip_feed=[make_message(1, 2, pickup_zone="Z")])
    run("generate", "--rows", 30, "--target", store_path)
    assert json.loads(run("create-copy", "by_zone_fare", "--target", store_path)) == {
        "changed": True
    }
    run("upsert", "--source", table_path(data_dir, "trip_feed"), "--target", store_path)
    assert StoreCopies(TripStore(spark, str(store_path)))["by_zone_fare"].is_current()
    run(
        "list-zone",
        "--source",
        store_path,
        "--zone",
        "Z",
        "--output",
        tmp_path / "listing",
    )
    assert collect_column(spark.read.parquet(str(tmp_path / "listing")), "trip_id") == [
        2
    ]
    for expected_changed in (True, False):
        assert (
            json.loads(run("drop-copy", "by_zone_fare", "--target", store_path))[
                "changed"
            ]
            is expected_changed
        )


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("create", "trips", "trips"),
        ("insert-batches", "trip_feed", "trips"),
        ("stream-append", "new_trips", "trips"),
        ("stream-upsert", "trip_feed", "trips"),
        ("stream-reject-rates", "raw_records", "hourly"),
        ("stream-hourly-revenue", "new_trips", "totals"),
        ("stream-zone-revenue", "new_trips", "totals"),
    ],
)
def test_command_writes_output_table(run, odd_dir, tmp_path, command, table, written):
    extra_args = (
        ["--stored", table_path(odd_dir, "trips")]
        if command == "stream-zone-revenue"
        else []
    )
    run(
        command,
        "--source",
        table_path(odd_dir, table),
        "--target",
        tmp_path,
        *extra_args
    )
    assert get_file_mtimes(tmp_path / written)


def test_queries_are_listed_and_run_by_name(spark, run, odd_dir, tmp_path):
    assert len(run("list").splitlines()) == len(QUERIES)
    run(
        "query",
        "trip_quality_audit",
        "--source",
        odd_dir,
        "--output",
        tmp_path / "audit",
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 8
