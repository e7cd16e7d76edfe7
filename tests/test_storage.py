from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from meterline import settings
from meterline.operators.grouping import sum_per_key
from meterline.sources.folders import ConcurrentWriteError, Folder, VersionedFolder
from meterline.sources.scratch import get_shared_folder
from meterline.sources.table import Load, Table
from tests.support import assert_same_rows, with_failing_column, make_df, collect_tuples

ROWS_SCHEMA = "key long, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), StructType.fromDDL(ROWS_SCHEMA), ["key"], file_rows=2
    )
    table.append(make_df(spark, ROWS_SCHEMA, [(0, 1), (1, 1), (4, 1)]), Load("first"))
    return table


def test_append_matches_columns_by_name_and_casts_them(spark, table):
    base_manifest = table.manifest()
    table.append(make_df(spark, "extra int, value string, key int", [(0, "7", 2)]))
    assert_same_rows(table.read(since=base_manifest), [(2, 7)])
    with pytest.raises(ValueError, match="value"):
        table.append(make_df(spark, "key long", [(3,)]))


def test_append_is_applied_once_per_idempotency_key(spark, table):
    for idempotency_key in (
        Load("first"),
        Load("feed", 0),
        Load("feed", 1),
        Load("feed", 0),
    ):
        table.append(
            make_df(spark, ROWS_SCHEMA, [(9, idempotency_key.number)]), idempotency_key
        )
    assert_same_rows(table.read().filter("key = 9"), [(9, 0), (9, 1)])


def test_failed_write_commits_no_rows_and_can_be_retried(spark, table):
    df = make_df(spark, ROWS_SCHEMA, [(2, 2)])
    with pytest.raises(Exception, match="stopped for the test"):
        table.append(
            df.union(with_failing_column(df.repartition(2), "value")), Load("second")
        )
    assert table.read().count() == 3
    table.append(df, Load("second"))
    assert table.read().count() == 4


@pytest.mark.usefixtures("any_limits")
def test_merge_rewrites_only_affected_files_and_preserves_snapshots(spark, table):
    snapshot = table.read()
    table.merge(make_df(spark, ROWS_SCHEMA, [(0, 5), (8, 6)]), ["key"])

    assert_same_rows(table.read(), [(0, 5), (1, 1), (4, 1), (8, 6)])
    assert_same_rows(snapshot, [(0, 1), (1, 1), (4, 1)])
    assert_same_rows(spark.read.parquet(*table.unused_paths()), [(0, 1), (1, 1)])


def test_merge_can_combine_and_delete_rows(spark, table):
    changes = make_df(spark, ROWS_SCHEMA, [(0, 2), (1, -1), (4, -1)])
    table.merge(
        changes,
        ["key"],
        combine=lambda df: sum_per_key(df, ["key"]).filter("value != 0"),
    )
    assert_same_rows(table.read(), [(0, 3)])


def test_merge_key_matching_is_null_safe(spark, table):
    for value in (1, 2):
        table.merge(make_df(spark, ROWS_SCHEMA, [(None, value)]), ["key"])
    assert_same_rows(table.read().filter("key IS NULL"), [(None, 2)])


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_merge_write_volume_is_independent_of_table_size(
    spark, tmp_path, configure, size
):
    configure(settings.TABLE_FILE_MAX_ROWS, 500)
    table = Table(spark, str(tmp_path), StructType.fromDDL(ROWS_SCHEMA), ["key"])
    table.append(spark.range(size).select(expr("2 * id AS key"), lit(0).alias("value")))

    def merge_and_count_written_rows(*changes):
        base_manifest = table.manifest()
        table.merge(make_df(spark, ROWS_SCHEMA, changes), ["key"])
        return table.read(since=base_manifest).count()

    assert merge_and_count_written_rows((10, 1)) == 500
    assert merge_and_count_written_rows((10, 1)) == 0
    assert merge_and_count_written_rows((11, 1), (size + 1, 1), (9 * size, 1)) == 3
    assert collect_tuples(table.read().agg(count("*"), F.sum("value"))) == [
        (size + 3, 4)
    ]


def test_write_from_stale_manifest_is_rejected(spark, table):
    stale_manifest = table.manifest()
    table.append(make_df(spark, ROWS_SCHEMA, [(2, 2)]))
    with pytest.raises(ConcurrentWriteError):
        table.append(make_df(spark, ROWS_SCHEMA, [(3, 3)]), base=stale_manifest)
    assert table.read().count() == 4


def test_compaction_reduces_file_count_and_preserves_rows_and_idempotency_keys(
    spark, table
):
    for value in range(3):
        table.append(make_df(spark, ROWS_SCHEMA, [(8, value)]))
    snapshot = table.read()
    table.compact()
    assert_same_rows(table.read(), snapshot)
    assert len(table.read().inputFiles()) == 3 < len(snapshot.inputFiles())
    assert table.manifest().has(Load("first"))


def test_table_path_is_not_treated_as_glob(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "odd [1] {a,b} *"),
        StructType.fromDDL(ROWS_SCHEMA),
        ["key"],
    )
    table.append(make_df(spark, ROWS_SCHEMA, [(1, 1)]))
    table.merge(make_df(spark, ROWS_SCHEMA, [(1, 2)]), ["key"])
    assert_same_rows(table.read(), [(1, 2)])


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    versions = VersionedFolder(Folder(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.publishing() as (staged, _):
        spark.range(3).write.parquet(staged.path)
    with pytest.raises(KeyError), versions.publishing() as (staged, _):
        spark.range(5).write.parquet(staged.path)
        raise KeyError
    assert spark.read.parquet(versions.current().path).count() == 3


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("keep")
    with Folder(spark, str(tmp_path)).temporary("work") as temp_folder:
        temp_folder.write_text("note.txt", "gone soon")
        assert Path(temp_folder.path, "note.txt").exists()
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a dummy cluster master URL."""
    context = SimpleNamespace(
        master="spark://example:7077", getCheckpointDir=lambda: None
    )
    context.setCheckpointDir = lambda folder: setattr(context, "chosen", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(session) == session.sparkContext.chosen == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_task_count_scales_with_row_count(spark):
    assert (
        settings.get_task_count(spark, 0) == settings.get_task_count(spark, 1_000) == 1
    )
    assert settings.get_task_count(spark, 400_000) == 8
    assert settings.get_task_count(spark, 2 * 10**12) == 10**6
