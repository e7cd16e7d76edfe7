"""Entry points that run the record jobs on a data directory. Tables go to shared scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.functions.clock import timestamp_ntz_literal
from meterline.records import inspection, repairs, resends, summaries
from meterline.records.etl import run_etl
from meterline.records.incremental import RecordStore, daily_loads
from meterline.records.loading import COUNT_COLUMNS, validate_records, write_file_report
from meterline.records.reload import LatestRecords
from meterline.records.validation import RECORD_RULES, ValidationRules, write_rejects
from meterline.schemas import RECORD_TEXT
from meterline.sources.csv_sources import DeliveryTableSource
from meterline.sources.datasets import read_parquet, read_table, table_path
from meterline.sources.scratch import new_scratch_path

# Cutoff date for jobs that load in two steps: files that landed before it go in the first load.
SECOND_LOAD_FROM = date(2024, 2, 15)


def _read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeliveryTableSource(read_table(spark, data_dir, "record_files")).records()


def _is_in_first_load() -> Column:
    return col("landed_at") < timestamp_ntz_literal(SECOND_LOAD_FROM)


def records_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSV files and return the stored clean table."""
    result = run_etl(
        spark, table_path(data_dir, "record_files"), new_scratch_path(spark, "etl")
    )
    return result.tables.clean().select("file_id", *RECORD_TEXT.names)


def records_etl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each delivered file's status and its valid and rejected record counts."""
    validated_df = validate_records(_read_delivered_records(spark, data_dir))
    tables = write_file_report(validated_df, new_scratch_path(spark, "run-report"))
    return tables.files().select("file_id", "status", *COUNT_COLUMNS)


def records_etl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads, leaving the first uncommitted, and return daily totals."""
    files = read_table(spark, data_dir, "record_files")
    store = RecordStore(spark, new_scratch_path(spark, "record-store"))
    store.write_new_files(DeliveryTableSource(files.filter(_is_in_first_load())))
    store.load_new_files(DeliveryTableSource(files))
    store.load_new_files(DeliveryTableSource(files))
    return daily_loads(store.tables())


def records_reload_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier files, merge the later ones, and return each path's current records."""
    files = read_table(spark, data_dir, "record_files")
    latest_records = LatestRecords(spark, new_scratch_path(spark, "latest-records"))
    latest_records.merge(DeliveryTableSource(files.filter(_is_in_first_load())))
    latest_records.merge(DeliveryTableSource(files.filter(~_is_in_first_load())))
    return latest_records.read().select("file_path", "file_id", *RECORD_TEXT.names)


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged records in each resent file."""
    return resends.diff_resent_files(
        DeliveryTableSource(read_table(spark, data_dir, "record_files"))
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every delivered file as a string, named by its file's header."""
    return inspection.fields_by_name(_read_delivered_records(spark, data_dir))


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered records with too few or too many fields."""
    return inspection.ragged_records(_read_delivered_records(spark, data_dir))


def csv_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the delivered files to expose misspelt, new and empty columns."""
    return inspection.field_profile(_read_delivered_records(spark, data_dir))


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have a name, leaving the amount as a string."""
    return ValidationRules(required=("name",)).clean(
        read_table(spark, data_dir, "raw_records")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw record amounts and drop records with a non-numeric one. A name is not required."""
    return ValidationRules(numeric=("amount",)).clean(
        read_table(spark, data_dir, "raw_records")
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have both a name and a numeric amount."""
    return RECORD_RULES.clean(read_table(spark, data_dir, "raw_records"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every rejected record with its original text and first failed rule."""
    rejected_df = RECORD_RULES.rejected(read_table(spark, data_dir, "raw_records"))
    path = new_scratch_path(spark, "rejected")
    write_rejects(rejected_df, path)
    return read_parquet(spark, [path], rejected_df.schema)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, valid and per-reason rejected record counts for each extraction run."""
    return RECORD_RULES.counts(read_table(spark, data_dir, "raw_records"), ["run_id"])


def invalid_amount_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount formats that cause rejections, each with its counts and an example."""
    return summaries.invalid_amount_patterns(read_table(spark, data_dir, "raw_records"))


def amount_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for rejected amounts that parse unambiguously, such as ``$1,200.50``."""
    return repairs.suggest_amount_repairs(read_table(spark, data_dir, "raw_records"))


def amount_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the valid amounts per name, counting NaN and infinite values separately."""
    return summaries.totals_by_name(read_table(spark, data_dir, "raw_records"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that appear in more than 0.2% of the records that have a name."""
    return summaries.frequent_names(read_table(spark, data_dir, "raw_records"))
