"""Shared logic for CSV loads: validate the records and write the three output tables.

``clean``
    Valid records. Columns other than id, name, amount and note pass through in ``other_fields``.
``rejected``
    Rejected records with their original text, partitioned by reason. On disk, the amount is
    stored in the column ``amount_text``.
``files``
    One row per file with its status and counts. A file fails if it has records with a name but no
    amount column, and an unreadable file has its read error as its status. Neither adds records
    to the other tables, and the remaining files still load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    map_filter,
    transform_values,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from meterline.functions.csv_text import field_at
from meterline.functions.number_text import to_number
from meterline.operators.lookup import LookupTable
from meterline.operators.shaping import with_columns_once
from meterline.records.validation import (
    INVALID_AMOUNT,
    MISSING_NAME,
    REJECT_REASON_COL,
    RECORD_RULES,
)
from meterline.schemas import FILE_IDENTITY, RECORD_TEXT
from meterline.sources.datasets import read_parquet
from meterline.sources.folders import Folder, as_glob
from meterline.sources.split_files import PROBLEM_COL, PROBLEMS

LOADED, FAILED = "loaded", "failed"
COUNT_COLUMNS = ("total", "kept", MISSING_NAME, INVALID_AMOUNT)

# A record's outcome is LOADED or its reject reason; row 0 gets its file's read error or _HEADER.
# In a file with no amount column, records with a name are FAILED and the rest are _UNDECIDED.
# A single FAILED record fails the file, so its _UNDECIDED records are discarded too.
_OUTCOME = "outcome"
_HEADER = "header"
_UNDECIDED = "undecided"

_LINEAGE_FIELDS = [*FILE_IDENTITY, StructField("record_no", LongType())]
CLEAN_SCHEMA = StructType(
    [
        *_LINEAGE_FIELDS,
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("amount", DoubleType()),
        StructField("note", StringType()),
        StructField("other_fields", MapType(StringType(), StringType())),
    ]
)
REJECTED_SCHEMA = StructType(
    [
        *_LINEAGE_FIELDS,
        *RECORD_TEXT,
        StructField("record_text", StringType()),
        StructField(REJECT_REASON_COL, StringType()),
    ]
)
FILES_SCHEMA = StructType(
    [
        *FILE_IDENTITY,
        StructField("status", StringType()),
        *[StructField(name, LongType()) for name in COUNT_COLUMNS],
    ]
)


def validate_records(records: DataFrame) -> DataFrame:
    """Map CSV fields to columns using each file's header, and add each record's reject reason.

    Header rows (``record_no`` 0) are retained so that every file is accounted for. Their values
    and reject reason are null.
    """
    positions = col("positions")
    fields = col("fields")
    is_record = col("record_no") > 0
    other_positions = map_filter(
        positions, lambda name, _: ~name.isin(RECORD_TEXT.names)
    )
    field_exprs = {
        name: field_at(fields, positions[name]) for name in RECORD_TEXT.names
    }
    field_exprs["other_fields"] = transform_values(
        other_positions, lambda _, index: field_at(fields, index)
    )
    parsed_df = records.withColumns(
        {name: when(is_record, expr) for name, expr in field_exprs.items()}
    )
    validated_df = with_columns_once(
        parsed_df, {REJECT_REASON_COL: when(is_record, RECORD_RULES.first_failure())}
    )
    reason = col(REJECT_REASON_COL)
    has_amount = positions["amount"].isNotNull()
    outcome = (
        when(~is_record, coalesce(PROBLEM_COL, lit(_HEADER)))
        .when(has_amount, coalesce(reason, lit(LOADED)))
        .when(reason == MISSING_NAME, _UNDECIDED)
        .otherwise(FAILED)
    )
    return validated_df.select(
        *CLEAN_SCHEMA.names,
        REJECT_REASON_COL,
        when(reason.isNotNull(), col("record_text")).alias("record_text"),
        positions["name"].isNotNull().alias("has_name"),
        has_amount.alias("has_amount"),
        outcome.alias(_OUTCOME),
    )


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Aggregate row outcomes into the ``files`` table. Counts are null for files not loaded."""
    outcome = col(_OUTCOME)
    counts_df = validated_df.groupBy(*FILE_IDENTITY.names).agg(
        F.max(when(outcome.isin(FAILED, *PROBLEMS), outcome)).alias("fault"),
        count_if(outcome != _HEADER).alias("total"),
        count_if(outcome == LOADED).alias("kept"),
        count_if(outcome.isin(MISSING_NAME, _UNDECIDED)).alias(MISSING_NAME),
        count_if(outcome == INVALID_AMOUNT).alias(INVALID_AMOUNT),
    )
    return counts_df.select(
        *FILE_IDENTITY.names,
        coalesce("fault", lit(LOADED)).alias("status"),
        *[when(isnull("fault"), col(name)).alias(name) for name in COUNT_COLUMNS],
    )


def write_file_report(validated_df: DataFrame, path: str) -> RecordTables:
    """Write only the ``files`` table to a new directory."""
    build_file_report(validated_df).write.parquet(f"{path}/files")
    return RecordTables(Folder(validated_df.sparkSession, path))


def write_tables(records: DataFrame, output_dir: Folder) -> RecordTables:
    """Validate CSV records and write all three tables to a new directory, scanning the input once.

    Rows are written once, partitioned by outcome. The file report reads only a few narrow columns
    of that output, and the clean and rejected partitions are then moved into their tables.
    """
    amount = col("amount")
    is_valid = isnull(REJECT_REASON_COL)
    amount_exprs = {
        "amount": when(is_valid, to_number(amount)),
        "amount_text": when(~is_valid, amount),
    }
    validated_df = (
        validate_records(records)
        .withColumns(amount_exprs)
        .drop(REJECT_REASON_COL, "has_name", "has_amount")
    )
    with output_dir.temporary("_judged") as temp_dir:
        validated_df.write.partitionBy(_OUTCOME).parquet((temp_dir / "rows").path)

        def get_partition_dir(outcome: str) -> Folder:
            return temp_dir / f"rows/{_OUTCOME}={outcome}"

        written_df = read_parquet(
            output_dir.spark, [(temp_dir / "rows").path], validated_df.schema
        )
        tables = write_file_report(written_df, output_dir.path)
        if get_partition_dir(_UNDECIDED).exists():
            failed_files = LookupTable(
                tables.failed_files().select("file_id"), ["file_id"]
            )
            missing_name_df = failed_files.not_matching(
                written_df.filter(col(_OUTCOME) == _UNDECIDED)
            )
            missing_name_df.drop(_OUTCOME).write.parquet(
                get_partition_dir(MISSING_NAME).path, mode="append"
            )
        for outcome in (LOADED, MISSING_NAME, INVALID_AMOUNT):
            if get_partition_dir(outcome).exists():
                relative_path = (
                    "clean"
                    if outcome == LOADED
                    else f"rejected/{REJECT_REASON_COL}={outcome}"
                )
                get_partition_dir(outcome).publish_as(output_dir / relative_path)
    return tables


@dataclass(frozen=True)
class RecordTables:
    """Reads the three tables in ``root``, or in all subdirectories that match the glob ``runs``."""

    root: Folder
    runs: str | None = None

    def clean(self) -> DataFrame:
        """Return the valid records."""
        return self._read("clean", CLEAN_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return rejected records. Filtering on ``reject_reason`` prunes the other partitions."""
        amount_text_field = StructField("amount_text", StringType())
        storage_schema = StructType(
            [
                amount_text_field if field.name == "amount" else field
                for field in REJECTED_SCHEMA
            ]
        )
        partition_dfs = [
            self._read(
                f"rejected/{REJECT_REASON_COL}={reason}", storage_schema
            ).withColumn(REJECT_REASON_COL, lit(reason))
            for reason in (MISSING_NAME, INVALID_AMOUNT)
        ]
        return DataFrame.union(*partition_dfs).withColumnRenamed(
            "amount_text", "amount"
        )

    def files(self) -> DataFrame:
        """Return every processed file, with its status and counts."""
        return self._read("files", FILES_SCHEMA)

    def failed_files(self) -> DataFrame:
        """Return the files that could not be loaded, with their status."""
        return self.files().filter(col("status") != LOADED).drop(*COUNT_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Union the clean and rejected records; ``outcome`` is ``loaded`` or the reject reason."""
        columns = ["file_id", *RECORD_TEXT.names]
        rejected_df = self.rejected().withColumn("amount", lit(None).cast("double"))
        loaded_df = self.clean().select(*columns, lit(LOADED).alias(_OUTCOME))
        return loaded_df.union(rejected_df.select(*columns, REJECT_REASON_COL))

    def _read(self, relative_path: str, schema: StructType) -> DataFrame:
        pattern = f"{self.runs}/{relative_path}" if self.runs else relative_path
        if self.root.last_name(pattern) is None:
            return read_parquet(self.root.spark, [], schema)
        return self.root.spark.read.schema(schema).parquet(
            f"{as_glob(self.root.path)}/{pattern}"
        )
