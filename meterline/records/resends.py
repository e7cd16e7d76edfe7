"""Diff redelivered files to distinguish duplicate deliveries from corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    least,
    lit,
    map_entries,
    map_filter,
    sha2,
    sort_array,
    to_json,
    transform_values,
    unhex,
    when,
)

from meterline.functions.csv_text import field_at
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_running_totals
from meterline.sources.csv_sources import DeliveryTableSource


def diff_resent_files(deliveries: DeliveryTableSource) -> DataFrame:
    """Count the ``added``, ``removed`` and ``unchanged`` records in each redelivery of a path.

    Each delivery is compared with the previous one, ordered by landing time and then file id.
    Records are compared by column name and value, so quoting, line endings, column order and
    record order are ignored. Duplicate and invalid records are included in the counts.
    """
    files = deliveries.files().withColumn("sent", lit(1))
    versions = with_running_totals(
        files, ["sent"], ["landed_at", "file_id"], ["file_path"]
    )
    version = col("sent_through")
    last_version = col("sent_total")
    resent_versions = versions.filter(last_version > 1).select(
        "file_id", version, last_version
    )
    version_lookup = LookupTable(resent_versions, ["file_id"])

    # Each record is used in two diffs: the one for its own version and the one for the next.
    is_newer = col("compared") == version
    is_record = col("record_no") > 0
    hash_counts = (
        version_lookup.attach(deliveries.records(only=version_lookup))
        .withColumn("content", when(is_record, _record_hash()))
        .withColumn("compared", explode(array(version, version + 1)))
        .filter(col("compared").between(2, last_version))
        .groupBy("file_path", "compared", "content")
        .agg(
            F.max(when(is_newer, col("file_id"))).alias("file_id"),
            F.max(when(~is_newer, col("file_id"))).alias("previous_file_id"),
            count_if(is_record & is_newer).alias("now"),
            count_if(is_record & ~is_newer).alias("before"),
        )
    )
    unchanged = F.sum(least("now", "before"))
    return hash_counts.groupBy("file_path", col("compared").alias("version")).agg(
        F.max("file_id").alias("file_id"),
        F.max("previous_file_id").alias("previous_file_id"),
        (F.sum("now") - unchanged).alias("added"),
        (F.sum("before") - unchanged).alias("removed"),
        unchanged.alias("unchanged"),
    )


def _record_hash() -> Column:
    """Hash the names and values of non-null fields with SHA-256, to avoid shuffling long notes."""
    values = transform_values(
        "positions", lambda _, index: field_at(col("fields"), index)
    )
    non_null_values = map_filter(values, lambda _, value: value.isNotNull())
    return unhex(sha2(to_json(sort_array(map_entries(non_null_values))), 256))
