"""Summaries of extracted records: totals by name, invalid amount patterns and frequent names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    struct,
    when,
)

from meterline.functions.number_text import finite_or_null, shape
from meterline.records.validation import (
    INVALID_AMOUNT,
    REJECT_REASON_COL,
    RECORD_RULES,
    is_non_empty,
)


def totals_by_name(records: DataFrame) -> DataFrame:
    """Count the valid records per name and aggregate their finite amounts."""
    amounts = RECORD_RULES.clean(records).select(
        "name", finite_or_null(col("amount")).alias("amount")
    )
    return amounts.groupBy("name").agg(
        count("*").alias("records"),
        count_if(isnull("amount")).alias("non_finite"),
        F.sum("amount").alias("amount_sum"),
        # Adding 0.0 normalizes -0.0; otherwise the sign of a zero would depend on row order.
        (F.min("amount") + 0.0).alias("amount_min"),
        (F.max("amount") + 0.0).alias("amount_max"),
    )


def invalid_amount_patterns(records: DataFrame) -> DataFrame:
    """Group records rejected as ``invalid_amount`` by amount pattern, such as ``$9.9``."""
    rejected = RECORD_RULES.judged(records).filter(
        col(REJECT_REASON_COL) == INVALID_AMOUNT
    )
    counts_per_run = rejected.groupBy(
        shape(col("amount")).alias("shape"), "run_id"
    ).agg(count("*").alias("records"), F.min("amount").alias("example"))
    return counts_per_run.groupBy("shape").agg(
        F.sum("records").alias("records"),
        count("run_id").alias("runs"),
        F.min("example").alias("example"),
    )


def frequent_names(records: DataFrame, support: float = 0.002) -> DataFrame:
    """Return the names whose relative frequency among non-empty names exceeds ``support``.

    A frequent-items sketch with ``2 / support`` counters finds candidates with no false negatives.
    A second scan counts the candidates and groups the rest together, to avoid shuffling all names.
    """
    names = records.filter(is_non_empty(col("name"))).select("name")
    candidates = names.freqItems(["name"], support / 2).first()[0]
    grouped = names.groupBy(
        when(col("name").isin(candidates), col("name")).alias("name")
    )
    name_counts = grouped.agg(count("*").alias("estimated_records"))
    return (
        name_counts.agg(
            collect_list(struct(*name_counts.columns)).alias("candidates"),
            F.sum("estimated_records").alias("named_records"),
        )
        .select(inline("candidates"), "named_records")
        .filter(col("name").isNotNull())
        .filter(col("estimated_records") > col("named_records") * support)
    )
