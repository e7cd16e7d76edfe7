"""Distributed row numbers, running totals and lag/lead without a single-task bottleneck.

A standard window sends an entire group, or the entire table, to one task. These operators first
range-partition the rows at sampled boundaries into slices of roughly equal size, splitting large
groups across slices. The window is evaluated per slice, then corrected using a cross-slice summary
with at most two rows per slice. Sampling affects only partition balance, never the result. A row's
slice is a pure function of its values, so lost tasks can be recomputed.

A sort order is a list of ascending keys with nulls first; use ``descending`` and ``nulls_last`` for
other orderings. It should end in a unique key, because tied rows go to the same slice. The input is
read twice, for sampling and for the shuffle, so materialise it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
)

from meterline import settings
from meterline.operators.borders import RangeBoundaries
from meterline.operators.shaping import has_small_input

SortOrder = Sequence[Column | str]

SLICE_COL = "_slice"
_SAMPLES_PER_SLICE = 200
_MIN_SAMPLES, _MAX_SAMPLES = 20_000, 200_000


def descending(numeric_col: str) -> Column:
    """Return a sort key that orders a numeric column descending, with nulls first."""
    return -col(numeric_col)


def nulls_last(*names: str) -> list[Column]:
    """Return sort keys that order the columns ascending, with nulls last."""
    return [key for name in names for key in (isnull(name), col(name))]


def sort_key(order: SortOrder) -> Column:
    """Combine the sort keys into a single struct with the same ordering."""
    keys = [col(key) if isinstance(key, str) else key for key in order]
    return struct(*[key.alias(f"key{index}") for index, key in enumerate(keys)])


@dataclass(frozen=True)
class RangeSlices:
    """Rows with a ``SLICE_COL`` ID from 0 to ``count - 1`` that is non-decreasing in sort order."""

    rows: DataFrame
    count: int

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        order: SortOrder,
        get_slice_count: Callable[[int], int] | None = None,
    ) -> RangeSlices:
        """Sample ``df`` in one scan and assign slices, scaling their number with the row count."""
        spark, key = df.sparkSession, sort_key(order)
        target_samples = _SAMPLES_PER_SLICE * settings.parallelism(spark)
        boundaries = RangeBoundaries.evenly(
            df.select(key),
            get_slice_count
            or (lambda row_count: settings.get_sort_task_count(spark, row_count)),
            rate=min(1.0, _SAMPLES_PER_SLICE / settings.TASK_MIN_ROWS.of(spark)),
            max_samples=min(max(target_samples, _MIN_SAMPLES), _MAX_SAMPLES),
        )
        if not boundaries:
            return cls(df.repartition(1).withColumn(SLICE_COL, spark_partition_id()), 1)
        return cls(boundaries.place(df, key, SLICE_COL), len(boundaries) + 1)

    def shuffled(self) -> DataFrame:
        """Shuffle slice ``n`` to partition ``n``, so sorting within partitions is a global sort."""
        return (
            self.rows.repartitionById(self.count, SLICE_COL)
            if self.count > 1
            else self.rows
        )

    def piece(self, within: Sequence[str]) -> list[Column | str]:
        """Return the partition keys that identify a group's rows within one slice.

        With multiple slices, the last key is a constant that references every column. This prevents
        column pruning, so the windows and the cross-slice summary reuse the same shuffle.
        """
        pruning_barrier = size(array_repeat(struct(*self.rows.columns), 1))
        return (
            [SLICE_COL, *within, pruning_barrier]
            if self.count > 1
            else [SLICE_COL, *within]
        )


def with_report_row_number(df: DataFrame, name: str, order: SortOrder) -> DataFrame:
    """Add row numbers to a DataFrame that only filters or aggregates stored tables.

    The data cannot be larger than its source tables, so if their files are small it is numbered in
    a single task without sampling. Otherwise this falls back to ``with_row_number``.
    """
    if not has_small_input(df):
        return with_row_number(df, name, order)
    sorted_df = df.repartition(1).sortWithinPartitions(*order)
    return sorted_df.withColumn(name, monotonically_increasing_id() + 1)


def with_row_number(
    df: DataFrame, name: str, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group. The result is sorted."""
    numbered_df = with_running_totals(
        df.withColumn("_one", lit(1)), ["_one"], order, within
    )
    return numbered_df.select(*df.columns, col("_one_through").alias(name))


def with_running_totals(
    df: DataFrame, weights: Sequence[str], order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Compute running totals of non-null weight columns for each ``within`` group.

    Adds ``<weight>_through``, the cumulative sum including the current row, and ``<weight>_total``,
    the group total. The result is sorted by group, then by ``order``.
    """
    slices = RangeSlices.cut(df, [*within, *order])
    shuffled_df = slices.shuffled()
    partition_keys = slices.piece(within)
    local_sums = _window_sums(
        Window.partitionBy(*partition_keys).orderBy(*order), weights
    )
    summed_df = shuffled_df.withColumns(local_sums)
    if slices.count == 1:
        return summed_df.drop(SLICE_COL)

    cross_slice_window = Window.partitionBy(*within).orderBy(SLICE_COL)
    subtotals_df = shuffled_df.groupBy(*partition_keys).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    offset_cols = {
        name: total - col(weight)
        for weight in weights
        for name, total in _window_sums(cross_slice_window, [weight]).items()
    }
    offset_cols["spans_slices"] = (
        F.count("*").over(_unbounded_frame(cross_slice_window)) > 1
    )
    corrected_sums = [
        (col(name) + coalesce(f"_other_{name}", lit(0))).alias(name)
        for name in local_sums
    ]
    offsets_df = (
        subtotals_df.withColumns(offset_cols)
        .filter("spans_slices")
        .select(SLICE_COL, *within, *local_sums)
    )
    return _join_cross_slice_summary(summed_df, offsets_df, within).select(
        *df.columns, *corrected_sums
    )


def with_adjacent_value(
    df: DataFrame,
    name: str,
    value: Column,
    order: SortOrder,
    within: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add the lag of ``value`` within each group, or the lead if ``following`` is set.

    The new column is null where there is no adjacent row.
    """
    slices = RangeSlices.cut(df, [*within, *order])
    shuffled_df = slices.shuffled()
    partition_keys = slices.piece(within)
    shift_fn, edge_agg = (lead, min_by) if following else (lag, max_by)
    # Wrap in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(value.alias("value"))
    adjacent_value = shift_fn(wrapped).over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    result_df = shuffled_df.withColumn("_near", adjacent_value)
    if slices.count > 1:
        cross_slice_window = Window.partitionBy(*within).orderBy(SLICE_COL)
        edges_df = shuffled_df.groupBy(*partition_keys).agg(
            edge_agg(wrapped, sort_key(order)).alias("edge")
        )
        adjacent_edges_df = edges_df.select(
            SLICE_COL, *within, shift_fn("edge").over(cross_slice_window).alias("edge")
        )
        result_df = _join_cross_slice_summary(
            result_df, adjacent_edges_df.filter(isnotnull("edge")), within
        )
        result_df = result_df.withColumn("_near", coalesce("_near", "_other_edge"))
    return result_df.select(*df.columns, col("_near.value").alias(name))


def _join_cross_slice_summary(
    df: DataFrame, summary_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Broadcast-join a summary of groups that span slices, adding its columns as ``_other_<name>``.

    Only the first and last group of a slice can extend into another, so the summary has at most two
    rows per slice and ``2 * MAX_SORT_TASKS`` in total.
    """
    join_condition = [
        col(key).eqNullSafe(col(f"_other_{key}")) for key in (SLICE_COL, *within)
    ]
    renamed_df = summary_df.toDF(*[f"_other_{name}" for name in summary_df.columns])
    return df.join(broadcast(renamed_df), join_condition, "left")


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _window_sums(window: WindowSpec, weights: Sequence[str]) -> dict[str, Column]:
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": _unbounded_frame(window),
    }
    return {
        f"{weight}_{suffix}": F.sum(weight).over(frame)
        for weight in weights
        for suffix, frame in frames.items()
    }
