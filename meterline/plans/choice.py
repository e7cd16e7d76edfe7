"""Choose the best layout for each saved filter without writing any of the layouts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    stack,
    unix_date,
    when,
)

from meterline.functions.clock import truncate_to_month
from meterline.operators.shaping import union_all
from meterline.reports.saved_filters import FilterGrid
from meterline.sources.scratch import materialize

TOTAL_BAND_WIDTH = 10
# Candidate layouts mapped to their report columns, in tie-break order.
_CANDIDATE_LAYOUTS = {
    "by_zone": "zone_rows",
    "by_month": "month_rows",
    "by_total": "total_rows",
}


def rows_read_per_layout(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the rows scanned under each candidate layout, and the best layout, per filter.

    The candidates partition trips by zone, by month and by total amount bucket. A filter scans
    every partition in which at least one trip matches its predicates on that column.
    ``best_layout`` is ``plain`` if no layout prunes any rows.
    """
    trip_count = trips.count()
    scans = union_all(
        _rows_read_per_group(grid, trips, trip_count)
        for grid in FilterGrid.covering(filters)
    )
    scan_totals = scans.groupBy("filter_id").agg(
        *[
            F.sum(when(col("layout") == layout, col("rows")).otherwise(0)).alias(column)
            for layout, column in _CANDIDATE_LAYOUTS.items()
        ]
    )
    min_rows = least(*_CANDIDATE_LAYOUTS.values())
    best_layout = when(min_rows == trip_count, "plain")
    for layout, column in _CANDIDATE_LAYOUTS.items():
        best_layout = best_layout.when(col(column) == min_rows, layout)
    return scan_totals.withColumn("best_layout", best_layout)


def _rows_read_per_group(
    grid: FilterGrid, trips: DataFrame, trip_count: int
) -> DataFrame:
    """Return ``filter_id``, ``layout`` and ``rows`` for each partition the grid's filters scan."""
    group_counts = materialize(_count_group_rows(grid.locate(trips)))
    # Safe to broadcast: the grid limits its number of filters, and therefore the cells they cover.
    single_zone_scans = group_counts.join(
        broadcast(grid.filters), col("zone") == col("wanted_zone")
    )
    all_zone_scans = grid.filters.select(
        "filter_id",
        lit("by_zone").alias("layout"),
        when(isnull("wanted_zone"), trip_count).otherwise(0).alias("rows"),
    )
    column_names = ["filter_id", "layout", "cell"]
    covered_cells = union_all(
        grid.covers(cell_col)
        .select("filter_id", lit(layout), cell_col)
        .toDF(*column_names)
        for layout, cell_col in (("by_month", "time_cell"), ("by_total", "total_cell"))
    )
    range_scans = (
        group_counts.groupBy("layout", "group")
        .agg(F.sum("rows").alias("rows"), collect_list("cell").alias("cells"))
        .select("layout", "group", "rows", explode("cells").alias("cell"))
        .join(broadcast(covered_cells), ["layout", "cell"])
        .drop("cell")
        .distinct()
    )
    scan_dfs = (single_zone_scans, all_zone_scans, range_scans)
    return union_all(df.select("filter_id", "layout", "rows") for df in scan_dfs)


def _count_group_rows(trips_with_cells: DataFrame) -> DataFrame:
    """Count ``rows`` per zone, and per month and amount bucket within each cell, in one scan."""
    month = unix_date(truncate_to_month(col("pickup_datetime"))).cast("long")
    amount_bucket = floor(col("total_amount").cast("double") / TOTAL_BAND_WIDTH)
    null = lit(None)
    group_cols = ["layout", "zone", "group", "cell"]
    layout_keys = [
        (lit("by_zone"), col("pickup_zone"), null, null),
        (lit("by_month"), null, month, col("time_cell")),
        (lit("by_total"), null, amount_bucket, col("total_cell")),
    ]
    stacked = stack(lit(len(layout_keys)), *chain.from_iterable(layout_keys))
    return (
        trips_with_cells.select(stacked.alias(*group_cols))
        .groupBy(*group_cols)
        .agg(count("*").alias("rows"))
    )
