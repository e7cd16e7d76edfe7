"""What the exact statistics return, stated as plain DuckDB SQL. The tests compare the two."""

from collections.abc import Callable, Iterable

from meterline.profiling.queries import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    LAYOUT_COLUMNS,
    MEASURE_COLUMNS,
    TIME_COLUMNS,
)
from meterline.reports.sql import (
    FILTER_SELECTIVITY,
    TIME_PREDICATE,
    TOTAL_PREDICATE,
    ZONE_PREDICATE,
)
from meterline.schemas import TRIPS

_SQL_TYPES = {"number": "DOUBLE", "time": "TIMESTAMP", "text": "VARCHAR"}


def _union_per_column(columns: Iterable[str], statement: Callable[[str], str]) -> str:
    return "\nUNION ALL ".join(f"({statement(column)})" for column in columns)


def _cast_to_kind(value: str, column: str, kind: str) -> str:
    kinds = {"string": "text", "timestamp_ntz": "time"}
    own_kind = kinds.get(TRIPS[column].dataType.simpleString(), "number")
    return f"({value if kind == own_kind else 'NULL'})::{_SQL_TYPES[kind]}"


def _orderable_values_sql(column: str, table: str = "trips") -> str:
    not_nan = "AND NOT isnan(value)" if column == "trip_distance" else ""
    return f"(SELECT {column} AS value FROM {table} WHERE value IS NOT NULL {not_nan})"


def _profile_sql(column: str) -> str:
    extremes = ", ".join(
        f"{_cast_to_kind(f'SELECT {end}(value) FROM {_orderable_values_sql(column)}', column, kind)}"
        f" AS {end}_{kind}"
        for kind in _SQL_TYPES
        for end in ("min", "max")
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {extremes}
    FROM trips"""


def _common_values_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name,
           row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR)::INT AS value_rank,
           {column}::VARCHAR AS value_text, count(*) AS trip_count,
           count(*) / (SELECT count(*) FROM trips) AS frequency
    FROM trips WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY value_rank <= 100"""


def _histogram_bounds_sql(column: str) -> str:
    bound = "sorted[greatest(1, (bound_no * len(sorted) + 99) // 100)]"
    return f"""
    SELECT '{column}' AS column_name, bound_no::INT AS bound_no,
           {_cast_to_kind(bound, column, "number")} AS number_bound,
           {_cast_to_kind(bound, column, "time")} AS time_bound
    FROM (SELECT list(value ORDER BY value) AS sorted FROM {_orderable_values_sql(column)}),
         range(101) bounds(bound_no)
    WHERE sorted IS NOT NULL"""


def _order_correlation_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) AS value_count,
           CASE WHEN count(DISTINCT value_rank) > 1 THEN corr(id_rank, value_rank) END
               AS rank_correlation
    FROM (SELECT row_number() OVER (ORDER BY trip_id) AS id_rank,
                 rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2
                     AS value_rank
          FROM trips WHERE {column} IS NOT NULL)"""


def _drift_sql(column: str) -> str:
    measure = "cumulative_gap"
    distance = "max(abs(running_gap))"
    if column in CATEGORICAL_COLUMNS:
        measure = "total_variation"
        distance = "sum(abs(gap)) / 2"
    return f"""
    WITH counts AS (
        SELECT value, count(*) FILTER (NOT is_new) AS stored, count(*) FILTER (is_new) AS fresh
        FROM (SELECT value, false AS is_new FROM {_orderable_values_sql(column)}
              UNION ALL SELECT value, true FROM {_orderable_values_sql(column, "new_trips")})
        GROUP BY value
    ), gaps AS (
        SELECT *, stored / nullif(sum(stored) OVER (), 0) - fresh / nullif(sum(fresh) OVER (), 0)
            AS gap
        FROM counts
    )
    SELECT '{column}' AS column_name, '{measure}' AS measure,
           coalesce(sum(stored), 0)::BIGINT AS stored_values,
           coalesce(sum(fresh), 0)::BIGINT AS new_values, {distance} AS drift
    FROM (SELECT *, sum(gap) OVER (ORDER BY value) AS running_gap FROM gaps)"""


COLUMN_PROFILE = _union_per_column(TRIPS.names, _profile_sql)
COLUMN_COMMON_VALUES = _union_per_column(
    [*CATEGORICAL_COLUMNS, *AMOUNT_COLUMNS], _common_values_sql
)
COLUMN_HISTOGRAM_BOUNDS = _union_per_column(
    [*TIME_COLUMNS, *MEASURE_COLUMNS], _histogram_bounds_sql
)
COLUMN_ORDER_CORRELATION = _union_per_column(LAYOUT_COLUMNS, _order_correlation_sql)
NEW_TRIPS_DRIFT = _union_per_column(
    [*CATEGORICAL_COLUMNS, *MEASURE_COLUMNS], _drift_sql
)

FILTER_ESTIMATE_ERRORS = f"""
WITH counts AS (
    SELECT filter_id, (SELECT count(*)::DOUBLE FROM trips) AS size,
           (SELECT count(*) FROM trips t WHERE {ZONE_PREDICATE}) AS in_zone,
           (SELECT count(*) FROM trips t WHERE {TIME_PREDICATE}) AS in_time,
           (SELECT count(*) FROM trips t WHERE {TOTAL_PREDICATE}) AS in_total
    FROM trip_filters f
)
SELECT filter_id, matched,
       if(size = 0, 0, in_zone / size * in_time / size * in_total) AS independent_estimate,
       exp(abs(ln(greatest(matched, 1) / greatest(independent_estimate, 1)))) AS error_factor
FROM counts JOIN ({FILTER_SELECTIVITY}) USING (filter_id)"""
