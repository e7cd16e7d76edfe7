"""What the layout queries return, stated as plain DuckDB SQL. The tests compare the two."""

from meterline.reports.sql import (
    TIME_PREDICATE,
    TOTAL_PREDICATE,
    ZONE_PREDICATE,
    REVENUE,
    TRIPS_IN_YEAR,
    ZONE_TRIPS_BY_FARE,
)
from meterline.trips.sql import TRIPS_UPSERT

LAYOUT_ZONE_FARE = """
SELECT trip_id, pickup_zone, fare_amount,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY fare_amount DESC NULLS FIRST, trip_id)
           AS zone_position
FROM trips"""

LAYOUT_BY_TIME = """
SELECT * FROM trips WHERE pickup_datetime >= '2023-06-15' AND pickup_datetime < '2023-07-15'"""

LAYOUT_BY_TOTAL = "SELECT * FROM trips WHERE total_amount BETWEEN 100 AND 105"

LAYOUT_REFRESH_AFTER_APPEND = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(trip_id) AS trips_before,
       count(*) AS trips_after, {REVENUE}
FROM (FROM trips UNION ALL BY NAME FROM new_trips) GROUP BY 1"""

LAYOUTS_FOLLOW_CORRECTIONS = f"""
SELECT unnest(['by_time', 'by_zone_fare', 'by_total']) AS layout, * FROM ({TRIPS_UPSERT})"""

LAYOUT_LIFECYCLE = f"""
SELECT step_no::INT AS step_no, step_no IN (2, 4) AS changed,
       if(step_no IN (2, 3), 'copy', 'table') AS served_from, row_count, order_sum
FROM range(1, 6) steps(step_no), (
    SELECT count(*) AS row_count,
           coalesce(sum(trip_id::HUGEINT * sort_position), 0)::DECIMAL(38,0) AS order_sum
    FROM ({ZONE_TRIPS_BY_FARE}))"""

REPORT_BEFORE_AFTER_LAYOUTS = f"""
SELECT unnest(['plain', 'by_time', 'by_zone_fare', 'by_total']) AS layout, query_name, row_count,
       revenue AS amount_sum
FROM (
    SELECT unnest(['year', 'range']) AS query_name, count(*) AS row_count, {REVENUE}
    FROM ({TRIPS_IN_YEAR})
    UNION ALL SELECT 'zone', count(*), {REVENUE} FROM trips WHERE pickup_zone = 'JFK'
    UNION ALL SELECT 'revenue', count(*), {REVENUE}
    FROM (SELECT sum(total_amount) AS total_amount FROM trips GROUP BY pickup_zone)
)"""


def _rows_read_sql(group: str, meets: str) -> str:
    return f"""(
        SELECT coalesce(sum(size), 0)::BIGINT
        FROM (SELECT count(*) AS size FROM trips t GROUP BY {group}
              HAVING bool_or(t.trip_id IS NOT NULL AND {meets})))"""


LAYOUT_CHOICE_FOR_FILTERS = f"""
WITH reads AS (
    SELECT filter_id, {_rows_read_sql("t.pickup_zone", ZONE_PREDICATE)} AS zone_rows,
           {_rows_read_sql("date_trunc('month', pickup_datetime)", TIME_PREDICATE)} AS month_rows,
           {_rows_read_sql("floor(total_amount * 0.1)", TOTAL_PREDICATE)} AS total_rows
    FROM trip_filters f
)
SELECT *, CASE least(zone_rows, month_rows, total_rows)
    WHEN (SELECT count(*) FROM trips) THEN 'plain' WHEN zone_rows THEN 'by_zone'
    WHEN month_rows THEN 'by_month' ELSE 'by_total' END AS best_layout
FROM reads"""
