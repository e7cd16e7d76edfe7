"""What the reports return, stated as plain DuckDB SQL. The tests compare the two."""

from meterline.trips.sql import TRIPS_UPSERT

REVENUE = "sum(total_amount)::DECIMAL(20,2) AS revenue"
SORT_POSITION = "row_number() OVER (ORDER BY revenue DESC NULLS FIRST, pickup_zone NULLS LAST) AS sort_position"

# Whether trip t meets the conditions of filter f on one column.
ZONE_PREDICATE = "(f.pickup_zone IS NULL OR t.pickup_zone = f.pickup_zone)"
TIME_PREDICATE = """(f.pickup_from IS NULL OR t.pickup_datetime >= f.pickup_from)
    AND (f.pickup_before IS NULL OR t.pickup_datetime < f.pickup_before)"""
TOTAL_PREDICATE = """(f.total_min IS NULL OR t.total_amount >= f.total_min)
    AND (f.total_max IS NULL OR t.total_amount <= f.total_max)"""
_FILTER_PREDICATE = f"{ZONE_PREDICATE} AND {TIME_PREDICATE} AND {TOTAL_PREDICATE}"

TRIPS_IN_YEAR = "SELECT * FROM trips WHERE year(pickup_datetime) = 2023"

TRIPS_IN_TIME_RANGE = """
SELECT * FROM trips
WHERE pickup_datetime >= '2023-03-12 02:30:00' AND pickup_datetime < '2023-11-05 01:30:00'"""

ZONE_TRIPS_BY_FARE = """
SELECT row_number() OVER (ORDER BY fare_amount DESC NULLS FIRST, trip_id) AS sort_position, *
FROM trips WHERE pickup_zone = 'JFK' ORDER BY sort_position"""

TOP_FARES_PER_ZONE = f"""
SELECT pickup_zone,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY fare_amount DESC, trip_id)::INT
           AS fare_rank,
       trip_id, pickup_datetime, dropoff_zone, fare_amount
FROM ({TRIPS_IN_YEAR}) WHERE fare_amount IS NOT NULL QUALIFY fare_rank <= 10"""

REVENUE_BY_ZONE = f"""
SELECT pickup_zone, {REVENUE}, {SORT_POSITION}
FROM trips GROUP BY pickup_zone ORDER BY sort_position"""

REVENUE_BY_ZONE_IN_RANGE = f"""
SELECT pickup_zone, count(*) AS trip_count, {REVENUE}, {SORT_POSITION}
FROM ({TRIPS_IN_YEAR}) GROUP BY pickup_zone ORDER BY sort_position"""

MONTHLY_ZONE_REVENUE = f"""
WITH monthly AS (
    SELECT pickup_zone, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           count(*) AS trip_count, {REVENUE}
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT m.*, earlier.revenue AS previous_revenue,
       (sum(m.revenue) OVER (PARTITION BY m.pickup_zone, year(m.pickup_month)
                             ORDER BY m.pickup_month))::DECIMAL(20,2) AS year_to_date,
       CASE WHEN m.revenue IS NOT NULL THEN rank() OVER (
           PARTITION BY m.pickup_month ORDER BY m.revenue DESC NULLS LAST)::INT END AS month_rank
FROM monthly m LEFT JOIN monthly earlier
    ON m.pickup_zone IS NOT DISTINCT FROM earlier.pickup_zone
    AND m.pickup_month = earlier.pickup_month + INTERVAL 1 MONTH"""

REVENUE_SUBTOTALS = f"""
SELECT ['zone_payment', 'zone', 'payment', 'all'][grouping(pickup_zone, payment_type) + 1]
           AS breakdown,
       pickup_zone, payment_type, count(*) AS trip_count, {REVENUE},
       sum(fare_amount)::DECIMAL(20,2) AS fares, sum(tip_amount)::DECIMAL(20,2) AS tips
FROM trips GROUP BY CUBE (pickup_zone, payment_type)"""

ROUTE_REVENUE = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS trip_count, {REVENUE},
       list_sort(list(fare_amount))[(count(fare_amount) + 1) // 2] AS median_fare,
       avg(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7)
           FILTER (dropoff_datetime > pickup_datetime) AS mean_minutes
FROM trips GROUP BY pickup_zone, dropoff_zone"""

SAVED_FILTER_REVENUE = f"""
SELECT filter_id, t.pickup_zone, count(*) AS trip_count, {REVENUE}
FROM trip_filters f JOIN trips t ON {_FILTER_PREDICATE} GROUP BY ALL"""

FILTER_SELECTIVITY = f"""
SELECT filter_id, count(trip_id) AS matched,
       (SELECT count(*) FROM trips) - count(trip_id) AS removed,
       count(trip_id) / (SELECT nullif(count(*), 0) FROM trips) AS matched_fraction
FROM trip_filters f LEFT JOIN trips t ON {_FILTER_PREDICATE} GROUP BY filter_id"""

REVENUE_SUMMARY_REFRESH = f"""
SELECT pickup_datetime::DATE AS pickup_date, pickup_zone, count(*) AS trip_count, {REVENUE}
FROM ({TRIPS_UPSERT}) GROUP BY ALL"""
