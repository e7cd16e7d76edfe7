"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from meterline.records.sql import VALIDATED_CSV_RECORDS, VALIDATED_RAW_RECORDS
from meterline.reports.sql import REVENUE, SORT_POSITION
from meterline.trips.sql import VALUE_COLUMNS, LATEST_MESSAGES

RECORD_OUTCOMES = f"""{VALIDATED_CSV_RECORDS}
SELECT file_id, id, name, CASE WHEN reject_reason IS NULL THEN number END AS amount, note,
       coalesce(reject_reason, 'loaded') AS outcome
FROM judged ANTI JOIN failed USING (file_id)"""

HOURLY_REJECT_RATES = f"""{VALIDATED_RAW_RECORDS}
SELECT date_trunc('hour', read_at) AS hour_start, count(*) AS total,
       count(*) FILTER (reject_reason = 'missing_name') AS missing_name,
       count(*) FILTER (reject_reason = 'invalid_amount') AS invalid_amount,
       count(reject_reason) / count(*) AS reject_rate
FROM judged GROUP BY 1"""

LATEST_TRIP_VERSIONS = (
    f"SELECT trip_id, message_id, changed_at, {VALUE_COLUMNS} FROM ({LATEST_MESSAGES})"
)

LIVE_ZONE_REVENUE = f"""
SELECT pickup_zone, count(*) AS trip_count, count(received_at) AS new_trip_count, {REVENUE},
       {SORT_POSITION}
FROM (FROM trips UNION ALL BY NAME FROM new_trips) GROUP BY pickup_zone ORDER BY sort_position"""

HOURLY_REVENUE = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_zone, count(*) AS trip_count,
       {REVENUE}
FROM new_trips WHERE received_at BETWEEN pickup_datetime AND pickup_datetime + INTERVAL 24 HOURS
GROUP BY ALL"""
