"""What the trip queries return, stated as plain DuckDB SQL. The tests compare the two."""

from meterline.records.sql import split_fields_sql
from meterline.schemas import TRIP_VALUES, TRIPS

VALUE_COLUMNS = ", ".join(TRIP_VALUES.names)

LATEST_MESSAGES = """
SELECT * FROM trip_feed WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1"""

ALL_TRIPS = "SELECT * FROM trips"

NUMBERED_NEW_TRIPS = f"""
SELECT row_number() OVER (ORDER BY received_at, {VALUE_COLUMNS}) AS trip_id, * FROM new_trips"""

APPEND_NEW_TRIPS = f"""
SELECT (SELECT coalesce(max(trip_id), 0) FROM trips)
       + row_number() OVER (ORDER BY received_at, {VALUE_COLUMNS}) AS trip_id, {VALUE_COLUMNS}
FROM new_trips"""

TRIPS_UPSERT = f"""
SELECT * FROM trips ANTI JOIN trip_feed USING (trip_id)
UNION ALL SELECT trip_id, {VALUE_COLUMNS} FROM ({LATEST_MESSAGES})"""

TRIP_VERSION_HISTORY = f"""
WITH changes AS (
    FROM (FROM trips UNION ALL BY NAME SELECT DISTINCT * FROM trip_feed WHERE trip_id IS NOT NULL)
    WINDOW by_age AS (PARTITION BY trip_id ORDER BY changed_at NULLS FIRST, message_id NULLS FIRST)
    QUALIFY ({VALUE_COLUMNS}) IS DISTINCT FROM lag(({VALUE_COLUMNS})) OVER by_age
)
SELECT trip_id, row_number() OVER by_age AS version_no, message_id, changed_at AS valid_from,
       lead(changed_at) OVER by_age AS valid_to, lead(trip_id) OVER by_age IS NULL AS is_current,
       {VALUE_COLUMNS}
FROM changes
WINDOW by_age AS (PARTITION BY trip_id ORDER BY changed_at NULLS FIRST, message_id NULLS FIRST)"""

KEY_VIOLATIONS = """
SELECT trip_id,
       CASE WHEN trip_id IS NULL THEN 'null_key' WHEN bool_or(stored) THEN 'already_stored'
            ELSE 'repeated_in_feed' END AS violation,
       count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS feed_rows
FROM (SELECT trip_id, true AS stored FROM trips UNION ALL SELECT trip_id, false FROM trip_feed)
GROUP BY trip_id HAVING trip_id IS NULL OR count(*) > 1"""

TRIP_ID_GAPS = """
SELECT trip_id + 1 AS gap_start, lead(trip_id) OVER (ORDER BY trip_id) - 1 AS gap_end,
       gap_end - trip_id AS missing_ids
FROM trips QUALIFY missing_ids > 0"""

DUPLICATE_TRIPS = f"""
SELECT trip_id, min(trip_id) OVER copies AS original_trip_id, count(*) OVER copies AS copies,
       total_amount
FROM trips WINDOW copies AS (PARTITION BY {VALUE_COLUMNS}) QUALIFY trip_id <> original_trip_id"""

TRIP_QUALITY_AUDIT = """
WITH rules AS (
    SELECT unnest(['dropoff_before_pickup', 'total_mismatch', 'passenger_range', 'distance_range',
                   'fare_range', 'tip_range', 'total_range', 'unknown_payment']) AS rule_name,
           unnest(range(8)) AS rule_no
), verdicts AS (
    SELECT trip_id, unnest(range(8)) AS rule_no, unnest([
        dropoff_datetime < pickup_datetime,
        total_amount <> fare_amount + tip_amount,
        passenger_count NOT BETWEEN 1 AND 4,
        trip_distance NOT BETWEEN 0 AND 30,
        fare_amount NOT BETWEEN 5 AND 85,
        tip_amount NOT BETWEEN 0 AND 20,
        total_amount NOT BETWEEN 5 AND 105,
        payment_type NOT IN ('credit_card', 'cash', 'no_charge', 'dispute')]) AS violated
    FROM trips
)
SELECT rule_name, count(violated) AS checked, count(trip_id) - count(violated) AS unchecked,
       count(*) FILTER (violated) AS violations, min(trip_id) FILTER (violated) AS first_trip_id
FROM rules LEFT JOIN verdicts USING (rule_no) GROUP BY rule_name"""

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_TYPE_FORMATS = {
    "bigint": ("BIGINT", "-?[0-9]+"),
    "int": ("INT", "-?[0-9]+"),
    "double": ("DOUBLE", f"{_DECIMAL_PATTERN}|NaN"),
    "decimal(10,2)": ("DECIMAL(10,2)", _DECIMAL_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
    "string": ("VARCHAR", "(?s).+"),
}
_PARSED_COLUMNS = ", ".join(
    "CASE WHEN regexp_full_match(f[{0}], '{3}') THEN try_cast(f[{0}] AS {2}) END AS {1}".format(
        place, field.name, *_TYPE_FORMATS[field.dataType.simpleString()]
    )
    for place, field in enumerate(TRIPS, 1)
)
_BAD_COLUMN_CASES = " ".join(
    f"WHEN f[{place}] <> '' AND {name} IS NULL THEN '{name}'"
    for place, name in enumerate(TRIPS.names, 1)
)

_VALIDATED_LINES = f"""
WITH parsed AS (
    SELECT *, {_PARSED_COLUMNS}
    FROM (SELECT *, {split_fields_sql("line_text")} AS f FROM trip_csv_lines
          WHERE line_text <> '' AND NOT starts_with(line_text, 'trip_id,'))
), judged AS (
    SELECT *, CASE {_BAD_COLUMN_CASES} END AS misfit, CASE
        WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"][^,]*)?){{11}}')
            THEN 'field_count'
        WHEN f[1] = '' THEN 'missing_key'
        WHEN misfit IS NOT NULL THEN 'bad_value' END AS fault
    FROM parsed
), good AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY file_id, line_no) AS turn
    FROM judged WHERE fault IS NULL
)"""

TRIPS_CSV_SCAN = (
    f"{_VALIDATED_LINES} SELECT file_id, line_no, trip_id, {VALUE_COLUMNS} FROM good"
)

TRIPS_CSV_LOAD = (
    f"{_VALIDATED_LINES} SELECT trip_id, {VALUE_COLUMNS} FROM good WHERE turn = 1"
)

TRIPS_CSV_REJECTS = f"""{_VALIDATED_LINES}
SELECT file_id, line_no, line_text, fault AS reject_reason,
       CASE WHEN fault = 'bad_value' THEN misfit END AS bad_column
FROM judged WHERE fault IS NOT NULL
UNION ALL SELECT file_id, line_no, line_text, 'duplicate_key', NULL FROM good WHERE turn > 1"""

_DIFFERENCES = ", ".join(
    "CASE WHEN good.{0} IS DISTINCT FROM {1} THEN '{0}' END".format(
        field.name,
        (
            f"nullif(trips.{field.name}, '')"
            if field.dataType.simpleString() == "string"
            else f"trips.{field.name}"
        ),
    )
    for field in TRIP_VALUES
)

TRIPS_CSV_RECONCILE = f"""{_VALIDATED_LINES}, compared AS (
    SELECT file_id, line_no, good.trip_id,
           CASE WHEN trips.trip_id IS NOT NULL THEN concat_ws(',', {_DIFFERENCES}) END AS unequal
    FROM good LEFT JOIN trips ON good.trip_id = trips.trip_id
)
SELECT file_id, line_no, trip_id,
       CASE WHEN unequal IS NULL THEN 'not_stored' WHEN unequal = '' THEN 'same'
            ELSE 'different' END AS status,
       nullif(unequal, '') AS differing_columns
FROM compared"""


def _quote_csv_field(text: str) -> str:
    return rf"""CASE WHEN regexp_matches({text}, '^$|[,"\r\n]')
        THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


TRIPS_CSV_EXPORT = rf"""
SELECT trip_id, concat(
    trip_id, ',', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), ',',
    strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), ',',
    {_quote_csv_field("pickup_zone")}, ',', {_quote_csv_field("dropoff_zone")}, ',', passenger_count, ',',
    CASE WHEN isnan(trip_distance) THEN 'NaN' WHEN trip_distance = 0 THEN '0'
         ELSE replace(regexp_replace(trip_distance::VARCHAR, '\.0$', ''), 'inf', 'Infinity') END,
    ',', fare_amount, ',', tip_amount, ',', total_amount, ',', {_quote_csv_field("payment_type")}
) AS line_text
FROM trips"""

# An import reads empty text as null, and refuses an infinite distance.
TRIPS_CSV_ROUND_TRIP = """
SELECT * REPLACE (nullif(pickup_zone, '') AS pickup_zone, nullif(dropoff_zone, '') AS dropoff_zone,
                  nullif(payment_type, '') AS payment_type)
FROM trips WHERE isinf(trip_distance) IS NOT TRUE"""
