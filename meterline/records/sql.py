"""What the record queries return, stated as plain DuckDB SQL. The tests compare the two."""

_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DIGITS = r"\p{Nd}+(_\p{Nd}+)*"
_NUMBER = (
    rf"{_SPACE}*[+-]?(({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?"
    rf"|(?i:inf|infinity|nan)){_SPACE}*"
)
_FIELD = r'(?:"(?:[^"]|"")*"|[^,\n]*)'


def split_fields_sql(record: str) -> str:
    """The expression for the unquoted fields of a record."""
    return f"""[
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || {record}, ',({_FIELD})', 1)]"""


def _validation_sql(source: str) -> str:
    # Unicode lays digits out in runs from 0 to 9, so a digit's value is its place in its run.
    return rf"""
    SELECT *,
        CASE WHEN coalesce(name, '') = '' THEN 'missing_name'
             WHEN number IS NULL THEN 'invalid_amount' END AS reject_reason
    FROM (
        SELECT *, CASE WHEN regexp_full_match(amount, '{_NUMBER}') THEN try_cast(array_to_string([
            CASE WHEN unicode(c) < 128 THEN c ELSE ((list_position(
                [regexp_matches(chr((unicode(c) - back)::INT), '\p{{Nd}}')
                 FOR back IN range(1, 60)], false) - 1) % 10)::VARCHAR END
            FOR c IN string_split(regexp_replace(amount, '{_SPACE}|_', '', 'g'), '')
        ], '') AS DOUBLE) END AS number
        FROM {source})"""


def _field_sql(name: str) -> str:
    return f"nullif(fields[len(header) + 1 - list_position(list_reverse(header), {name})], '')"


VALIDATED_RAW_RECORDS = f"WITH judged AS ({_validation_sql('raw_records')})"

_CSV_RECORDS = rf"""
WITH texts AS (
    SELECT file_id, file_path, landed_at, [r FOR r IN regexp_extract_all(
        regexp_replace(regexp_replace(csv_text, '^\x{{feff}}', ''), '\r\n?', chr(10), 'g'),
        '{_FIELD}(?:,{_FIELD})*') IF r <> ''] AS texts
    FROM record_files
), files AS (
    SELECT *, coalesce({split_fields_sql("texts[1]")}, []) AS header FROM texts
), records AS (
    SELECT *, {split_fields_sql("text")} AS fields
    FROM (SELECT * EXCLUDE (texts), unnest(texts) AS text,
                 generate_subscripts(texts, 1) - 1 AS record_no FROM files)
    WHERE record_no > 0
), named_fields AS (
    SELECT *, {_field_sql("column_name")} AS field_text
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records)
)"""

VALIDATED_CSV_RECORDS = f"""{_CSV_RECORDS}, named AS (
    SELECT *, {_field_sql("'id'")} AS id, {_field_sql("'name'")} AS name,
           {_field_sql("'amount'")} AS amount, {_field_sql("'note'")} AS note
    FROM records
), judged AS ({_validation_sql("named")}
), failed AS (
    SELECT DISTINCT file_id FROM judged
    WHERE name IS NOT NULL AND NOT list_contains(header, 'amount')
)"""

RECORDS_ETL = f"""{VALIDATED_CSV_RECORDS}
SELECT file_id, id, name, number AS amount, note FROM judged WHERE reject_reason IS NULL"""

RECORDS_ETL_RUN_REPORT = f"""{VALIDATED_CSV_RECORDS}
SELECT file_id, 'loaded' AS status, count(record_no) AS total,
       count(record_no) FILTER (reject_reason IS NULL) AS kept,
       count(*) FILTER (reject_reason = 'missing_name') AS missing_name,
       count(*) FILTER (reject_reason = 'invalid_amount') AS invalid_amount
FROM files ANTI JOIN failed USING (file_id) LEFT JOIN judged USING (file_id)
GROUP BY file_id
UNION ALL SELECT file_id, 'failed', NULL, NULL, NULL, NULL FROM failed"""

RECORDS_ETL_RESUME = f"""{VALIDATED_CSV_RECORDS}
SELECT files.landed_at::DATE AS landed_date, count(DISTINCT file_id) AS files,
       count(record_no) AS loaded, sum(number) FILTER (isfinite(number)) AS amount_sum
FROM files LEFT JOIN (FROM judged WHERE reject_reason IS NULL) USING (file_id)
GROUP BY 1"""

RECORDS_RELOAD_LATEST = f"""{VALIDATED_CSV_RECORDS}, in_force AS (
    SELECT file_id FROM files WHERE list_has_all(header, ['name', 'amount'])
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT file_path, file_id, id, name, number AS amount, note
FROM judged JOIN in_force USING (file_id) WHERE reject_reason IS NULL"""

CSV_SCAN = f"{_CSV_RECORDS} SELECT file_id, record_no, column_name, field_text FROM named_fields"

CSV_RAGGED_ROWS = f"""{_CSV_RECORDS}
SELECT file_id, record_no, len(header)::INT AS header_fields, len(fields)::INT AS record_fields,
       fields[len(header) + 1:] AS surplus
FROM records WHERE len(header) <> len(fields)"""

CSV_FIELD_PROFILE = f"""{_CSV_RECORDS}, seen AS (
    SELECT column_name, count(*) AS files, min(landed_at) AS first_landed,
           max(landed_at) AS last_landed
    FROM (SELECT landed_at, unnest(list_distinct(header)) AS column_name FROM files) GROUP BY 1
)
SELECT column_name, files, count(record_no) AS records, count(field_text) AS filled,
       count(DISTINCT field_text) AS distinct_values, max(length(field_text))::INT AS max_length,
       first_landed, last_landed
FROM seen LEFT JOIN named_fields USING (column_name) GROUP BY ALL"""

RESENT_FILE_CHANGES = f"""{_CSV_RECORDS}, pairs AS (
    SELECT file_path, row_number() OVER sends AS version, file_id,
           lag(file_id) OVER sends AS previous_file_id
    FROM files WINDOW sends AS (PARTITION BY file_path ORDER BY landed_at, file_id)
), contents AS (
    SELECT file_id,
           coalesce(list([column_name, field_text] ORDER BY column_name)
                    FILTER (field_text IS NOT NULL), []) AS content,
           row_number() OVER (PARTITION BY file_id, content) AS repeat_no
    FROM named_fields GROUP BY file_id, record_no
), shared AS (
    SELECT *, (SELECT count(*) FROM contents a JOIN contents b USING (content, repeat_no)
               WHERE a.file_id = pairs.file_id AND b.file_id = previous_file_id) AS unchanged
    FROM pairs WHERE version > 1
)
SELECT * EXCLUDE (unchanged),
       (SELECT count(*) FROM contents c WHERE c.file_id = shared.file_id) - unchanged AS added,
       (SELECT count(*) FROM contents c WHERE c.file_id = previous_file_id) - unchanged AS removed,
       unchanged
FROM shared"""

REQUIRE_NON_EMPTY = "SELECT * FROM raw_records WHERE name <> ''"

COERCE_NUMERIC = f"""{VALIDATED_RAW_RECORDS}
SELECT run_id, read_at, id, name, number AS amount, note FROM judged WHERE number IS NOT NULL"""

CLEAN_RECORDS = f"{COERCE_NUMERIC} AND name <> ''"

REJECTED_RECORDS = f"""{VALIDATED_RAW_RECORDS}
SELECT * EXCLUDE (number) FROM judged WHERE reject_reason IS NOT NULL"""

VALIDATION_COUNTS = f"""{VALIDATED_RAW_RECORDS}
SELECT run_id, count(*) AS total, count(*) FILTER (reject_reason IS NULL) AS kept,
       count(*) FILTER (reject_reason = 'missing_name') AS missing_name,
       count(*) FILTER (reject_reason = 'invalid_amount') AS invalid_amount
FROM judged GROUP BY run_id"""

INVALID_AMOUNT_SHAPES = f"""{VALIDATED_RAW_RECORDS}
SELECT regexp_replace(regexp_replace(amount, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS records, count(DISTINCT run_id) AS runs, min(amount) AS example
FROM judged WHERE reject_reason = 'invalid_amount' GROUP BY 1"""

AMOUNT_REPAIR_SUGGESTIONS = VALIDATED_RAW_RECORDS + r""", parts AS (
    SELECT *, unnest(regexp_extract(
        trim(amount, ' '), '(?s)^(?:(\p{Sc}|[A-Z]{3}) ?)?(.*?)(?: ?(\p{Sc}|[A-Z]{3}))?$',
        ['lead', 'signed', 'trail']))
    FROM judged WHERE reject_reason = 'invalid_amount'
), unsigned AS (
    SELECT *, CASE WHEN signed LIKE '(%)' THEN signed[2:-2]
                   WHEN signed[1] IN ('-', chr(8722)) THEN signed[2:]
                   WHEN signed LIKE '%-' THEN signed[:-2] ELSE signed END AS m
    FROM parts WHERE lead = '' OR trail = ''
)
SELECT run_id, read_at, id, name, amount, note, nullif(lead || trail, '') AS currency,
       if(m = signed, 1, -1) * try_cast(CASE
           WHEN regexp_full_match(m, '\d+(\.\d+|,\d\d?)?|[1-9]\d?\d?( \d{3})+([.,]\d+)?')
               THEN translate(m, ', ', '.')
           WHEN regexp_full_match(m, '[1-9]\d?\d?(,\d{3})+(\.\d+|,\d{3})')
               THEN replace(m, ',', '')
           WHEN regexp_full_match(m, '[1-9]\d?\d?(\.\d{3})+(,\d+|\.\d{3})')
               THEN translate(m, ',.', '.')
       END AS DOUBLE) AS suggested_amount
FROM unsigned WHERE suggested_amount IS NOT NULL"""

AMOUNT_TOTALS_BY_NAME = f"""{VALIDATED_RAW_RECORDS}
SELECT name, count(*) AS records, count(*) FILTER (NOT isfinite(number)) AS non_finite,
       sum(number) FILTER (isfinite(number)) AS amount_sum,
       min(number) FILTER (isfinite(number)) AS amount_min,
       max(number) FILTER (isfinite(number)) AS amount_max
FROM judged WHERE reject_reason IS NULL GROUP BY name"""

FREQUENT_NAMES = """
SELECT name, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS named_records
FROM raw_records WHERE name <> '' GROUP BY name
QUALIFY estimated_records > 0.002 * named_records"""
