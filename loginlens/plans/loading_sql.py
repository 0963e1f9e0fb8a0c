"""DuckDB SQL reference queries for the jobs in :mod:`loginlens.plans.loading`."""

from loginlens.plans.common_sql import (
    ALL_SESSIONS_CTE,
    NAN_COORDINATES_TO_NULL,
    LATEST_DELIVERIES_CTE,
)

_SPLIT_LINES_CTE = r"""split AS (
    SELECT *, (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1 AS is_unclosed,
        [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM access_log_lines)"""

_VALIDATED_LINES_CTE = _SPLIT_LINES_CTE + r""",
named AS (
    SELECT l.*, h.fields AS header,
        l.fields[list_position(header, 'session_id')] AS session_id,
        l.fields[list_position(header, 'entity_id')] AS entity_id,
        l.fields[list_position(header, 'entity_type')] AS entity_type,
        l.fields[list_position(header, 'timestamp')] AS ts,
        l.fields[list_position(header, 'source_ip')] AS source_ip,
        l.fields[list_position(header, 'geo_location')] AS geo_location,
        l.fields[list_position(header, 'lat')] AS lat,
        l.fields[list_position(header, 'lon')] AS lon,
        l.fields[list_position(header, 'resource_accessed')] AS resource_accessed,
        l.fields[list_position(header, 'auth_method')] AS auth_method,
        l.fields[list_position(header, 'auth_success')] AS auth_success,
        l.fields[list_position(header, 'session_duration')] AS session_duration,
        l.fields[list_position(header, 'command_sequence')] AS command_sequence,
        l.fields[list_position(header, 'device_fingerprint')] AS device_fingerprint
    FROM split l LEFT JOIN (FROM split WHERE line_no = 1) h USING (file_name)
    WHERE l.line_no > 1),
tested AS (
    SELECT *, CASE
        WHEN NOT list_has_all(coalesce(header, []), [
            'session_id', 'entity_id', 'entity_type', 'timestamp', 'source_ip', 'geo_location',
            'resource_accessed', 'auth_method', 'auth_success', 'session_duration',
            'command_sequence', 'device_fingerprint']) THEN 'missing_column'
        WHEN is_unclosed OR len(fields) <> len(header) THEN 'field_count'
        WHEN (session_id || entity_id || entity_type || ts || resource_accessed || auth_method
              || auth_success) IS NULL THEN 'missing_value'
        WHEN try_strptime(ts[:19], '%Y-%m-%d %H:%M:%S') IS NULL
            OR NOT regexp_full_match(ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
            OR NOT regexp_full_match(lat, '-?\d+(\.\d+)?')
            OR NOT regexp_full_match(lon, '-?\d+(\.\d+)?')
            OR NOT regexp_full_match(session_duration, '-?\d+(\.\d+)?')
            OR auth_success NOT IN ('True', 'False')
            OR NOT regexp_full_match(command_sequence, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
            THEN 'bad_value' END AS fault
    FROM named),
checked AS (
    SELECT *, coalesce(fault, if(row_number() OVER (
        PARTITION BY session_id, fault ORDER BY file_name, line_no) > 1,
        'duplicate', NULL)) AS reason
    FROM tested)"""

INGEST_ACCESS_LOGS_SQL = f"""WITH {_VALIDATED_LINES_CTE}
SELECT session_id, entity_id, entity_type, ts::TIMESTAMP AS ts, source_ip, geo_location,
    lat::DOUBLE AS lat, lon::DOUBLE AS lon, resource_accessed, auth_method,
    auth_success = 'True' AS auth_success, session_duration::DOUBLE AS session_duration,
    regexp_extract_all(command_sequence, '''([^'']*)''', 1) AS command_sequence, device_fingerprint
FROM checked WHERE reason IS NULL"""

INGEST_QUARANTINE_SQL = f"""WITH {_VALIDATED_LINES_CTE}
SELECT line_id, file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL"""

SCHEMA_CHECK_SQL = f"""WITH {_SPLIT_LINES_CTE},
found AS (SELECT DISTINCT file_name, unnest(fields) AS column_name FROM split WHERE line_no = 1),
required AS (
    SELECT file_name, unnest([
        'entity_id', 'entity_type', 'timestamp', 'source_ip', 'geo_location', 'resource_accessed',
        'auth_method', 'session_duration', 'command_sequence', 'device_fingerprint']) AS column_name
    FROM (SELECT DISTINCT file_name FROM access_log_lines))
SELECT file_name, column_name, CASE WHEN f.file_name IS NULL THEN 'missing'
    WHEN r.file_name IS NULL THEN 'extra' ELSE 'present' END AS status
FROM (FROM found WHERE column_name IS NOT NULL) f
FULL JOIN required r USING (file_name, column_name)"""

NULL_RATES_SQL = f"""SELECT column_name, missing,
    round_even(missing / (SELECT count(*) FROM access_logs), 3) AS null_rate
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0"
               FROM (SELECT * {NAN_COORDINATES_TO_NULL} FROM access_logs))
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0 AND null_rate > 0"""

LABEL_COVERAGE_SQL = """SELECT CASE WHEN l.n IS NULL THEN 'no_label'
        WHEN a.n IS NULL THEN 'no_session' ELSE 'matched' END AS status,
    coalesce(l.label, 'none') AS label, count(*) AS sessions,
    coalesce(sum(a.n), 0)::BIGINT AS log_rows, coalesce(sum(l.n), 0)::BIGINT AS label_rows
FROM (SELECT session_id, count(*) AS n FROM access_logs GROUP BY ALL) a
FULL JOIN (SELECT session_id, label, count(*) AS n FROM session_labels GROUP BY ALL) l
    USING (session_id)
GROUP BY ALL"""

SESSION_NUMBERING_SQL = f"""WITH {ALL_SESSIONS_CTE}
SELECT session_id, ts, row_number() OVER (ORDER BY ts, session_id) - 1 AS session_no,
    printf('s_%07d', session_no) AS sequential_id
FROM s"""

UPSERT_SESSION_FEED_SQL = f"""WITH {ALL_SESSIONS_CTE}, {LATEST_DELIVERIES_CTE}
SELECT * EXCLUDE (received_at, deliveries) {NAN_COORDINATES_TO_NULL}
FROM (FROM s ANTI JOIN delivered USING (session_id) UNION ALL BY NAME FROM delivered)"""
