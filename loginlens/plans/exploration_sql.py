"""DuckDB SQL reference queries for the reports in :mod:`loginlens.plans.exploration`."""

from loginlens.plans.common_sql import (
    ALL_SESSIONS_CTE,
    HOUR_EXPR,
    LABELLED_SESSIONS_CTE,
)

EDA_REPORT_SQL = f"""WITH {LABELLED_SESSIONS_CTE}
SELECT label, count(*) AS n, round_even(100 * count(*) / (SELECT count(*) FROM s), 3) AS pct,
    round_even(avg(auth_success::INT), 3) AS auth_success_rate,
    round_even(median(session_duration), 3) AS median_duration_min,
    round_even(avg((hour(ts) < 6 OR hour(ts) >= 22)::INT), 3) AS off_hours_rate,
    (SELECT round_even(100 * avg((label <> 'normal')::INT), 2) FROM s) AS anomaly_pct
FROM s GROUP BY label"""

ENTITY_SANITY_SQL = f"""WITH {LABELLED_SESSIONS_CTE}
SELECT entity_id, count(*) AS sessions, avg({HOUR_EXPR}) AS hour_mean, stddev_samp({HOUR_EXPR}) AS hour_std,
    count(DISTINCT resource_accessed) AS resources,
    count(DISTINCT device_fingerprint) AS fingerprints
FROM s WHERE label = 'normal' GROUP BY entity_id"""

ENTITY_HOUR_HISTOGRAM_SQL = f"""WITH {LABELLED_SESSIONS_CTE},
times AS (SELECT entity_id, hour(ts) * 60 + minute(ts) AS m FROM s WHERE label = 'normal'),
bins AS (
    SELECT entity_id, unnest(range(24))::INT AS bin,
        min(m) - if(min(m) = max(m), 30, 0) AS low, if(min(m) = max(m), 60, max(m) - min(m)) AS span
    FROM times GROUP BY entity_id)
SELECT entity_id, bin, (low + span * bin / 24) / 60 AS bin_start,
    (low + span * (bin + 1) / 24) / 60 AS bin_end,
    count(*) FILTER (least((m - low) * 24 // span, 23) = bin) AS sessions
FROM bins JOIN times USING (entity_id) GROUP BY ALL"""

ENTITY_TOP_RESOURCES_SQL = f"""WITH {LABELLED_SESSIONS_CTE}
SELECT entity_id, (row_number() OVER (
        PARTITION BY entity_id ORDER BY count(*) DESC, resource_accessed))::INT AS position,
    resource_accessed, count(*) AS sessions
FROM s WHERE label = 'normal' GROUP BY entity_id, resource_accessed QUALIFY position <= 8"""

IP_BURST_SUMMARY_SQL = f"""WITH {LABELLED_SESSIONS_CTE}
SELECT label, count(*) AS addresses, min(n) AS min_sessions, quantile_cont(n, 0.25) AS q1,
    quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3, max(n) AS max_sessions
FROM (SELECT label, source_ip, count(*) AS n FROM s WHERE source_ip IS NOT NULL GROUP BY ALL)
WHERE label IN ('brute_force', 'credential_stuffing', 'normal') GROUP BY label"""

LOG_DURATION_HISTOGRAM_SQL = f"""WITH {LABELLED_SESSIONS_CTE},
logs AS (
    SELECT label, ln(1 + session_duration) AS x FROM s WHERE session_duration IS NOT NULL
        AND label IN ('normal', 'lateral_movement', 'exfiltration', 'insider_drift')),
bins AS (
    SELECT label, unnest(range(30))::INT AS bin, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        if(min(x) = max(x), 1, max(x) - min(x)) / 30 AS width
    FROM logs GROUP BY label)
SELECT label, bin, low + width * bin AS bin_start, low + width * (bin + 1) AS bin_end,
    count(*) FILTER (least(floor((x - low) / width), 29) = bin) AS sessions,
    sessions / (count(*) * width) AS density
FROM bins JOIN logs USING (label) GROUP BY label, bin, low, width"""

EXPORT_COMMAND_SHARE_SQL = f"""WITH {LABELLED_SESSIONS_CTE}
SELECT label, count(*) AS sessions,
    count(*) FILTER (list_contains(command_sequence, 'export')) AS with_export,
    with_export / sessions AS export_share
FROM s GROUP BY label"""

TOP_ENTITIES_SQL = f"""WITH {ALL_SESSIONS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, entity_id))::INT AS position, entity_id,
    count(*) AS sessions
FROM s GROUP BY entity_id QUALIFY position <= 10"""

ENTITY_LIST_SQL = """
SELECT entity_id, row_number() OVER (ORDER BY entity_id) AS position
FROM access_logs GROUP BY entity_id"""

UNSEEN_RESOURCES_SQL = """SELECT entity_id,
    coalesce(list(resource_name ORDER BY resource_name) FILTER (resource_name IS NOT NULL), [])
        AS unseen,
    count(resource_name) AS unseen_count, count(*) FILTER (is_sensitive) AS sensitive_unseen
FROM (SELECT entity_id, list(DISTINCT resource_accessed) AS seen FROM access_logs GROUP BY ALL)
LEFT JOIN resource_catalog ON NOT list_contains(seen, resource_name)
GROUP BY entity_id"""

# MITRE ATT&CK technique ID and name by attack type.
TECHNIQUES_CTE = """techniques(attack, id, name) AS (VALUES
    ('brute_force', 'T1110', 'Brute Force'),
    ('impossible_travel', 'T1078', 'Valid Accounts'),
    ('data_exfiltration', 'T1041', 'Exfiltration Over C2 Channel'),
    ('credential_stuffing', 'T1110.004', 'Credential Stuffing'),
    ('lateral_movement', 'T1021', 'Remote Services'),
    ('privilege_escalation', 'T1068', 'Exploitation for Privilege Escalation'))"""

TECHNIQUE_COLUMNS = """coalesce(techniques.id, 'T1078') AS technique_id,
    coalesce(techniques.name, 'Behavioral anomaly / account activity') AS technique_name"""

ATTACK_TECHNIQUES_SQL = f"""WITH {LABELLED_SESSIONS_CTE}, {TECHNIQUES_CTE}
SELECT label AS attack_type,
    array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(label, '_')], ' ') AS attack_title,
    {TECHNIQUE_COLUMNS}, sessions, entities
FROM (SELECT label, count(*) AS sessions, count(DISTINCT entity_id) AS entities
      FROM s WHERE label <> 'normal' GROUP BY label)
LEFT JOIN techniques ON attack = label"""
