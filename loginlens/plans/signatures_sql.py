"""DuckDB SQL equivalents of the detections in :mod:`loginlens.plans.signatures`."""

from loginlens.plans.common_sql import ALL_SESSIONS_CTE, ORDERED_SESSIONS_CTE

_FIRST_ACCESSES_CTE = """touches AS (
    FROM ordered
    QUALIFY row_number() OVER (PARTITION BY entity_id, resource_accessed ORDER BY n_obs) = 1)"""

BRUTE_FORCE_BURSTS_SQL = f"""WITH {ALL_SESSIONS_CTE},
marked AS (
    SELECT source_ip, entity_id, ts, coalesce(ts > INTERVAL 5 MINUTE + lag(ts) OVER (
        PARTITION BY source_ip, entity_id ORDER BY ts), true) AS is_start
    FROM s WHERE NOT auth_success AND auth_method = 'password' AND source_ip IS NOT NULL)
SELECT source_ip, entity_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS failures
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY source_ip, entity_id ORDER BY ts) AS burst
      FROM marked)
GROUP BY source_ip, entity_id, burst HAVING failures >= 15"""

CREDENTIAL_STUFFING_SPRAYS_SQL = f"""WITH {ALL_SESSIONS_CTE}
SELECT source_ip, window_start, count(*) AS attempts, count(DISTINCT entity_id) AS entities,
    count(*) FILTER (auth_success) AS successes
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
      FROM s WHERE source_ip IS NOT NULL)
GROUP BY source_ip, window_start HAVING entities >= 20 AND 4 * successes <= attempts"""

IMPOSSIBLE_TRAVEL_SQL = f"""WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}
SELECT session_id, entity_id, previous_session_id, ts, gap_seconds / 60 AS gap_minutes, distance_km
FROM ordered WHERE distance_km > 1000 AND gap_seconds <= 90 * 60"""

DEVICE_SPOOFING_SQL = f"""WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}
SELECT session_id, entity_id, ts, device_fingerprint, previous_fingerprint FROM ordered
WHERE auth_success AND (x IS NULL OR y IS NULL) AND device_fingerprint <> previous_fingerprint"""

LATERAL_MOVEMENT_SQL = f"""WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}, {_FIRST_ACCESSES_CTE}
SELECT t.session_id, t.entity_id, t.ts, t.resource_accessed, count(*) AS new_resources,
    min(b.ts) AS first_ts
FROM touches t JOIN touches b
    ON b.entity_id = t.entity_id AND b.n_obs <= t.n_obs AND b.ts >= t.ts - INTERVAL 60 MINUTE
GROUP BY ALL HAVING new_resources >= 6"""

SLOW_EXFILTRATION_SQL = f"""WITH {ALL_SESSIONS_CTE},
usual AS (
    SELECT entity_id, first(h ORDER BY n DESC, h)::INT AS usual_hour
    FROM (SELECT entity_id, hour(ts) AS h, count(*) AS n FROM s GROUP BY ALL) GROUP BY ALL),
suspect AS (
    SELECT entity_id, usual_hour, ts::DATE AS day FROM s JOIN usual USING (entity_id)
    WHERE resource_accessed IN (SELECT resource_name FROM resource_catalog WHERE is_sensitive)
        AND abs(hour(ts) - usual_hour) BETWEEN 6 AND 18)
SELECT d.entity_id, d.day, d.usual_hour, count(DISTINCT b.day)::INT AS active_days,
    count(*) AS sessions
FROM (SELECT DISTINCT * FROM suspect) d
JOIN suspect b ON b.entity_id = d.entity_id AND b.day BETWEEN d.day - 9 AND d.day
GROUP BY ALL HAVING active_days >= 3"""

INSIDER_DRIFT_SQL = f"""WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}, {_FIRST_ACCESSES_CTE}
SELECT session_id, entity_id, lag(ts, 2) OVER e AS first_ts, ts,
    [lag(resource_accessed, 2) OVER e, lag(resource_accessed) OVER e, resource_accessed]
        AS resources
FROM touches WHERE auth_success AND hour(ts) BETWEEN 6 AND 21 AND n_obs >= 15
WINDOW e AS (PARTITION BY entity_id ORDER BY n_obs)
QUALIFY ts::DATE - (lag(ts) OVER e)::DATE BETWEEN 3 AND 5
    AND (lag(ts) OVER e)::DATE - first_ts::DATE BETWEEN 3 AND 5"""

SIGNATURE_SCORECARD_SQL = f"""WITH
flags AS (
    SELECT 'brute_force' AS label, entity_id FROM ({BRUTE_FORCE_BURSTS_SQL})
    UNION SELECT 'credential_stuffing', entity_id
        FROM ({CREDENTIAL_STUFFING_SPRAYS_SQL}) JOIN access_logs USING (source_ip)
        WHERE ts >= window_start AND ts < window_start + INTERVAL 10 MINUTE
    UNION SELECT 'device_spoofing', entity_id FROM ({DEVICE_SPOOFING_SQL})
    UNION SELECT 'exfiltration', entity_id FROM ({SLOW_EXFILTRATION_SQL})
    UNION SELECT 'impossible_travel', entity_id FROM ({IMPOSSIBLE_TRAVEL_SQL})
    UNION SELECT 'insider_drift', entity_id FROM ({INSIDER_DRIFT_SQL})
    UNION SELECT 'lateral_movement', entity_id FROM ({LATERAL_MOVEMENT_SQL})),
attacks AS (
    SELECT DISTINCT label, entity_id FROM access_logs JOIN session_labels USING (session_id)),
counts AS (
    SELECT attack_type, (SELECT count(*) FROM flags WHERE label = attack_type) AS flagged,
        (SELECT count(*) FROM attacks WHERE label = attack_type) AS attacked,
        (SELECT count(*) FROM flags NATURAL JOIN attacks WHERE label = attack_type) AS hits
    FROM unnest(['brute_force', 'credential_stuffing', 'device_spoofing', 'exfiltration',
                 'impossible_travel', 'insider_drift', 'lateral_movement']) AS t(attack_type))
SELECT *, hits / greatest(flagged, 1) AS "precision", hits / greatest(attacked, 1) AS recall
FROM counts"""
