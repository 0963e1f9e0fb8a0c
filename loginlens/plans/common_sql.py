"""Common table expressions shared by the ``*_sql`` modules.

Those modules are DuckDB SQL reference implementations of the jobs of the same name, run over the
input tables. They are written for clarity, not scale, and the tests compare job output to them.
Every fragment below reads the relation ``s``, which holds the deduplicated input sessions.
"""

HOUR_EXPR = "(hour(ts) + minute(ts) / 60)"

NAN_COORDINATES_TO_NULL = (
    "REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon)"
)

ALL_SESSIONS_CTE = "s AS (SELECT DISTINCT * FROM access_logs)"

LABELLED_SESSIONS_CTE = """s AS (
    SELECT DISTINCT a.*, l.label FROM access_logs a JOIN session_labels l USING (session_id))"""

LATEST_DELIVERIES_CTE = """delivered AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS deliveries FROM session_feed
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1)"""

TYPE_STATISTICS_EXPRS = f"""avg({HOUR_EXPR}) AS hour_mean,
    greatest(coalesce(stddev_samp({HOUR_EXPR}), 0), 0.5) AS hour_std,
    avg(session_duration) AS duration_mean,
    greatest(coalesce(stddev_samp(session_duration), 0), 0.1) AS duration_std"""

POPULATION_CTE = f"""population AS (
    SELECT entity_type, count(*) AS sessions, {TYPE_STATISTICS_EXPRS} FROM s GROUP BY entity_type)"""

STORED_LOG_POPULATION_CTE = f"""population AS (
    SELECT entity_type, {TYPE_STATISTICS_EXPRS}
    FROM (SELECT DISTINCT * FROM access_logs) GROUP BY entity_type)"""

ORDERED_SESSIONS_CTE = f"""ordered AS MATERIALIZED (
    SELECT *, {HOUR_EXPR} AS login_hour, row_number() OVER e - 1 AS n_obs,
        count(*) OVER (PARTITION BY entity_id) AS total,
        lag(session_id) OVER e AS previous_session_id,
        lag(resource_accessed) OVER e AS previous_resource,
        lag(device_fingerprint) OVER e AS previous_fingerprint,
        (epoch_us(ts) - epoch_us(lag(ts) OVER e)) / 1e6 AS gap_seconds,
        2 * 6371 * asin(sqrt(
            pow(sin((y - lag(y) OVER e) / 2), 2)
            + cos(y) * cos(lag(y) OVER e) * pow(sin((x - lag(x) OVER e) / 2), 2))) AS distance_km
    FROM (SELECT *, radians(lat) AS y, radians(lon) AS x FROM (SELECT * {NAN_COORDINATES_TO_NULL} FROM s))
    WINDOW e AS (PARTITION BY entity_id ORDER BY ts, session_id))"""

# Exponentially weighted mean and variance per entity after n_obs sessions, computed recursively.
MOVING_MOMENTS_CTE = """moments AS (
    SELECT entity_id, n_obs, hour_mean, hour_std * hour_std AS hour_var, duration_mean,
        if(duration_mean IS NULL, NULL, duration_std * duration_std) AS duration_var
    FROM ordered LEFT JOIN population USING (entity_type) WHERE n_obs = 0
    UNION ALL
    SELECT entity_id, n_obs + 1,
        hour_mean + 0.15 * (login_hour - hour_mean),
        0.85 * (hour_var + 0.15 * pow(login_hour - hour_mean, 2)),
        coalesce(duration_mean + 0.15 * (session_duration - duration_mean), duration_mean),
        coalesce(0.85 * (duration_var + 0.15 * pow(session_duration - duration_mean, 2)),
                 duration_var)
    FROM moments JOIN ordered USING (entity_id, n_obs))"""

EFFECTIVE_PROFILE_CTE = """effective AS (
    SELECT session_id, entity_id, c AS profile_confidence, hm AS hour_mean,
        if(hs < 0.3, 0.3, hs) AS hour_std, dm AS duration_mean,
        if(ds < 0.1, 0.1, ds) AS duration_std,
        abs(login_hour - hm) / if(hs < 0.3, 0.3, hs) AS hour_zscore
    FROM (SELECT session_id, entity_id, login_hour, least(n_obs / 15, 1) AS c,
              c * m.hour_mean + (1 - c) * p.hour_mean AS hm,
              c * sqrt(m.hour_var) + (1 - c) * p.hour_std AS hs,
              c * m.duration_mean + (1 - c) * p.duration_mean AS dm,
              c * sqrt(m.duration_var) + (1 - c) * p.duration_std AS ds
          FROM ordered JOIN moments m USING (entity_id, n_obs)
          LEFT JOIN population p USING (entity_type)))"""

TRAVEL_CTE = """travel AS (
    SELECT session_id, entity_id, previous_session_id,
        coalesce(gap_seconds / 3600, -1) AS time_since_last_hr, distance_km,
        coalesce(if(gap_seconds >= 120, distance_km / (gap_seconds / 3600), 0), 0)
            AS geo_velocity_kmh
    FROM ordered)"""

DEVICE_CHANGES_CTE = """devices AS (
    SELECT session_id, entity_id, previous_fingerprint,
        (previous_fingerprint IS NOT NULL
         AND previous_fingerprint IS DISTINCT FROM device_fingerprint)::INT AS fingerprint_mismatch
    FROM ordered)"""

RESOURCE_NOVELTY_CTE = """novelty AS (
    SELECT o.session_id, o.entity_id, o.resource_accessed,
        (coalesce(sum(0.15 * pow(0.85, o.n_obs - 1 - b.n_obs)), 0) <= 0.01)::INT AS resource_novelty
    FROM ordered o LEFT JOIN ordered b ON b.entity_id = o.entity_id
        AND b.resource_accessed = o.resource_accessed AND b.n_obs < o.n_obs
    GROUP BY ALL)"""

TRANSITIONS_CTE = """transitions AS (
    SELECT *, CASE WHEN previous_resource IS NULL THEN 0.5 WHEN steps_from = 0 THEN 1
                   ELSE 1 - same_steps / steps_from END AS transition_novelty
    FROM (SELECT session_id, entity_id, previous_resource,
              row_number() OVER (PARTITION BY entity_id, previous_resource
                                 ORDER BY n_obs) - 1 AS steps_from,
              row_number() OVER (PARTITION BY entity_id, previous_resource, resource_accessed
                                 ORDER BY n_obs) - 1 AS same_steps
          FROM ordered))"""

TRAILING_FAILURES_CTE = """failures AS (
    SELECT s.session_id, s.source_ip, s.ts,
        count(*) FILTER ((f.ts, f.session_id) < (s.ts, s.session_id) AND f.ts IS NOT NULL)
            AS trailing_auth_failures
    FROM s LEFT JOIN (FROM s WHERE NOT auth_success) f
        ON f.source_ip = s.source_ip AND f.ts BETWEEN s.ts - INTERVAL 5 MINUTE AND s.ts
    GROUP BY ALL)"""

FEATURES_CTE = f"""{ORDERED_SESSIONS_CTE}, {MOVING_MOMENTS_CTE}, {EFFECTIVE_PROFILE_CTE}, {TRAVEL_CTE}, {DEVICE_CHANGES_CTE},
{RESOURCE_NOVELTY_CTE}, {TRANSITIONS_CTE}, {TRAILING_FAILURES_CTE},
features AS MATERIALIZED (
    SELECT session_id, s.entity_id, entity_type, s.ts, geo_velocity_kmh, time_since_last_hr,
        hour_zscore, resource_novelty, fingerprint_mismatch, trailing_auth_failures,
        transition_novelty, profile_confidence, auth_success::INT AS auth_success, session_duration
    FROM s JOIN travel USING (session_id) JOIN effective USING (session_id)
    JOIN novelty USING (session_id) JOIN devices USING (session_id)
    JOIN failures USING (session_id) JOIN transitions USING (session_id))"""

LABELLED_FEATURES_CTE = f"""{LABELLED_SESSIONS_CTE}, {POPULATION_CTE}, {FEATURES_CTE},
labelled_features AS (SELECT features.*, label FROM features JOIN s USING (session_id))"""

PROFILES_CTE = f"""{ORDERED_SESSIONS_CTE}, {MOVING_MOMENTS_CTE},
resource_lists AS (
    SELECT entity_id, array_to_string(list(
        resource_accessed || ':' || printf('%.2f', weight)
        ORDER BY weight DESC, resource_accessed)[1:5], ', ') AS top_resources
    FROM (SELECT entity_id, resource_accessed, sum(0.15 * pow(0.85, total - 1 - n_obs)) AS weight
          FROM ordered GROUP BY ALL)
    GROUP BY entity_id),
profiles AS (
    SELECT m.entity_id, oldest.entity_type, m.n_obs, least(m.n_obs / 15, 1) AS confidence,
        round_even(hour_mean, 2) AS hour_mean, round_even(sqrt(hour_var), 2) AS hour_std,
        round_even(duration_mean, 2) AS duration_mean,
        round_even(sqrt(duration_var), 2) AS duration_std, top_resources,
        newest.device_fingerprint AS current_device_fingerprint, newest.ts AS last_updated
    FROM moments m JOIN resource_lists r ON r.entity_id = m.entity_id
    JOIN ordered oldest ON oldest.entity_id = m.entity_id AND oldest.n_obs = 0
    JOIN ordered newest ON newest.entity_id = m.entity_id AND newest.n_obs = m.n_obs - 1
    WHERE m.n_obs = newest.total)"""

HABITS_CTE = """habits AS (
    UNPIVOT (SELECT entity_id, entity_type, ts, session_id,
                    resource_accessed, auth_method, geo_location FROM s)
    ON resource_accessed, auth_method, geo_location INTO NAME attribute VALUE value)"""

HABIT_SHARES_SELECT = """SELECT entity_type, attribute, value, count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY entity_type, attribute) AS frequency
FROM habits GROUP BY entity_type, attribute, value"""

HABIT_WEIGHTS_SELECT = """SELECT entity_id, attribute, value, if(sum(gain) < 1e-12, 0, sum(gain)) AS weight
FROM (SELECT *, 0.15 * pow(0.85, row_number() OVER (
          PARTITION BY entity_id, attribute ORDER BY ts DESC, session_id DESC) - 1) AS gain
      FROM habits)
GROUP BY ALL"""
