"""DuckDB SQL reference queries for the jobs in :mod:`loginlens.plans.profiles`."""

from loginlens.plans.common_sql import (
    ALL_SESSIONS_CTE,
    EFFECTIVE_PROFILE_CTE,
    HABIT_SHARES_SELECT,
    HABIT_WEIGHTS_SELECT,
    HABITS_CTE,
    LABELLED_SESSIONS_CTE,
    MOVING_MOMENTS_CTE,
    ORDERED_SESSIONS_CTE,
    POPULATION_CTE,
    PROFILES_CTE,
    TYPE_STATISTICS_EXPRS,
)

_HISTORIES_CTE = f"WITH RECURSIVE {ALL_SESSIONS_CTE}, {POPULATION_CTE}, {ORDERED_SESSIONS_CTE}, {MOVING_MOMENTS_CTE}"

ENTITY_PROFILES_SQL = f"WITH RECURSIVE {LABELLED_SESSIONS_CTE}, {POPULATION_CTE}, {PROFILES_CTE} FROM profiles"

POPULATION_PROFILE_SQL = f"WITH {ALL_SESSIONS_CTE}, {POPULATION_CTE} FROM population"

POPULATION_PROFILE_AS_OF_SQL = f"""WITH {ALL_SESSIONS_CTE}
SELECT d.entity_type, day, count(ts) AS sessions, {TYPE_STATISTICS_EXPRS}
FROM (SELECT DISTINCT entity_type, ts::DATE AS day FROM s) d
LEFT JOIN s ON s.entity_type = d.entity_type AND s.ts < d.day
GROUP BY d.entity_type, day"""

POPULATION_FREQUENCIES_SQL = (
    f"WITH {ALL_SESSIONS_CTE}, {HABITS_CTE} {HABIT_SHARES_SELECT}"
)

EMA_BASELINES_SQL = f"""{_HISTORIES_CTE}
SELECT session_id, moments.* FROM ordered JOIN moments USING (entity_id, n_obs)"""

EFFECTIVE_PROFILE_SQL = f"{_HISTORIES_CTE}, {EFFECTIVE_PROFILE_CTE} FROM effective"

EMA_FREQUENCIES_SQL = f"WITH {ALL_SESSIONS_CTE}, {HABITS_CTE} {HABIT_WEIGHTS_SELECT}"

BLENDED_RESOURCE_FREQUENCIES_SQL = f"""WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE},
entities AS (
    SELECT entity_id, entity_type, least(total / 15, 1) AS c FROM ordered WHERE n_obs = total - 1),
personal AS (
    SELECT entity_id, resource_accessed, sum(0.15 * pow(0.85, total - 1 - n_obs)) AS own
    FROM ordered GROUP BY ALL),
shares AS (
    SELECT entity_type, resource_accessed,
        count(*) / sum(count(*)) OVER (PARTITION BY entity_type) AS share
    FROM s GROUP BY entity_type, resource_accessed),
typical AS (
    SELECT entity_id, resource_accessed, share FROM entities JOIN shares USING (entity_type))
SELECT entity_id, resource_accessed, coalesce(own, 0) AS personal_weight,
    coalesce(share, 0) AS population_share,
    c * personal_weight + (1 - c) * population_share AS weight
FROM personal FULL JOIN typical USING (entity_id, resource_accessed) JOIN entities USING (entity_id)
WHERE weight > 0.01"""

DRIFT_COMPARISON_SQL = f"""{_HISTORIES_CTE}, {EFFECTIVE_PROFILE_CTE}
SELECT session_id, entity_id, login_hour, hour_mean AS adaptive_mean,
    avg(login_hour) OVER (PARTITION BY entity_id ORDER BY n_obs
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history_mean
FROM ordered JOIN effective USING (session_id, entity_id)"""

GATED_PROFILE_UPDATE_SQL = f"""WITH RECURSIVE {ALL_SESSIONS_CTE}, {POPULATION_CTE}, {ORDERED_SESSIONS_CTE},
typed AS MATERIALIZED (
    SELECT session_id, entity_id, n_obs AS place, login_hour, auth_success, hour_mean, hour_std
    FROM ordered JOIN population USING (entity_type)),
walk(entity_id, place, n, m, v, judged, n_before, z, applied) AS (
    SELECT entity_id, place, 0::BIGINT, hour_mean, hour_std * hour_std,
        NULL::VARCHAR, NULL::BIGINT, NULL::DOUBLE, NULL::BOOLEAN
    FROM typed WHERE place = 0
    UNION ALL
    SELECT entity_id, place + 1, n + is_safe::INT, if(is_safe, m + 0.15 * d, m),
        if(is_safe, 0.85 * (v + 0.15 * d * d), v), session_id, n, score, is_safe
    FROM (SELECT *, login_hour - m AS d, least(n / 15, 1) AS c,
              abs(login_hour - (c * m + (1 - c) * hour_mean))
                  / greatest(c * sqrt(v) + (1 - c) * hour_std, 0.3) AS score,
              auth_success AND score <= 3 AS is_safe
          FROM walk JOIN typed USING (entity_id, place)))
SELECT judged AS session_id, entity_id, n_before AS n_obs, z AS hour_zscore, applied
FROM walk WHERE place > 0"""
