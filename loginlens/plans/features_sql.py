"""DuckDB SQL reference queries for the jobs in :mod:`loginlens.plans.features`."""

from loginlens.plans.common_sql import (
    ALL_SESSIONS_CTE,
    DEVICE_CHANGES_CTE,
    LABELLED_FEATURES_CTE,
    ORDERED_SESSIONS_CTE,
    RESOURCE_NOVELTY_CTE,
    TRAILING_FAILURES_CTE,
    TRANSITIONS_CTE,
    TRAVEL_CTE,
)
from loginlens.sources.schemas import FEATURE_SCHEMA

DEVIATION_FEATURES_SQL = (
    f"WITH RECURSIVE {LABELLED_FEATURES_CTE} FROM labelled_features"
)

TRAVEL_VELOCITY_SQL = (
    f"WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}, {TRAVEL_CTE} FROM travel"
)

FINGERPRINT_MISMATCH_SQL = f"WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}, {DEVICE_CHANGES_CTE} FROM devices"

RESOURCE_NOVELTY_SQL = f"WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}, {RESOURCE_NOVELTY_CTE} FROM novelty"

TRANSITION_NOVELTY_SQL = f"WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}, {TRANSITIONS_CTE} FROM transitions"

TRANSITION_COUNTS_SQL = f"""WITH {ALL_SESSIONS_CTE}, {ORDERED_SESSIONS_CTE}
SELECT entity_id, previous_resource AS from_resource, resource_accessed AS to_resource,
    count(*) AS steps,
    count(*) / sum(count(*)) OVER (PARTITION BY entity_id, previous_resource) AS probability
FROM ordered WHERE n_obs > 0 GROUP BY entity_id, previous_resource, resource_accessed"""

TRAILING_AUTH_FAILURES_SQL = (
    f"WITH {ALL_SESSIONS_CTE}, {TRAILING_FAILURES_CTE} FROM failures"
)

FEATURE_MEANS_BY_LABEL_SQL = f"""WITH RECURSIVE {LABELLED_FEATURES_CTE}
SELECT label, count(*) AS sessions, round_even(avg(COLUMNS([
    'geo_velocity_kmh', 'time_since_last_hr', 'hour_zscore', 'resource_novelty',
    'fingerprint_mismatch', 'trailing_auth_failures', 'transition_novelty'])), 2) AS "\\0"
FROM labelled_features GROUP BY label"""

FEATURE_AUC_SQL = f"""WITH RECURSIVE {LABELLED_FEATURES_CTE},
long AS (
    UNPIVOT (SELECT label <> 'normal' AS is_attack, round(coalesce(
                 COLUMNS(* EXCLUDE (session_id, entity_id, entity_type, ts, label))::DOUBLE, 0), 9)
                 AS "\\0"
             FROM labelled_features)
    ON COLUMNS(* EXCLUDE (is_attack)) INTO NAME feature VALUE value),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM long)
SELECT feature, count(*) FILTER (is_attack) AS anomalies, count(is_attack) - anomalies AS normals,
    (sum(midrank) FILTER (is_attack) - anomalies * (anomalies + 1) / 2)
        / nullif(anomalies * normals, 0) AS auc
FROM unnest({FEATURE_SCHEMA.names}) AS names(feature) LEFT JOIN ranked USING (feature)
GROUP BY feature"""
