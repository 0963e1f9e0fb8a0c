"""Full-recompute DuckDB SQL reference queries for :mod:`loginlens.plans.incremental`."""

from loginlens.plans.common_sql import (
    FEATURES_CTE,
    HABIT_WEIGHTS_SELECT,
    HABITS_CTE,
    LATEST_DELIVERIES_CTE,
    STORED_LOG_POPULATION_CTE,
    PROFILES_CTE,
)
from loginlens.plans.profiles_sql import POPULATION_FREQUENCIES_SQL

_BASE_CTE = f"""WITH RECURSIVE {LATEST_DELIVERIES_CTE}, {STORED_LOG_POPULATION_CTE},
stored AS (SELECT DISTINCT * FROM access_logs)"""

_RESUMED_CTE = f"""{_BASE_CTE},
applied AS (
    FROM delivered d ANTI JOIN stored USING (session_id)
    WHERE NOT EXISTS (FROM stored o WHERE o.entity_id = d.entity_id AND o.ts >= d.ts)),
s AS (FROM (FROM stored UNION ALL BY NAME FROM applied))"""

RESUME_ENTITY_PROFILES_SQL = f"{_RESUMED_CTE}, {PROFILES_CTE} FROM profiles"

RESUME_PROFILE_HABITS_SQL = f"""
SELECT 'entity' AS scope, entity_id AS owner, attribute, value, weight
FROM ({_RESUMED_CTE}, {HABITS_CTE} {HABIT_WEIGHTS_SELECT})
UNION ALL
SELECT 'population', entity_type, attribute, value, frequency FROM ({POPULATION_FREQUENCIES_SQL})"""

APPEND_DEVIATION_FEATURES_SQL = f"""{_BASE_CTE},
appended AS (
    FROM delivered ANTI JOIN stored USING (session_id) WHERE ts > (SELECT max(ts) FROM stored)),
s AS (FROM (FROM stored UNION ALL BY NAME FROM appended)), {FEATURES_CTE}
FROM features SEMI JOIN appended USING (session_id)"""

BACKFILL_DEVIATION_FEATURES_SQL = f"""{_BASE_CTE},
s AS (FROM (FROM stored ANTI JOIN delivered USING (session_id) UNION ALL BY NAME FROM delivered)),
{FEATURES_CTE}
FROM features"""
