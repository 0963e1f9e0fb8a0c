"""DuckDB SQL equivalents of the exact steps in :mod:`loginlens.plans.training_sets`."""

from loginlens.plans.common_sql import LABELLED_SESSIONS_CTE

CLASS_WEIGHTS_SQL = f"""WITH {LABELLED_SESSIONS_CTE}
SELECT session_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS class_index,
    count(*) OVER (PARTITION BY label) AS class_rows,
    count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS weight
FROM s WHERE label <> 'normal'"""
