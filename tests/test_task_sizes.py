"""Tests that the partition count scales with input size so that rows per task stay bounded."""

from pyspark.sql import functions as F

from loginlens.operators.history import History
from loginlens.operators.population import compute_type_baselines
from loginlens.operators.sequences import with_position
from loginlens.runtime import MAX_TASK_ROWS_SETTING
from loginlens.sources.schemas import SESSION_ORDER
from tests.support.compare import assert_same_rows


def build_history_dfs(spark):
    sessions_df = spark.range(12_000).selectExpr(
        "string(id) AS session_id",
        "string(id % 600) AS entity_id",
        "timestamp_ntz '2025-03-03' + INTERVAL 1 MINUTE * id AS ts",
        "string(id % 7) AS resource_accessed",
        "'user' AS entity_type",
        "double(id % 11) AS session_duration",
    )
    history = History(sessions_df, compute_type_baselines(sessions_df))
    numbered_df = with_position(sessions_df, "entity_id", SESSION_ORDER, "turn")
    return history.before_each(), numbered_df, history.final_state().transitions


def test_max_task_rows_bounds_partition_size_without_changing_results(spark):
    limited_spark = spark.newSession()
    limited_spark.conf.set(MAX_TASK_ROWS_SETTING, "500")
    repartitioned_dfs = build_history_dfs(limited_spark)
    for df in repartitioned_dfs[:2]:
        partition_sizes_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 1200
    for actual_df, expected_df in zip(repartitioned_dfs, build_history_dfs(spark)):
        assert_same_rows(actual_df, expected_df)
