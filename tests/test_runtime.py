"""Tests for staging intermediate results and broadcasting lookup tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from loginlens import runtime


def create_fake_spark_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_cluster_uses_configured_checkpoint_dir():
    session = create_fake_spark_session("yarn", "hdfs:///shared")
    runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(create_fake_spark_session("yarn", None))


def test_temporary_staging_removes_only_files_staged_in_its_scope(spark):
    existing_files = get_input_files(runtime.staged(spark.range(3)))
    with runtime.temporary_staging(spark):
        (staged_df,) = runtime.run_concurrently(
            spark, lambda: runtime.staged(spark.range(3))
        )
        temp_files = get_input_files(staged_df)
        assert staged_df.count() == 3
    assert temp_files and not any(path.exists() for path in temp_files)
    assert all(path.exists() for path in existing_files)


@pytest.mark.parametrize(
    ("max_rows", "join"), [(1000, "BroadcastHashJoin"), (999, "skew=true")]
)
def test_lookup_uses_broadcast_or_skew_join_depending_on_size(
    spark, capsys, max_rows, join
):
    session = spark.newSession()
    session.conf.unset(runtime.SPLIT_SKEW_SETTING)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000)
    df = session.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = df.join(
        runtime.prepare_lookup_table(df.groupBy("key").count(), max_rows), "key", "left"
    )
    totals_df = joined_df.groupBy("key").agg(F.sum("count"))
    assert len(totals_df.collect()) == 1000
    totals_df.explain()
    assert join in capsys.readouterr().out


def test_run_concurrently_propagates_exceptions(spark):
    assert runtime.run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
