"""Spark session setup, and materialization of intermediate results that survives executor loss."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.sources.documents import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, Spark skips skew join optimization whenever it would add a shuffle.
SPLIT_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_BROADCAST_ROWS = 10_000

# A task that computes histories buffers its rows in up to five sorts at once.
MAX_TASK_ROWS_SETTING = "spark.loginlens.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 150_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    SPLIT_SKEW_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Over TCP, each Python task waits about 40 ms for an ACK, and training runs hundreds in sequence.
# Local mode only: on a cluster, the temp directory path may be too long for a Unix domain socket.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}

_staging_dir: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings not specified here come from ``spark-submit``."""
    builder = SparkSession.builder.appName("loginlens")
    local_settings = _LOCAL_SETTINGS if _is_local(master or "") else {}
    builder = builder.config(
        map={**SESSION_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting, since all its tasks see the same disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="loginlens-"))
    return sc.getCheckpointDir()


def _is_local(master: str) -> bool:
    return master.split("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for reuse by consumers that each read it in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet and read it back, so each consumer scans only what it needs."""
    spark = df.sparkSession
    path = f"{_staging_dir.get() or get_shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`staged` output to a temporary directory that is deleted on exit.

    Without this, a stream would leave a copy of every micro-batch in the shared directory.
    """
    temp_dir = new_scratch_path(spark, "staging")
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    token = _staging_dir.set(temp_dir)
    try:
        yield
    finally:
        _staging_dir.reset(token)
        file_system.delete(hadoop_path, True)


def prepare_lookup_table(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare a lookup table for a join on a potentially skewed key.

    A table of up to ``max_rows`` rows is broadcast. A larger one is staged, because AQE optimizes
    a skewed join only between two plain shuffles, and not if one side is an aggregate. In that
    case ``df`` is evaluated twice, so stage expensive inputs beforehand. Skew join optimization
    is also forced unless the session already configures it.
    """
    spark = df.sparkSession
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows:
        return F.broadcast(spark.createDataFrame(head, df.schema))
    spark.conf.set(SPLIT_SKEW_SETTING, spark.conf.get(SPLIT_SKEW_SETTING, "true"))
    return staged(df)


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join, given an upper bound on the row count of ``df``.

    Without a hint, Spark relies on estimated bytes and collects far larger tables to broadcast.
    """
    return df.hint("broadcast" if max_row_count <= MAX_BROADCAST_ROWS else "merge")


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the soft limit on the number of rows that one task should sort."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def estimate_sort_tasks(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count to sort ``row_count`` rows, or ``None`` if Spark's default suffices.

    Spark sizes tasks by compressed bytes and never exceeds the number of shuffle partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    waves = math.ceil(row_count / get_max_task_rows(spark) / parallelism)
    return waves * parallelism if waves > 1 else None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
