"""Streaming jobs that count failed logins per session and sliding window, and detect brute force."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.clock import ntz_to_utc, utc_to_ntz, minutes, timestamp_literal
from loginlens.operators import signatures
from loginlens.operators.features import (
    FAILURE_COLUMNS,
    FAILURE_WINDOW_MINUTES,
    filter_failed_logins,
    with_trailing_failures,
)
from loginlens.runtime import run_concurrently, prepare_lookup_table, staged
from loginlens.sources.increments import OverwriteTable
from loginlens.sources.schemas import LONG, STRING, TIMESTAMP, record
from loginlens.streaming.jobs import AddressOrder, Notes, StreamingJob, TimeOrderedJob

FAILURE_COUNT_SCHEMA = record(
    session_id=STRING, source_ip=STRING, ts=TIMESTAMP, trailing_auth_failures=LONG
)
WINDOW_COUNT_SCHEMA = record(
    source_ip=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP, failures=LONG
)

WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"


class IpFailureStream(TimeOrderedJob):
    """Count recent failed logins from the source IP of each incoming session.

    State holds only the logins from the last two micro-batches, so idle IPs use no state.
    """

    columns = (*FAILURE_COLUMNS, "auth_success")

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._counts = self.appended_table("failure_counts", FAILURE_COUNT_SCHEMA)
        self._addresses = AddressOrder(self.state)

    def judge_order(
        self, sessions: DataFrame, step: int, watermark: str | None
    ) -> DataFrame:
        return self._addresses.judge(sessions, step, watermark)

    def advance(self, sessions: DataFrame, step: int, watermark: str | None) -> None:
        previous_failures = self.state.recent_failures.read(step - 1)
        run_concurrently(
            self.spark,
            lambda: self._counts.write(
                step, with_trailing_failures(sessions, previous_failures)
            ),
            lambda: self._addresses.save(sessions, step, watermark),
        )

    def result(self) -> DataFrame:
        return self._counts.read(self.step)


class FailureWindowStream(StreamingJob):
    """Count failed logins per source IP in sliding five-minute windows.

    Counts are partially aggregated before the shuffle, so hot keys cannot overload Spark's window state.
    A window's count is written on every update, and the watermark evicts it from the state.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._updates = self.appended_table("window_counts", WINDOW_COUNT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        window = F.window(
            "event_time", f"{FAILURE_WINDOW_MINUTES} minutes", WINDOW_SLIDE
        )
        return (
            _deduplicate_within_partitions(
                filter_failed_logins(stream).select(*FAILURE_COLUMNS)
            )
            .select(
                "session_id", "source_ip", ntz_to_utc(F.col("ts")).alias("event_time")
            )
            .withWatermark("event_time", WATERMARK_DELAY)
            .dropDuplicates(["session_id", "event_time"])
            .groupBy("source_ip", window)
            .count()
            .select(
                "source_ip",
                utc_to_ntz(F.col("window.start")).alias("window_start"),
                utc_to_ntz(F.col("window.end")).alias("window_end"),
                F.col("count").alias("failures"),
            )
        )

    def process(self, batch: DataFrame, step: int, metadata: Notes) -> None:
        self._updates.write(step, batch)

    def result(self) -> DataFrame:
        return (
            self._updates.read(self.step)
            .groupBy("source_ip", "window_start", "window_end")
            .agg(F.max("failures").alias("failures"))
        )


def _deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally, as streaming deduplication shuffles all copies to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


class BruteForceStream(TimeOrderedJob):
    """Report brute-force incidents, one row per burst regardless of how many micro-batches it spans.

    A burst is emitted as soon as it reaches the failure threshold, and again whenever it grows.
    Session windows would emit nothing until the attack had ended.
    """

    columns = (
        "session_id",
        "entity_id",
        "ts",
        "source_ip",
        "auth_method",
        "auth_success",
    )

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._reports = self.appended_table("incidents", signatures.BURST_SCHEMA)
        self._open = OverwriteTable(
            spark, f"{output_dir}/state/open_bursts", signatures.BURST_SCHEMA
        )

    def judge_order(
        self, sessions: DataFrame, step: int, watermark: str | None
    ) -> DataFrame:
        join_keys = ["source_ip", "entity_id"]
        burst_ends = (
            self._open.read(step - 1)
            .groupBy(*join_keys)
            .agg(F.max("burst_end").alias("end"))
        )
        is_out_of_order = (F.col("ts") <= F.col("end")) | (
            F.col("ts") < timestamp_literal(watermark)
        )
        is_overdue = ~F.col("auth_success") & is_out_of_order.eqNullSafe(True)
        joined = sessions.join(prepare_lookup_table(burst_ends), join_keys, "left")
        return joined.withColumn("is_overdue", is_overdue)

    def advance(self, sessions: DataFrame, step: int, watermark: str | None) -> None:
        previous_bursts = self._open.read(step - 1)
        bursts = staged(
            signatures.merge_adjacent_runs(
                previous_bursts.unionByName(signatures.aggregate_failure_runs(sessions))
            )
        )
        incidents = bursts.where(F.col("failures") >= signatures.BURST_MIN_FAILURES)
        self._reports.write(step, incidents.subtract(previous_bursts))
        cutoff_ts = timestamp_literal(watermark) - minutes(signatures.BURST_GAP_MINUTES)
        is_closed = (F.col("burst_end") < cutoff_ts).eqNullSafe(True)
        self._open.write(step, bursts.where(~is_closed))

    def open_bursts(self) -> DataFrame:
        """Return the failure bursts, of any length, that the next micro-batch could extend."""
        return self._open.read(self.step)

    def result(self) -> DataFrame:
        return (
            self._reports.read(self.step)
            .groupBy("source_ip", "entity_id", "burst_start")
            .agg(
                F.max("burst_end").alias("burst_end"),
                F.max("failures").alias("failures"),
            )
        )
