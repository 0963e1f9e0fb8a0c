"""Streaming jobs that handle duplicate, corrected and out-of-order deliveries in the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.clock import minutes, seconds_between
from loginlens.operators.features import FIRST_SESSION_GAP
from loginlens.operators.sequences import RunningAggregate, Sequences
from loginlens.runtime import (
    run_concurrently,
    prepare_lookup_table,
    staged,
    temporary_staging,
)
from loginlens.sources.increments import OverwriteTable, UpsertTable
from loginlens.sources.schemas import (
    ARRIVAL_ORDER,
    DELIVERY_SCHEMA,
    LONG,
    DOUBLE,
    SESSION_ORDER,
    SESSION_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from loginlens.sources.tables import get_latest_deliveries, nullify_nan_coordinates
from loginlens.streaming.jobs import Notes, StreamingJob

# Allowed lateness: how far a delivery may lag its entity's latest session and still be reordered.
REORDER_WATERMARK_MINUTES = 10

RELEASED_SESSION_SCHEMA = record(
    DELIVERY_SCHEMA, position=LONG, time_since_last_hr=DOUBLE
)

_STATUS_SCHEMA = record(
    delivery_id=LONG, session_id=STRING, entity_id=STRING, status=STRING
)
_CURSOR_SCHEMA = record(
    entity_id=STRING, newest_ts=TIMESTAMP, released=LONG, last_released_ts=TIMESTAMP
)
_SEEN_SESSION_SCHEMA = record(session_id=STRING, entity_id=STRING)


class SessionUpsertStream(StreamingJob):
    """Upsert the feed into a session table, keeping the latest delivery of each session."""

    input_schema = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        schema = record(DELIVERY_SCHEMA, deliveries=LONG)
        self._sessions = UpsertTable(
            spark, f"{output_dir}/sessions", schema, ["session_id"]
        )

    def process(self, batch: DataFrame, step: int, metadata: Notes) -> None:
        incoming = staged(get_latest_deliveries(nullify_nan_coordinates(batch)))
        merged = (
            self._sessions.look_up(step - 1, incoming)
            .unionByName(incoming)
            .groupBy("session_id")
            .agg(
                F.max_by(
                    F.struct(*DELIVERY_SCHEMA.names), F.struct(*ARRIVAL_ORDER)
                ).alias("last"),
                F.sum("deliveries").alias("deliveries"),
            )
        )
        self._sessions.write(step, merged.select("last.*", "deliveries"))

    def result(self) -> DataFrame:
        return self._sessions.read(self.step).select(
            *SESSION_SCHEMA.names, "delivery_id", "deliveries"
        )


class ReorderStream(StreamingJob):
    """Reorder each entity's deliveries by event time, separating out duplicates and late arrivals.

    An accepted session is buffered until no on-time delivery can precede it, and is then
    appended to the ``released`` table. The watermark is tracked per entity, so one entity's
    clock skew cannot make other entities' sessions late.
    """

    input_schema = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._statuses = self.appended_table("statuses", _STATUS_SCHEMA)
        self._released = self.appended_table("released", RELEASED_SESSION_SCHEMA)
        self._late = self.appended_table("late", DELIVERY_SCHEMA)
        self._held = OverwriteTable(spark, f"{output_dir}/state/held", DELIVERY_SCHEMA)
        self._seen = UpsertTable(
            spark,
            f"{output_dir}/state/seen",
            _SEEN_SESSION_SCHEMA,
            _SEEN_SESSION_SCHEMA.names,
        )
        self._cursors = UpsertTable(
            spark, f"{output_dir}/state/cursors", _CURSOR_SCHEMA, ["entity_id"]
        )

    def process(self, batch: DataFrame, step: int, metadata: Notes) -> Notes:
        classified = self._with_status(staged(batch), step)
        accepted = classified.where(F.col("status") == "accepted").select(
            *DELIVERY_SCHEMA.names
        )
        pending = self._held.read(step - 1).unionByName(accepted)
        is_final = F.col("ts") < F.col("latest_ts") - minutes(REORDER_WATERMARK_MINUTES)
        late_count, *_ = run_concurrently(
            self.spark,
            lambda: self._late.write(
                step, classified.where(F.col("status") == "late")
            ).count(),
            lambda: self._statuses.write(step, classified),
            lambda: self._seen.write(
                step, classified.where(F.col("status") != "repeat")
            ),
            lambda: self._release(pending, step, is_final),
        )
        return {"late_deliveries": metadata.get("late_deliveries", 0) + late_count}

    def drain(self) -> None:
        """Flush all buffered sessions. Call this after the stream has ended."""
        metadata = self.state.progress.latest()
        step = metadata.pop("step") + 1
        with temporary_staging(self.spark):
            self._release(self._held.read(step - 1), step, F.lit(True))
        self.state.progress.commit(step, **metadata)

    def take_released(self, sessions: DataFrame, step: int) -> None:
        """Write the sessions released in ``step``. Each follows those already released for its entity."""
        self._released.write(step, sessions)

    def released(self) -> DataFrame:
        """Return the sessions whose position in their entity's sequence is final."""
        return self._released.read(self.step)

    def late(self) -> DataFrame:
        """Return the full records of late deliveries for backfilling."""
        return self._late.read(self.step)

    @property
    def late_count(self) -> int:
        """The cumulative number of late deliveries."""
        return self.state.progress.latest().get("late_deliveries", 0)

    def result(self) -> DataFrame:
        positions = self.released().select(
            "delivery_id", "position", "time_since_last_hr"
        )
        return self._statuses.read(self.step).join(positions, "delivery_id", "left")

    def _with_status(self, deliveries: DataFrame, step: int) -> DataFrame:
        """Add ``status``. Late deliveries never advance the watermark, so a running maximum detects them."""
        first_in_batch = F.min_by("delivery_id", F.struct(*ARRIVAL_ORDER)).alias(
            "delivery_id"
        )
        sessions = staged(
            deliveries.groupBy(*_SEEN_SESSION_SCHEMA.names).agg(first_in_batch)
        )
        first_deliveries = (
            sessions.join(
                self._seen.look_up(step - 1, sessions),
                _SEEN_SESSION_SCHEMA.names,
                "left_anti",
            )
            .join(self._cursors_of(deliveries, step), "entity_id", "left")
            .select("delivery_id", "newest_ts", F.lit(True).alias("is_first"))
        )
        flagged = staged(deliveries.join(first_deliveries, "delivery_id", "left"))
        arrivals = Sequences(flagged, "entity_id", ARRIVAL_ORDER).with_running(
            newest_in_batch=RunningAggregate(
                "max", F.when(F.col("is_first"), F.col("ts"))
            )
        )
        watermark = F.greatest("newest_ts", "newest_in_batch") - minutes(
            REORDER_WATERMARK_MINUTES
        )
        status = (
            F.when(F.col("is_first").isNull(), "repeat")
            .when(F.col("ts") < watermark, "late")
            .otherwise("accepted")
        )
        return staged(arrivals.select(*DELIVERY_SCHEMA.names, status.alias("status")))

    def _release(self, pending: DataFrame, step: int, is_final: Column) -> None:
        ordered = Sequences(pending, "entity_id", SESSION_ORDER).with_running(
            ahead=RunningAggregate("sum", F.lit(1)),
            previous_ts=RunningAggregate("nearest", F.col("ts")),
            latest_ts=RunningAggregate("max", F.col("ts"), later=True),
        )
        gap_hours = (
            seconds_between(F.coalesce("previous_ts", "last_released_ts"), F.col("ts"))
            / 3600
        )
        sequenced = staged(
            ordered.join(self._cursors_of(pending, step), "entity_id", "left")
            .fillna(0, ["released"])
            .withColumn("position", F.col("released") + F.col("ahead") + 1)
            .withColumn(
                "time_since_last_hr", F.coalesce(gap_hours, F.lit(FIRST_SESSION_GAP))
            )
            .withColumn("goes", is_final.eqNullSafe(True))
        )
        should_release = F.col("goes")
        cursors = sequenced.groupBy("entity_id").agg(
            F.max(F.greatest("ts", "newest_ts")).alias("newest_ts"),
            F.max(
                F.when(should_release, F.col("position")).otherwise(F.col("released"))
            ).alias("released"),
            F.max(
                F.when(should_release, F.col("ts")).otherwise(F.col("last_released_ts"))
            ).alias("last_released_ts"),
        )
        run_concurrently(
            self.spark,
            lambda: self.take_released(sequenced.where(should_release), step),
            lambda: self._held.write(step, sequenced.where(~should_release)),
            lambda: self._cursors.write(step, cursors),
        )

    def _cursors_of(self, df: DataFrame, step: int) -> DataFrame:
        return prepare_lookup_table(
            self._cursors.read(step - 1, df.select("entity_id").distinct())
        )
