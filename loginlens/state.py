"""Persistent state that lets a job resume without rereading earlier logs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.clock import minutes, timestamp_literal
from loginlens.operators.decay import LearningConfig
from loginlens.operators.entity_state import (
    ENTITY_STATE_SCHEMA,
    TRANSITION_KEY,
    TRANSITION_STATE_SCHEMA,
    EntityState,
)
from loginlens.operators.features import (
    FAILURE_COLUMNS,
    FAILURE_WINDOW_MINUTES,
    filter_failed_logins,
)
from loginlens.operators.history import History
from loginlens.operators.population import (
    HABIT_COLUMNS,
    POPULATION_SCHEMA,
    compute_type_baselines,
    compute_type_frequencies,
)
from loginlens.operators.profiles import (
    HABIT_SCHEMA,
    PROFILE_SCHEMA,
    update_habit_weights,
    build_profile_table,
)
from loginlens.runtime import run_concurrently, prepare_lookup_table
from loginlens.sources.documents import read_document, write_document
from loginlens.sources.increments import (
    NOT_STARTED,
    ProgressCheckpoint,
    OverwriteTable,
    UpsertTable,
)
from loginlens.sources.schemas import DOUBLE, STRING, TIMESTAMP, record
from loginlens.sources.sinks import write_table

LOGIN_SCHEMA = record(session_id=STRING, source_ip=STRING, ts=TIMESTAMP)

_TYPE_HABIT_SCHEMA = record(
    entity_type=STRING, attribute=STRING, value=STRING, frequency=DOUBLE
)


class StateStore:
    """Entity and IP state tables in one directory, updated per step and committed via ``progress``."""

    def __init__(self, spark: SparkSession, path: str):
        def create_upsert_table(name, schema, *key_columns):
            return UpsertTable(spark, f"{path}/{name}", schema, key_columns)

        self.spark = spark
        self.path = path
        self.progress = ProgressCheckpoint(spark, f"{path}/progress")
        self.profiles = create_upsert_table("profiles", PROFILE_SCHEMA, "entity_id")
        self.habits = create_upsert_table(
            "habits", HABIT_SCHEMA, "entity_id", "attribute", "value"
        )
        self.session_ids = create_upsert_table(
            "session_ids", record(session_id=STRING), "session_id"
        )
        self.recent_failures = OverwriteTable(
            spark, f"{path}/recent_failures", LOGIN_SCHEMA
        )
        self._entities = create_upsert_table(
            "entities", ENTITY_STATE_SCHEMA, "entity_id"
        )
        self._transitions = create_upsert_table(
            "transitions", TRANSITION_STATE_SCHEMA, "entity_id", *TRANSITION_KEY
        )

    def freeze(
        self, population: DataFrame, config: LearningConfig = LearningConfig()
    ) -> None:
        """Persist the population baselines and learning config used by every step."""
        write_table(population, f"{self.path}/population")
        write_document(self.spark, f"{self.path}/learning.json", asdict(config))

    def population(self) -> DataFrame:
        """Read the frozen baselines for each entity type."""
        return self.spark.read.schema(POPULATION_SCHEMA).parquet(
            f"{self.path}/population"
        )

    def learning(self) -> LearningConfig:
        """Read the frozen learning config."""
        return LearningConfig(**read_document(self.spark, f"{self.path}/learning.json"))

    def type_habits(self) -> DataFrame:
        """Read the frozen ``frequency`` of each resource, login method and location per entity type."""
        return self.spark.read.schema(_TYPE_HABIT_SCHEMA).parquet(
            f"{self.path}/type_habits"
        )

    def entities(self, step: int, sessions: DataFrame | None = None) -> EntityState:
        """Read the entity state after ``step``, optionally limited to the entities in ``sessions``."""
        entity_ids = (
            None if sessions is None else sessions.select("entity_id").distinct()
        )
        return EntityState(
            self._entities.read(step, entity_ids),
            self._transitions.read(step, entity_ids),
        )

    def with_last_updated(self, step: int, sessions: DataFrame) -> DataFrame:
        """Add ``last_updated``: the timestamp of the entity's last session as of ``step``, if any."""
        entities = self.entities(step, sessions).entities
        last_updated = entities.select(
            "entity_id", F.col("last_session.ts").alias("last_updated")
        )
        return sessions.join(prepare_lookup_table(last_updated), "entity_id", "left")

    def history(self, step: int, sessions: DataFrame) -> History:
        """Build a ``History`` from this step's ``sessions`` and the previous step's state."""
        is_first_step = step - 1 == NOT_STARTED
        previous_state = None if is_first_step else self.entities(step - 1, sessions)
        return History(
            sessions, self.population(), previous_state, learning=self.learning()
        )

    def save_entities(self, step: int, updated_state: EntityState) -> EntityState:
        """Upsert the state of the entities updated in ``step`` and return it as stored."""
        entities, transitions = run_concurrently(
            self.spark,
            lambda: self._entities.write(step, updated_state.entities),
            lambda: self._transitions.write(step, updated_state.transitions),
        )
        return EntityState(entities, transitions)

    def start_profiles(self, sessions: DataFrame, config: LearningConfig) -> None:
        """Reset the store and build all profiles and baselines from materialized, deduplicated sessions."""
        self.progress.restart()
        self.freeze(compute_type_baselines(sessions), config)
        run_concurrently(
            self.spark,
            lambda: write_table(
                compute_type_frequencies(sessions), f"{self.path}/type_habits"
            ),
            lambda: self.save_profiles(0, sessions),
            lambda: self.session_ids.write(0, sessions),
        )
        self.progress.commit(0)

    def save_profiles(self, step: int, sessions: DataFrame) -> None:
        """Update entity state, habits and profiles from materialized sessions."""
        config = self.learning()
        updated_state, gains = self.history(step, sessions).final_state_with_habits(
            HABIT_COLUMNS
        )

        def save_baselines() -> None:
            self.profiles.write(
                step,
                build_profile_table(self.save_entities(step, updated_state), config),
            )

        def save_habits() -> None:
            previous_habits = self.habits.read(
                step - 1, sessions.select("entity_id").distinct()
            )
            self.habits.write(
                step, update_habit_weights(previous_habits, sessions, gains, config)
            )

        run_concurrently(self.spark, save_baselines, save_habits)

    def save_recent_failures(
        self, step: int, sessions: DataFrame, watermark: str | None
    ) -> None:
        """Persist the failed logins still in the lookback window of sessions at or after ``watermark``."""
        failures = self.recent_failures.read(step - 1).unionByName(
            filter_failed_logins(sessions).select(*FAILURE_COLUMNS)
        )
        if watermark is not None:
            cutoff_ts = timestamp_literal(watermark) - minutes(FAILURE_WINDOW_MINUTES)
            failures = failures.where(F.col("ts") >= cutoff_ts)
        self.recent_failures.write(step, failures)

    def with_is_known(self, step: int, sessions: DataFrame) -> DataFrame:
        """Add ``is_known``: whether the session ID was ingested at or before ``step``."""
        known_ids = self.session_ids.look_up(step, sessions)
        flagged = sessions.join(
            known_ids.withColumn("is_known", F.lit(True)), "session_id", "left"
        )
        return flagged.fillna(False, ["is_known"])


def get_max_timestamp(sessions: DataFrame) -> str | None:
    """Return the maximum ``ts`` as a string that can be stored in a progress checkpoint."""
    return sessions.agg(F.max("ts").cast("string")).first()[0]
