"""Behavioural baselines for entity types and individual entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import population, profiles
from loginlens.operators.decay import LearningConfig
from loginlens.operators.gating import MAX_SAFE_ZSCORE, compute_gated_baselines
from loginlens.operators.history import History
from loginlens.plans.project import LABELLED_LOG, Project, Stage
from loginlens.runtime import staged
from loginlens.sources.tables import TableReader
from loginlens.state import StateStore

ENTITY_STATE = "entity_state"

_BASELINE_INPUT_COLUMNS = ("entity_type", "ts", "session_duration")


def _build_profiles(project: Project, **learning: float) -> DataFrame:
    state_store = StateStore(project.spark, project.path(ENTITY_STATE))
    state_store.start_profiles(
        project.labelled(*profiles.PROFILE_INPUTS), LearningConfig(**learning)
    )
    return project.write("entity_profiles", state_store.profiles.read(0))


PROFILING_STAGE = Stage("entity_profiles", _build_profiles, inputs=LABELLED_LOG)


def entity_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decay: float = LearningConfig.decay,
    cold_start: int = LearningConfig.cold_start,
) -> DataFrame:
    """Build each entity's recency-weighted profile as of its latest labelled session.

    Writes rounded values to ``entity_profiles`` and the underlying state, including entity and
    population frequencies, to ``entity_state`` for incremental jobs to resume from. ``decay`` is
    the weight of the latest session. A profile reaches full confidence after ``cold_start``
    sessions.
    """
    stage = PROFILING_STAGE.using(decay=decay, cold_start=cold_start)
    return Project.open(spark, data_dir, output_dir).run(stage)


def population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cold-start baselines of login hour and session duration for each entity type."""
    return population.compute_type_baselines(
        TableReader(spark, data_dir).sessions(*_BASELINE_INPUT_COLUMNS)
    )


def population_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cold-start baselines from prior days only, to avoid look-ahead leakage."""
    return population.compute_daily_type_baselines(
        TableReader(spark, data_dir).sessions(*_BASELINE_INPUT_COLUMNS)
    )


def population_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resource, auth method and location frequencies for each entity type."""
    sessions = TableReader(spark, data_dir).sessions(
        "entity_type", *population.HABIT_COLUMNS
    )
    return population.compute_type_frequencies(sessions)


def ema_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's EMA mean and variance of hour and duration before each session."""
    return _load_sessions_with_baselines(spark, data_dir).select(
        "session_id",
        "entity_id",
        "n_obs",
        "hour_mean",
        "hour_var",
        "duration_mean",
        "duration_var",
    )


def effective_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend entity and population baselines, and compute each session's login-hour z-score."""
    return _load_sessions_with_baselines(spark, data_dir).select(
        "session_id",
        "entity_id",
        profiles.confidence().alias("profile_confidence"),
        profiles.effective_mean("hour").alias("hour_mean"),
        profiles.effective_std("hour").alias("hour_std"),
        profiles.effective_mean("duration").alias("duration_mean"),
        profiles.effective_std("duration").alias("duration_std"),
        profiles.hour_zscore().alias("hour_zscore"),
    )


def ema_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted resource, auth method and location frequencies per entity."""
    sessions = TableReader(spark, data_dir).sessions(
        "entity_id", "ts", *population.HABIT_COLUMNS
    )
    return profiles.compute_recency_weights(sessions).withColumn(
        "weight", profiles.reported_weight()
    )


def blended_resource_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's expected resources by blending entity and population frequencies."""
    columns = ("entity_id", "entity_type", "ts", "resource_accessed")
    return profiles.get_expected_resources(
        staged(TableReader(spark, data_dir).sessions(*columns))
    )


def drift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the adaptive login-hour baseline and the cumulative mean respond to drift."""
    sessions = staged(
        TableReader(spark, data_dir).sessions("entity_id", *_BASELINE_INPUT_COLUMNS)
    )
    return profiles.compute_baseline_drift(
        sessions, population.compute_type_baselines(sessions)
    )


def gated_profile_update(
    spark: SparkSession, data_dir: str, max_zscore: float = MAX_SAFE_ZSCORE
) -> DataFrame:
    """Score each session before updating the login-hour baseline.

    Suspicious sessions are excluded from the update to prevent baseline poisoning.
    """
    columns = ("entity_id", "auth_success", *_BASELINE_INPUT_COLUMNS)
    sessions = staged(TableReader(spark, data_dir).sessions(*columns))
    return compute_gated_baselines(
        sessions, population.compute_type_baselines(sessions), max_zscore
    )


def _load_sessions_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = staged(
        TableReader(spark, data_dir).sessions("entity_id", *_BASELINE_INPUT_COLUMNS)
    )
    return History(sessions, population.compute_type_baselines(sessions)).before_each(
        population.MEASURES
    )
