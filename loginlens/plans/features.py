"""Feature engineering job, per-feature reports, and feature evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.clock import timestamp_literal
from loginlens.functions.labels import is_anomalous
from loginlens.operators import features
from loginlens.operators.decay import LearningConfig
from loginlens.operators.evaluation import compute_single_feature_auc
from loginlens.operators.exploration import feature_means
from loginlens.operators.history import History, with_previous
from loginlens.operators.population import POPULATION_SCHEMA, compute_type_baselines
from loginlens.operators.profiles import confidence, hour_zscore
from loginlens.operators.sequences import union_by_name
from loginlens.operators.transitions import build_transition_table
from loginlens.plans.project import LABELLED_LOG, Project, Stage
from loginlens.runtime import run_concurrently, staged
from loginlens.sources.schemas import FEATURE_SCHEMA, LABELLED_FEATURE_TABLE_SCHEMA
from loginlens.sources.sinks import DatePartitionedTable
from loginlens.sources.tables import TableReader


def get_feature_table(project: Project) -> DatePartitionedTable:
    """Return the table of labelled session features used for model training."""
    return project.dated("deviation_features", LABELLED_FEATURE_TABLE_SCHEMA)


def feature_population(project: Project) -> DataFrame:
    """Read the population baselines used to build the feature table."""
    return project.read("feature_population", POPULATION_SCHEMA)


def load_feature_settings(project: Project) -> LearningConfig:
    """Load the settings used to build the feature table, or the defaults if it was never built."""
    settings = project.settings(FEATURE_BUILDING_STAGE)
    settings.pop("population_until", None)
    return LearningConfig(**settings)


def labelled_features(reader: TableReader) -> DataFrame:
    """Compute the output of :func:`deviation_features` without writing the feature table."""
    return build_labelled_features(staged(reader.labelled(*features.FEATURE_INPUTS)))


def build_labelled_features(sessions: DataFrame) -> DataFrame:
    """Build features from materialized, deduplicated sessions, keeping the ``label`` column."""
    return features.build_features(
        History(sessions, compute_type_baselines(sessions)), keep=["label"]
    )


def _build_feature_table(
    project: Project, population_until: str | None = None, **learning: float
) -> DataFrame:
    sessions = baseline_sessions = project.labelled(*features.FEATURE_INPUTS)
    if population_until is not None:
        baseline_sessions = sessions.where(
            F.col("ts") < timestamp_literal(population_until)
        )
    population = project.write(
        "feature_population", compute_type_baselines(baseline_sessions)
    )
    history = History(sessions, population, learning=LearningConfig(**learning))
    stored_features = get_feature_table(project).replace(
        features.build_features(history, keep=["label"])
    )
    project.write("feature_means", feature_means(stored_features))
    return stored_features


FEATURE_BUILDING_STAGE = Stage(
    "deviation_features", _build_feature_table, inputs=LABELLED_LOG
)


def deviation_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    population_until: str | None = None,
    decay: float = LearningConfig.decay,
    cold_start: int = LearningConfig.cold_start,
) -> DataFrame:
    """Build the ten point-in-time model features for every labelled session.

    Overwrites ``deviation_features`` (partitioned by date), ``feature_population`` and
    ``feature_means``. Entity type baselines use the full log by default. If ``population_until``
    is set, they use only earlier sessions, so rows from that time on have no look-ahead leakage.
    ``decay`` is the weight of the latest session in a profile, which reaches full confidence after
    ``cold_start`` sessions. Later scoring jobs in the same output directory reuse both values.
    """
    stage = FEATURE_BUILDING_STAGE.using(
        population_until=population_until, decay=decay, cold_start=cold_start
    )
    return Project.open(spark, data_dir, output_dir).run(stage)


def travel_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time and implied travel speed since each entity's previous session."""
    sessions = TableReader(spark, data_dir).sessions("entity_id", "ts", "lat", "lon")
    return with_previous(sessions, "session_id", "ts", "lat", "lon").select(
        "session_id",
        "entity_id",
        F.col("previous.session_id").alias("previous_session_id"),
        *(
            column.alias(name)
            for name, column in features.build_travel_columns().items()
        ),
    )


def fingerprint_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions whose device differs from that of the entity's previous session."""
    sessions = TableReader(spark, data_dir).sessions(
        "entity_id", "ts", "device_fingerprint"
    )
    return (
        with_previous(sessions, "device_fingerprint")
        .withColumns(features.build_device_columns())
        .select(
            "session_id", "entity_id", "previous_fingerprint", "fingerprint_mismatch"
        )
    )


def resource_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions that access a resource the entity has not used recently."""
    return _load_accesses_with_novelty(spark, data_dir).select(
        "session_id", "entity_id", "resource_accessed", "resource_novelty"
    )


def transition_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the novelty of each resource transition against the entity's history."""
    return _load_accesses_with_novelty(spark, data_dir).select(
        "session_id",
        "entity_id",
        "previous_resource",
        "steps_from",
        "same_steps",
        "transition_novelty",
    )


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resource transition counts and probabilities for each entity."""
    return build_transition_table(_load_accesses(spark, data_dir))


def trailing_auth_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins from each session's source IP in the preceding five minutes."""
    sessions = TableReader(spark, data_dir).sessions("source_ip", "ts", "auth_success")
    return features.with_trailing_failures(sessions).drop("auth_success")


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of seven deviation features per label to check class separation."""
    return feature_means(labelled_features(TableReader(spark, data_dir)))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's ROC AUC for separating attacks from normal sessions."""
    return compute_single_feature_auc(
        labelled_features(TableReader(spark, data_dir)), FEATURE_SCHEMA.names
    )


def profile_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    decays: tuple[float, ...] = (0.02, 0.15, 0.4),
    cold_starts: tuple[int, ...] = (5, 15, 50),
) -> DataFrame:
    """Sweep profile settings and evaluate how well the affected features detect attacks.

    For each decay (as ``alpha``), cold-start length and feature, returns the feature's ROC AUC
    and its means over normal and anomalous sessions. The cold-start length only affects how
    already computed baselines are blended, so session histories are processed once per decay.
    """
    columns = (
        "entity_id",
        "entity_type",
        "ts",
        "resource_accessed",
        "session_duration",
    )
    sessions = staged(TableReader(spark, data_dir).labelled(*columns))
    population = staged(compute_type_baselines(sessions))
    sweeps = (
        partial(_sweep_cold_starts, sessions, population, decay, cold_starts)
        for decay in set(decays)
    )
    return union_by_name(run_concurrently(spark, *sweeps))


def _sweep_cold_starts(
    sessions: DataFrame,
    population: DataFrame,
    decay: float,
    cold_starts: tuple[int, ...],
) -> DataFrame:
    """Evaluate every cold-start length for a single decay value.

    Feature variants are named ``<feature>:<applicable cold-start lengths, colon-separated>``.
    """
    cold_start_lengths = sorted(set(cold_starts))
    novelty = features.build_novelty_columns()["resource_novelty"]
    variants = {f"resource_novelty:{':'.join(map(str, cold_start_lengths))}": novelty}
    for cold_start in cold_start_lengths:
        variants[f"hour_zscore:{cold_start}"] = hour_zscore(
            LearningConfig(decay, cold_start)
        )
        variants[f"profile_confidence:{cold_start}"] = confidence(
            LearningConfig(decay, cold_start)
        )
    sessions_with_history = History(
        sessions, population, learning=LearningConfig(decay)
    ).before_each(["hour"])
    feature_values = staged(
        sessions_with_history.withColumns(variants).select("label", *variants)
    )

    mean_structs = [
        F.struct(
            F.lit(variant).alias("feature"),
            F.avg(F.when(~is_anomalous(), F.col(variant))).alias("normal_mean"),
            F.avg(F.when(is_anomalous(), F.col(variant))).alias("anomalous_mean"),
        )
        for variant in variants
    ]
    means = feature_values.agg(F.array(*mean_structs).alias("means")).select(
        F.inline("means")
    )
    name_parts = F.split("feature", ":")
    return (
        compute_single_feature_auc(feature_values, list(variants))
        .join(means, "feature", "left")
        .select(
            F.lit(decay).alias("alpha"),
            F.explode(
                F.slice(name_parts, 2, len(cold_start_lengths)).cast("array<int>")
            ).alias("cold_start"),
            name_parts[0].alias("feature"),
            "normal_mean",
            "anomalous_mean",
            "auc",
        )
    )


def _load_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).sessions("entity_id", "ts", "resource_accessed")


def _load_accesses_with_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        History(_load_accesses(spark, data_dir))
        .before_each()
        .withColumns(features.build_novelty_columns())
    )
