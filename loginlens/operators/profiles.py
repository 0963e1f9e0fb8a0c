"""Recency-weighted entity profiles, blended with the entity type's baseline during cold start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.clock import login_hour
from loginlens.functions.display import fixed_point
from loginlens.functions.numbers import clip_lower
from loginlens.operators.decay import LearningConfig
from loginlens.operators.entity_state import EntityState
from loginlens.operators.history import HISTORY_COLUMNS, History
from loginlens.operators.population import (
    HABIT_COLUMNS,
    MEASURES,
    compute_type_frequencies,
)
from loginlens.operators.sequences import RunningAggregate, Sequences, top_n_per_group
from loginlens.runtime import prepare_lookup_table, staged
from loginlens.sources.schemas import (
    LONG,
    DOUBLE,
    SESSION_ORDER,
    STRING,
    TIMESTAMP,
    record,
)

# Session columns required to build a complete profile.
PROFILE_INPUTS = tuple(dict.fromkeys((*HISTORY_COLUMNS, *HABIT_COLUMNS)))

# Minimum blended standard deviation. Without it, low-variance entities would alert constantly.
MIN_EFFECTIVE_STD = {"hour": 0.3, "duration": 0.1}

# A resource counts as known to an entity while its weight exceeds this threshold.
KNOWN_RESOURCE_WEIGHT = 0.01

NEGLIGIBLE_WEIGHT = 1e-12
TOP_RESOURCES_SHOWN = 5

PROFILE_SCHEMA = record(
    entity_id=STRING,
    entity_type=STRING,
    n_obs=LONG,
    confidence=DOUBLE,
    hour_mean=DOUBLE,
    hour_std=DOUBLE,
    duration_mean=DOUBLE,
    duration_std=DOUBLE,
    top_resources=STRING,
    current_device_fingerprint=STRING,
    last_updated=TIMESTAMP,
)
HABIT_SCHEMA = record(entity_id=STRING, attribute=STRING, value=STRING, weight=DOUBLE)


def confidence(learning: LearningConfig = LearningConfig()) -> Column:
    """Return the confidence in the entity's own history, from 0 to 1, based on ``n_obs``."""
    return F.least(F.col("n_obs") / learning.cold_start, F.lit(1.0))


def blend_with_population(
    entity_value: Column,
    population_value: Column,
    learning: LearningConfig = LearningConfig(),
) -> Column:
    """Return the confidence-weighted average of the entity and population values."""
    return (
        confidence(learning) * entity_value
        + (1 - confidence(learning)) * population_value
    )


def effective_mean(measure: str, learning: LearningConfig = LearningConfig()) -> Column:
    """Return a measure's blended mean from :meth:`History.before_each` output."""
    return blend_with_population(
        F.col(f"{measure}_mean"), F.col(f"{measure}_baseline.mean"), learning
    )


def effective_std(measure: str, learning: LearningConfig = LearningConfig()) -> Column:
    """Return a measure's blended standard deviation from :meth:`History.before_each` output."""
    blended_std = blend_with_population(
        F.sqrt(f"{measure}_var"), F.col(f"{measure}_baseline.std"), learning
    )
    return clip_lower(blended_std, MIN_EFFECTIVE_STD[measure])


def hour_zscore(learning: LearningConfig = LearningConfig()) -> Column:
    """Return the login hour's absolute z-score against the blended baseline.

    Hours do not wrap around at midnight.
    """
    return F.abs(login_hour() - effective_mean("hour", learning)) / effective_std(
        "hour", learning
    )


def reported_weight() -> Column:
    """Return a habit's ``weight``, or 0 if it is below :data:`NEGLIGIBLE_WEIGHT`."""
    return F.when(F.col("weight") < NEGLIGIBLE_WEIGHT, 0.0).otherwise(F.col("weight"))


def build_profile_table(
    state: EntityState, learning: LearningConfig = LearningConfig()
) -> DataFrame:
    """Format ``state`` as one row per entity with rounded statistics (:data:`PROFILE_SCHEMA`)."""
    weights = state.transitions.groupBy("entity_id", "resource_accessed").agg(
        F.sum("weight").alias("weight")
    )
    top_resources = top_n_per_group(
        weights,
        ["entity_id"],
        [F.desc("weight"), "resource_accessed"],
        TOP_RESOURCES_SHOWN,
    )
    entry = F.concat_ws(":", "resource_accessed", fixed_point(F.col("weight"), 2))
    entries = F.sort_array(F.collect_list(F.struct("position", entry.alias("text"))))
    resource_summaries = top_resources.groupBy("entity_id").agg(
        F.array_join(entries["text"], ", ").alias("top_resources")
    )
    columns = {
        "confidence": confidence(learning),
        "current_device_fingerprint": F.col("last_session.device_fingerprint"),
        "last_updated": F.col("last_session.ts"),
    }
    for measure in MEASURES:
        columns[f"{measure}_mean"] = F.bround(f"{measure}.mean", 2)
        columns[f"{measure}_std"] = F.bround(F.sqrt(f"{measure}.var"), 2)
    # Use a sort-merge join: both sides scale with the entity count, so neither should be broadcast.
    profiles = state.entities.join(
        resource_summaries.hint("merge"), "entity_id"
    ).withColumns(columns)
    return profiles.select(*PROFILE_SCHEMA.names)


def compute_recency_weights(
    sessions: DataFrame,
    columns: tuple[str, ...] = HABIT_COLUMNS,
    learning: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Compute each entity's final recency weight for every value observed in ``columns``.

    Each session adds ``learning.decay`` to its value's weight. That contribution then decays once
    for each later non-null value in the column.
    """
    age_aggregates = {
        f"{name}_age": RunningAggregate(
            "sum", F.col(name).isNotNull().cast("int"), later=True
        )
        for name in columns
    }
    gains = {
        f"{name}_gain": learning.decay * learning.faded(F.col(f"{name}_age"))
        for name in columns
    }
    with_ages = Sequences(sessions, "entity_id", SESSION_ORDER).with_running(
        **age_aggregates
    )
    return _aggregate_habit_weights(with_ages.withColumns(gains), columns)


def _aggregate_habit_weights(gains: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Unpivot ``columns`` and sum each ``<name>_gain`` by entity, attribute and value."""
    attribute_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(name).alias("value"),
            F.col(f"{name}_gain").alias("gain"),
        )
        for name in columns
    ]
    return (
        gains.select("entity_id", F.inline(F.array(*attribute_structs)))
        .where(F.col("value").isNotNull())
        .groupBy("entity_id", "attribute", "value")
        .agg(F.sum("gain").alias("weight"))
    )


def update_habit_weights(
    saved_weights: DataFrame,
    sessions: DataFrame,
    gains: DataFrame,
    learning: LearningConfig,
) -> DataFrame:
    """Incrementally update :func:`compute_recency_weights` output for entities in ``sessions``.

    Decays ``saved_weights`` and adds the new sessions' ``gains``, which come from
    :meth:`History.final_state_with_habits`.
    """
    map_args = (expr for name in HABIT_COLUMNS for expr in (F.lit(name), F.count(name)))
    non_null_counts = sessions.groupBy("entity_id").agg(
        F.create_map(*map_args).alias("n")
    )
    decayed_weights = saved_weights.join(non_null_counts, "entity_id").withColumn(
        "weight", F.col("weight") * learning.faded(F.col("n")[F.col("attribute")])
    )
    return (
        decayed_weights.select(*HABIT_SCHEMA.names)
        .unionByName(_aggregate_habit_weights(gains, HABIT_COLUMNS))
        .groupBy("entity_id", "attribute", "value")
        .agg(F.sum("weight").alias("weight"))
    )


def get_expected_resources(sessions: DataFrame) -> DataFrame:
    """Return each entity's resources with a blended weight above :data:`KNOWN_RESOURCE_WEIGHT`.

    The blend combines the entity's own weight with the resource's share for the entity type.
    """
    resource = F.col("value").alias("resource_accessed")
    entity_weights = compute_recency_weights(sessions, ("resource_accessed",)).select(
        "entity_id", resource, F.col("weight").alias("personal_weight")
    )
    population_shares = compute_type_frequencies(
        sessions, ("resource_accessed",)
    ).select("entity_type", resource, F.col("frequency").alias("population_share"))
    last_type = F.max_by("entity_type", F.struct(*SESSION_ORDER)).alias("entity_type")
    entities = staged(
        sessions.groupBy("entity_id").agg(F.count("*").alias("n_obs"), last_type)
    )
    # An unused resource qualifies only by population share, which fewer than 100 per type can do.
    common_resources = prepare_lookup_table(
        population_shares.where(F.col("population_share") > KNOWN_RESOURCE_WEIGHT)
    )
    cold_start_resources = (
        entities.where(confidence() < 1)
        .join(common_resources, "entity_type")
        .select("entity_id", "resource_accessed")
    )
    return (
        entity_weights.join(
            cold_start_resources, ["entity_id", "resource_accessed"], "full"
        )
        .join(entities, "entity_id")
        .join(
            prepare_lookup_table(population_shares),
            ["entity_type", "resource_accessed"],
            "left",
        )
        .fillna(0.0, ["personal_weight", "population_share"])
        .withColumn(
            "weight",
            blend_with_population(F.col("personal_weight"), F.col("population_share")),
        )
        .where(F.col("weight") > KNOWN_RESOURCE_WEIGHT)
        .select(
            "entity_id",
            "resource_accessed",
            "personal_weight",
            "population_share",
            "weight",
        )
    )


def compute_baseline_drift(sessions: DataFrame, population: DataFrame) -> DataFrame:
    """Return each session's adaptive login-hour mean and the entity's unweighted prior mean."""
    with_totals = Sequences(sessions, "entity_id", SESSION_ORDER).with_running(
        earlier_hours=RunningAggregate("sum", login_hour())
    )
    return (
        History(sessions, population)
        .before_each(["hour"], with_totals)
        .select(
            "session_id",
            "entity_id",
            login_hour().alias("login_hour"),
            effective_mean("hour").alias("adaptive_mean"),
            F.try_divide("earlier_hours", "n_obs").alias("history_mean"),
        )
    )
