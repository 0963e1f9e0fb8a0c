"""The ten deviation features that compare each session with prior activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.clock import floor_to_minutes, minutes, seconds_between
from loginlens.functions.geo import great_circle_km
from loginlens.functions.numbers import clip_lower, safe_divide
from loginlens.operators.history import HISTORY_COLUMNS, History
from loginlens.operators.profiles import KNOWN_RESOURCE_WEIGHT, confidence, hour_zscore
from loginlens.operators.sequences import union_by_name, with_trailing_count
from loginlens.sources.schemas import FEATURE_TABLE_SCHEMA

FAILURE_WINDOW_MINUTES = 5

# Skip the speed calculation for shorter gaps, where location jitter would imply unrealistic speeds.
MIN_TRAVEL_MINUTES = 2

# Defaults for an entity's first session, which has no previous session to compare with.
FIRST_SESSION_GAP = -1.0
FIRST_SESSION_TRANSITION = 0.5

# Input columns for the features, and the columns retained for recent failed logins.
FEATURE_INPUTS = (*HISTORY_COLUMNS, "source_ip", "auth_success")
FAILURE_COLUMNS = ("session_id", "source_ip", "ts")


def build_travel_columns() -> dict[str, Column]:
    """Build columns for the elapsed time, distance and speed since the ``previous`` session."""
    previous = F.col("previous")
    seconds = seconds_between(previous["ts"], F.col("ts"))
    hours = clip_lower(seconds / 3600, 0.0)
    distance = great_circle_km(
        previous["lat"], previous["lon"], F.col("lat"), F.col("lon")
    )
    speed = F.when(seconds >= MIN_TRAVEL_MINUTES * 60, distance / hours)
    return {
        "time_since_last_hr": F.coalesce(hours, F.lit(FIRST_SESSION_GAP)),
        "distance_km": distance,
        "geo_velocity_kmh": F.coalesce(speed, F.lit(0.0)),
    }


def build_device_columns() -> dict[str, Column]:
    """Build columns for the ``previous`` session's device fingerprint and a mismatch flag."""
    previous_fingerprint = F.col("previous.device_fingerprint")
    is_mismatch = previous_fingerprint.isNotNull() & ~previous_fingerprint.eqNullSafe(
        F.col("device_fingerprint")
    )
    return {
        "previous_fingerprint": previous_fingerprint,
        "fingerprint_mismatch": is_mismatch.cast("int"),
    }


def build_novelty_columns() -> dict[str, Column]:
    """Build resource and transition novelty columns from :meth:`History.before_each` output."""
    transition_novelty = 1 - safe_divide(F.col("same_steps"), F.col("steps_from"))
    is_first = F.col("previous_resource").isNull()
    return {
        "resource_novelty": (F.col("resource_weight") <= KNOWN_RESOURCE_WEIGHT).cast(
            "int"
        ),
        "transition_novelty": F.when(is_first, FIRST_SESSION_TRANSITION).otherwise(
            transition_novelty
        ),
    }


def with_entity_features(
    history: History, sessions: DataFrame | None = None
) -> DataFrame:
    """Add all features except the failure count, and cast ``auth_success`` to 1 or 0.

    Pass ``sessions`` to supply the history's sessions with additional columns.
    """
    sessions_with_state = history.before_each(
        ["hour"], sessions, build_travel_columns() | build_device_columns()
    )
    return sessions_with_state.withColumns(
        {
            **build_novelty_columns(),
            "hour_zscore": hour_zscore(history.learning),
            "profile_confidence": confidence(history.learning),
            "auth_success": F.col("auth_success").cast("int"),
        }
    )


def filter_failed_logins(sessions: DataFrame) -> DataFrame:
    """Return the failed logins that have a source IP."""
    return sessions.where(~F.col("auth_success") & F.col("source_ip").isNotNull())


def with_trailing_failures(
    sessions: DataFrame, prior_failures: DataFrame | None = None
) -> DataFrame:
    """Add ``trailing_auth_failures``: failed logins from the same IP in the last five minutes.

    ``prior_failures`` holds failed logins (:data:`FAILURE_COLUMNS`) that precede ``sessions``.
    """
    input_dfs = [sessions.withColumn("is_wanted", F.lit(True))]
    if prior_failures is not None:
        input_dfs.append(
            prior_failures.select(*FAILURE_COLUMNS, F.lit(False).alias("auth_success"))
        )
    with_counts = with_trailing_count(
        union_by_name(input_dfs),
        "source_ip",
        ~F.col("auth_success"),
        minutes(FAILURE_WINDOW_MINUTES),
    )
    return with_counts.where("is_wanted").select(
        *sessions.columns, F.col("trailing_count").alias("trailing_auth_failures")
    )


def build_features(
    history: History, prior_failures: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one feature row per session in ``history``, passing through the ``keep`` columns.

    Except through the population baselines, no row depends on a later session. The sessions are
    scanned several times, so they should be materialized.
    """
    sessions_with_failures = with_trailing_failures(history.sessions, prior_failures)
    return with_entity_features(history, sessions_with_failures).select(
        *FEATURE_TABLE_SCHEMA.names, *keep
    )


def filter_near_failure_window(
    sessions: DataFrame, reference_sessions: DataFrame, direction: int
) -> DataFrame:
    """Return sessions within one failure window of ``reference_sessions`` from the same source IP.

    ``direction`` is 1 to look forward or -1 to look back. Matching uses time buckets, so the
    result can include sessions up to two windows away.
    """
    bucket = floor_to_minutes(FAILURE_WINDOW_MINUTES)
    window = minutes(FAILURE_WINDOW_MINUTES)
    covered_buckets = F.explode(F.array(bucket, bucket + window * direction)).alias(
        "slot"
    )
    ip_buckets = reference_sessions.select("source_ip", covered_buckets).distinct()
    return (
        sessions.withColumn("slot", bucket)
        .join(ip_buckets, ip_buckets.columns, "left_semi")
        .drop("slot")
    )
