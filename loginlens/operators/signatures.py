"""Signature-based detection rules for each attack type, requiring no model.

All rules take deduplicated sessions, and every threshold is a parameter.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions.clock import (
    to_calendar_date,
    floor_to_minutes,
    is_off_hours,
    minutes,
    seconds_between,
)
from loginlens.functions.geo import nan_to_null
from loginlens.functions.numbers import safe_divide
from loginlens.operators.decay import LearningConfig
from loginlens.operators.features import filter_failed_logins, build_travel_columns
from loginlens.operators.history import with_previous
from loginlens.operators.sequences import (
    top_n_per_group,
    union_by_name,
    cumulative_frame,
    with_trailing_count,
)
from loginlens.runtime import (
    materialize,
    run_concurrently,
    prepare_lookup_table,
    staged,
)
from loginlens.sources.schemas import LONG, SESSION_ORDER, STRING, TIMESTAMP, record

# Default rule thresholds.
BURST_GAP_MINUTES = 5
BURST_MIN_FAILURES = 15
TRAVEL_MIN_KM = 1000.0
TRAVEL_MAX_MINUTES = 90.0
LATERAL_MOVEMENT_MIN_RESOURCES = 6
LATERAL_MOVEMENT_WINDOW_MINUTES = 60
EXFILTRATION_MIN_HOUR_DEVIATION = 6
EXFILTRATION_MIN_DAYS = 3
EXFILTRATION_WINDOW_DAYS = 10
DRIFT_MIN_DAYS_APART = 3
DRIFT_MAX_DAYS_APART = 5

BURST_SCHEMA = record(
    source_ip=STRING,
    entity_id=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    failures=LONG,
)

_BURST_KEY = ("source_ip", "entity_id")
_SPRAY_KEY = ["source_ip", "window_start"]
_ATTEMPT_COLUMNS = ("session_id", "entity_id", "auth_success")


def aggregate_failure_runs(
    sessions: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Aggregate failed password logins into one partial burst per IP, entity and time bucket.

    Buckets are ``gap_minutes`` wide, so no gap within one can split a burst. Aggregating before
    the shuffle reduces a high-volume source IP to a few hundred rows per day.
    """
    return (
        filter_failed_logins(sessions)
        .where(F.col("auth_method") == "password")
        .groupBy(*_BURST_KEY, floor_to_minutes(gap_minutes))
        .agg(
            F.min("ts").alias("burst_start"),
            F.max("ts").alias("burst_end"),
            F.count("*").alias("failures"),
        )
        .select(*BURST_SCHEMA.names)
    )


def merge_adjacent_runs(
    runs: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge consecutive, non-overlapping bursts that are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*_BURST_KEY).orderBy("burst_start")
    is_new_burst = F.col("burst_start") > F.lag("burst_end").over(window) + minutes(
        gap_minutes
    )
    return (
        runs.withColumn("is_break", is_new_burst)
        .withColumn("burst_no", F.count_if("is_break").over(cumulative_frame(window)))
        .groupBy(*_BURST_KEY, "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("failures").alias("failures"),
        )
        .select(*BURST_SCHEMA.names)
    )


def password_bursts(
    sessions: DataFrame,
    min_failures: int = BURST_MIN_FAILURES,
    gap_minutes: int = BURST_GAP_MINUTES,
) -> DataFrame:
    """Detect brute force: long runs of failed password logins from one IP against one entity."""
    bursts = merge_adjacent_runs(
        aggregate_failure_runs(sessions, gap_minutes), gap_minutes
    )
    return bursts.where(F.col("failures") >= min_failures)


@dataclass(frozen=True)
class CredentialStuffingRule:
    """Credential stuffing: within a window, one source IP tries many accounts and mostly fails."""

    min_entities: int = 20
    max_success_share: float = 0.25
    window_minutes: int = 10
    step_minutes: int = 5

    def suspect_attempts(self, log: DataFrame) -> DataFrame:
        """Count login attempts per source IP, window and account, for candidate windows only.

        A match requires a minimum number of failures, which are a small part of any log, so they
        are used to select candidate windows. If the candidates can be broadcast, Spark applies the
        semi-join at the scan, and most of the log is never deduplicated or aggregated.
        """
        window = F.window(
            "ts", f"{self.window_minutes} minutes", f"{self.step_minutes} minutes"
        )
        attempts = log.where(F.col("source_ip").isNotNull()).select(
            "source_ip", window["start"].alias("window_start"), *_ATTEMPT_COLUMNS
        )
        account_attempts = (
            attempts.distinct()
            .groupBy(*_SPRAY_KEY, "entity_id")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if("auth_success").alias("successes"),
            )
        )
        min_failures = math.floor(self.min_entities * (1 - self.max_success_share))
        if min_failures == 0:
            return account_attempts
        failure_counts = (
            attempts.where(~F.col("auth_success")).groupBy(*_SPRAY_KEY).count()
        )
        candidate_windows = staged(failure_counts.where(F.col("count") >= min_failures))
        return account_attempts.join(candidate_windows, _SPRAY_KEY, "left_semi")

    def sprays(self, attempts: DataFrame) -> DataFrame:
        """Return the windows from :meth:`suspect_attempts` that meet the rule's thresholds."""
        return (
            attempts.groupBy(*_SPRAY_KEY)
            .agg(
                F.sum("attempts").alias("attempts"),
                F.count("*").alias("entities"),
                F.sum("successes").alias("successes"),
            )
            .where(F.col("entities") >= self.min_entities)
            .where(F.col("successes") <= self.max_success_share * F.col("attempts"))
        )


def detect_credential_stuffing(
    log: DataFrame, rule: CredentialStuffingRule = CredentialStuffingRule()
) -> DataFrame:
    """Return one row per source IP and window that matches the credential stuffing rule."""
    return rule.sprays(rule.suspect_attempts(log))


def sprayed_entities(
    log: DataFrame, rule: CredentialStuffingRule = CredentialStuffingRule()
) -> DataFrame:
    """Return the accounts targeted in each flagged window, with attempt and success counts."""
    attempts = staged(rule.suspect_attempts(log))
    return attempts.join(
        prepare_lookup_table(rule.sprays(attempts)), _SPRAY_KEY, "left_semi"
    )


def impossible_journeys(
    sessions: DataFrame,
    min_km: float = TRAVEL_MIN_KM,
    max_minutes: float = TRAVEL_MAX_MINUTES,
) -> DataFrame:
    """Detect impossible travel: an entity's consecutive sessions too far apart for the time gap."""
    return (
        with_previous(sessions, "session_id", "ts", "lat", "lon")
        .select(
            "session_id",
            "entity_id",
            F.col("previous.session_id").alias("previous_session_id"),
            "ts",
            (seconds_between(F.col("previous.ts"), F.col("ts")) / 60).alias(
                "gap_minutes"
            ),
            build_travel_columns()["distance_km"].alias("distance_km"),
        )
        .where((F.col("distance_km") > min_km) & (F.col("gap_minutes") <= max_minutes))
    )


def spoofed_devices(sessions: DataFrame) -> DataFrame:
    """Detect device spoofing: successful logins with a changed fingerprint and unknown location."""
    previous_fingerprint = F.col("previous.device_fingerprint")
    return (
        with_previous(sessions, "device_fingerprint")
        .where(
            F.col("auth_success")
            & (F.col("device_fingerprint") != previous_fingerprint)
        )
        .where(nan_to_null(F.col("lat")).isNull() | nan_to_null(F.col("lon")).isNull())
        .select(
            "session_id",
            "entity_id",
            "ts",
            "device_fingerprint",
            previous_fingerprint.alias("previous_fingerprint"),
        )
    )


def get_first_accesses(sessions: DataFrame, *columns: str) -> DataFrame:
    """Each entity's first session with each resource. Repeated rows do not matter here."""
    return (
        sessions.groupBy("entity_id", "resource_accessed")
        .agg(F.min(F.struct(*SESSION_ORDER, *columns)).alias("first"))
        .select("entity_id", "resource_accessed", "first.*")
    )


def resource_sweeps(
    sessions: DataFrame,
    min_resources: int = LATERAL_MOVEMENT_MIN_RESOURCES,
    window_minutes: int = LATERAL_MOVEMENT_WINDOW_MINUTES,
) -> DataFrame:
    """Detect lateral movement: at least ``min_resources`` first accesses in a trailing window."""
    first_accesses = materialize(get_first_accesses(sessions))
    return (
        with_trailing_count(
            first_accesses, "entity_id", F.lit(True), minutes(window_minutes)
        )
        .select(
            "session_id",
            "entity_id",
            "ts",
            "resource_accessed",
            (F.col("trailing_count") + 1).alias("new_resources"),
            F.coalesce("trailing_since", "ts").alias("first_ts"),
        )
        .where(F.col("new_resources") >= min_resources)
    )


def odd_hour_harvests(
    sessions: DataFrame,
    catalog: DataFrame,
    min_hours_off: int = EXFILTRATION_MIN_HOUR_DEVIATION,
    min_days: int = EXFILTRATION_MIN_DAYS,
    window_days: int = EXFILTRATION_WINDOW_DAYS,
) -> DataFrame:
    """Detect slow exfiltration: multi-day sensitive access far from the entity's usual hour."""
    hour = F.hour("ts")
    usual_hours = (
        sessions.groupBy("entity_id", hour.alias("hour"))
        .count()
        .groupBy("entity_id")
        .agg(F.max_by("hour", F.struct("count", -F.col("hour"))).alias("usual_hour"))
    )
    sensitive_sessions = sessions.join(
        catalog.where("is_sensitive"),
        F.col("resource_accessed") == F.col("resource_name"),
        "left_semi",
    )
    hour_diff = F.abs(F.col("hour") - F.col("usual_hour"))
    trailing_window = (
        Window.partitionBy("entity_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        sensitive_sessions.groupBy(
            "entity_id", to_calendar_date().alias("day"), hour.alias("hour")
        )
        .count()
        .join(usual_hours, "entity_id")
        .where(F.least(hour_diff, 24 - hour_diff) >= min_hours_off)
        .groupBy("entity_id", "day", "usual_hour")
        .agg(F.sum("count").alias("suspect"))
        .select(
            "entity_id",
            "day",
            "usual_hour",
            F.count("*").over(trailing_window).cast("int").alias("active_days"),
            F.sum("suspect").over(trailing_window).alias("sessions"),
        )
        .where(F.col("active_days") >= min_days)
    )


def quiet_expansions(
    sessions: DataFrame,
    min_days_apart: int = DRIFT_MIN_DAYS_APART,
    max_days_apart: int = DRIFT_MAX_DAYS_APART,
    min_history: int = LearningConfig.cold_start,
) -> DataFrame:
    """Detect insider drift: three first accesses after cold start, days apart, in normal hours."""
    sort_key = F.struct(*SESSION_ORDER)
    established_entities = (
        top_n_per_group(sessions, ["entity_id"], SESSION_ORDER, min_history + 1)
        .where(F.col("position") > min_history)
        .select("entity_id", sort_key.alias("established_from"))
    )
    candidate_accesses = materialize(
        get_first_accesses(sessions, "auth_success")
        .where(F.col("auth_success") & ~is_off_hours())
        .join(staged(established_entities), "entity_id")
        .where(sort_key >= F.col("established_from"))
        .select("session_id", "entity_id", "ts", "resource_accessed")
    )
    access_pairs = with_previous(
        candidate_accesses, "ts", "resource_accessed"
    ).withColumnRenamed("previous", "before")
    first = F.col("previous.before")
    second = F.col("before")

    def is_gap_in_range(start_ts: Column, end_ts: Column) -> Column:
        gap_days = F.datediff(end_ts.cast("date"), start_ts.cast("date"))
        return gap_days.between(min_days_apart, max_days_apart)

    return (
        with_previous(materialize(access_pairs), "before")
        .where(
            is_gap_in_range(first["ts"], second["ts"])
            & is_gap_in_range(second["ts"], F.col("ts"))
        )
        .select(
            "session_id",
            "entity_id",
            first["ts"].alias("first_ts"),
            "ts",
            F.array(
                first["resource_accessed"],
                second["resource_accessed"],
                "resource_accessed",
            ).alias("resources"),
        )
    )


def run_all_signatures(sessions: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Run every rule with its default thresholds and return the findings by attack type."""
    rules = {
        "brute_force": password_bursts,
        "credential_stuffing": sprayed_entities,
        "device_spoofing": spoofed_devices,
        "exfiltration": partial(odd_hour_harvests, catalog=catalog),
        "impossible_travel": impossible_journeys,
        "insider_drift": quiet_expansions,
        "lateral_movement": resource_sweeps,
    }

    def run_rule(name: str) -> DataFrame:
        return staged(rules[name](sessions))

    findings = run_concurrently(
        sessions.sparkSession, *(partial(run_rule, name) for name in rules)
    )
    return dict(zip(rules, findings))


def build_scorecard(
    findings: Mapping[str, DataFrame], labelled_sessions: DataFrame
) -> DataFrame:
    """Compute entity-level precision and recall against the labels for each attack type."""
    attack_types = F.explode(F.lit(list(findings))).alias("attack_type")
    scorecard_inputs = [
        labelled_sessions.sparkSession.range(1).select(attack_types),
        labelled_sessions.where(F.col("label").isin(*findings)).select(
            F.col("label").alias("attack_type"),
            "entity_id",
            F.lit(True).alias("attacked"),
        ),
        *(
            df.select(
                F.lit(name).alias("attack_type"),
                "entity_id",
                F.lit(True).alias("flagged"),
            )
            for name, df in findings.items()
        ),
    ]
    return (
        union_by_name(scorecard_inputs)
        .groupBy("attack_type", "entity_id")
        .agg(
            F.bool_or("flagged").alias("flagged"),
            F.bool_or("attacked").alias("attacked"),
        )
        .groupBy("attack_type")
        .agg(
            F.count_if("flagged").alias("flagged"),
            F.count_if("attacked").alias("attacked"),
            F.count_if(F.col("flagged") & F.col("attacked")).alias("hits"),
        )
        .withColumn("precision", safe_divide(F.col("hits"), F.col("flagged")))
        .withColumn("recall", safe_divide(F.col("hits"), F.col("attacked")))
    )
