"""Rule-based detections over the full log, and a scorecard that evaluates them against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import signatures
from loginlens.runtime import staged
from loginlens.sources.tables import TableReader

_LOGIN_COLUMNS = ("entity_id", "ts", "source_ip", "auth_method", "auth_success")
_LOCATION_COLUMNS = ("entity_id", "ts", "lat", "lon")
_ACCESS_COLUMNS = ("entity_id", "ts", "resource_accessed")


def brute_force_bursts(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = signatures.BURST_MIN_FAILURES,
    gap_minutes: int = signatures.BURST_GAP_MINUTES,
) -> DataFrame:
    """Detect bursts of failed password logins from one source IP against one entity."""
    sessions = TableReader(spark, data_dir).sessions(*_LOGIN_COLUMNS)
    return signatures.password_bursts(sessions, min_failures, gap_minutes)


def credential_stuffing_sprays(
    spark: SparkSession,
    data_dir: str,
    min_entities: int = signatures.CredentialStuffingRule.min_entities,
    max_success_share: float = signatures.CredentialStuffingRule.max_success_share,
) -> DataFrame:
    """Detect source IPs that try many accounts within minutes with a low success rate."""
    rule = signatures.CredentialStuffingRule(min_entities, max_success_share)
    return signatures.detect_credential_stuffing(
        TableReader(spark, data_dir).read("access_logs"), rule
    )


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    min_km: float = signatures.TRAVEL_MIN_KM,
    max_minutes: float = signatures.TRAVEL_MAX_MINUTES,
) -> DataFrame:
    """Detect an entity's consecutive sessions that are too far apart for the elapsed time."""
    sessions = TableReader(spark, data_dir).sessions(*_LOCATION_COLUMNS)
    return signatures.impossible_journeys(sessions, min_km, max_minutes)


def device_spoofing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins with a changed device fingerprint and an unresolved location."""
    sessions = TableReader(spark, data_dir).sessions(
        *_LOCATION_COLUMNS, "auth_success", "device_fingerprint"
    )
    return signatures.spoofed_devices(sessions)


def lateral_movement(
    spark: SparkSession,
    data_dir: str,
    min_resources: int = signatures.LATERAL_MOVEMENT_MIN_RESOURCES,
    window_minutes: int = signatures.LATERAL_MOVEMENT_WINDOW_MINUTES,
) -> DataFrame:
    """Detect entities that access many resources for the first time within a short window."""
    access_logs = TableReader(spark, data_dir).read("access_logs")
    return signatures.resource_sweeps(access_logs, min_resources, window_minutes)


def slow_exfiltration(
    spark: SparkSession,
    data_dir: str,
    min_hours_off: int = signatures.EXFILTRATION_MIN_HOUR_DEVIATION,
    min_days: int = signatures.EXFILTRATION_MIN_DAYS,
    window_days: int = signatures.EXFILTRATION_WINDOW_DAYS,
) -> DataFrame:
    """Detect entities that access sensitive resources outside their usual hours on several days."""
    tables = TableReader(spark, data_dir)
    sessions = tables.sessions(*_ACCESS_COLUMNS)
    catalog = tables.read("resource_catalog")
    return signatures.odd_hour_harvests(
        sessions, catalog, min_hours_off, min_days, window_days
    )


def insider_drift(
    spark: SparkSession,
    data_dir: str,
    min_days_apart: int = signatures.DRIFT_MIN_DAYS_APART,
    max_days_apart: int = signatures.DRIFT_MAX_DAYS_APART,
) -> DataFrame:
    """Detect established entities that access new resources at intervals of a few days."""
    sessions = TableReader(spark, data_dir).sessions(*_ACCESS_COLUMNS, "auth_success")
    return signatures.quiet_expansions(sessions, min_days_apart, max_days_apart)


def signature_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven signatures and compute entity-level precision and recall for each."""
    tables = TableReader(spark, data_dir)
    sessions = staged(
        tables.sessions(
            *_LOGIN_COLUMNS, *_LOCATION_COLUMNS, *_ACCESS_COLUMNS, "device_fingerprint"
        )
    )
    findings = signatures.run_all_signatures(sessions, tables.read("resource_catalog"))
    return signatures.build_scorecard(findings, tables.attacks("entity_id"))
