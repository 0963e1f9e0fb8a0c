"""Exploratory data analysis: class balance, normal behaviour, and attack characteristics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.labels import is_anomalous
from loginlens.operators import exploration, quality, sketches
from loginlens.operators.investigation import technique_summary
from loginlens.operators.quantiles import sketched_quantiles
from loginlens.operators.transitions import find_unaccessed_resources
from loginlens.plans.project import LABELLED_LOG, Project, Stage
from loginlens.sources.tables import TableReader


def _run_exploration(project: Project) -> DataFrame:
    labelled_sessions = project.labelled(
        "entity_id",
        "ts",
        "source_ip",
        "resource_accessed",
        "auth_success",
        "session_duration",
        "device_fingerprint",
    )
    normal_sessions = labelled_sessions.where(~is_anomalous())
    access_logs = project.tables.as_stored("access_logs")
    report_builders = {
        "summary": lambda: exploration.summarize_by_label(labelled_sessions),
        "columns": lambda: quality.table_column_statuses(access_logs, "access_logs"),
        "null_rates": lambda: quality.missing_values(access_logs),
        "entity_behaviour": lambda: exploration.entity_behaviour(normal_sessions),
        "entity_hours": lambda: exploration.compute_hour_histograms(normal_sessions),
        "entity_resources": lambda: exploration.get_top_resources(normal_sessions),
        "durations": lambda: exploration.compute_duration_histograms(labelled_sessions),
        "addresses": lambda: exploration.summarize_sessions_per_ip(labelled_sessions),
    }
    return project.write_all("eda", report_builders)["summary"]


EXPLORATION_STAGE = Stage("eda_report", _run_exploration, inputs=LABELLED_LOG)


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the class balance and how well each attack type separates from normal sessions.

    Also writes the column checks, null rates and chart data under ``eda``.
    """
    return Project.open(spark, data_dir, output_dir).run(EXPLORATION_STAGE)


def entity_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's normal behaviour: volume, hours, resources and devices."""
    columns = ("ts", "resource_accessed", "device_fingerprint")
    return exploration.entity_behaviour(
        _load_normal_sessions(spark, data_dir, *columns)
    )


def entity_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-bin histogram of normal login hours per entity, over its observed range."""
    return exploration.compute_hour_histograms(
        _load_normal_sessions(spark, data_dir, "ts")
    )


def entity_top_resources(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """List each entity's most frequently accessed resources in normal sessions."""
    sessions = _load_normal_sessions(spark, data_dir, "resource_accessed")
    return exploration.get_top_resources(sessions, count)


def sample_entities(
    spark: SparkSession, data_dir: str, count: int = 3, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of entities to spot-check their normal behaviour."""
    sessions = _load_normal_sessions(spark, data_dir, "resource_accessed")
    return exploration.sample_entity_stats(sessions, count, seed)


def ip_burst_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts per source IP between password attacks and normal traffic."""
    return exploration.summarize_sessions_per_ip(
        TableReader(spark, data_dir).labelled("source_ip")
    )


def log_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log-scale session duration histograms for normal sessions and stealthy attacks."""
    return exploration.compute_duration_histograms(
        TableReader(spark, data_dir).labelled("session_duration")
    )


def export_command_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions per label that run ``export``, an exfiltration indicator."""
    return exploration.compute_command_share(
        TableReader(spark, data_dir).labelled("command_sequence"), "export"
    )


def top_entities(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the top entities by session count."""
    return exploration.get_top_entities(
        TableReader(spark, data_dir).sessions("entity_id"), count
    )


def entity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to entities in ID order, for pagination in an entity picker."""
    return exploration.index_entities(TableReader(spark, data_dir).read("access_logs"))


def unseen_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog resources that each entity has never accessed."""
    reader = TableReader(spark, data_dir)
    return find_unaccessed_resources(
        reader.read("access_logs"), reader.read("resource_catalog")
    )


def attack_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map attack types to MITRE ATT&CK techniques, with session and entity counts for each."""
    return technique_summary(TableReader(spark, data_dir).attacks("entity_id"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration quartiles for each label in a single pass."""
    durations = TableReader(spark, data_dir).labelled("session_duration")
    quartiles = sketched_quantiles(
        durations, "label", "session_duration", (25, 50, 75), 0.0001
    )
    return quartiles.select(
        "label", "quantile_pct", "n", F.col("session_duration").alias("duration_min")
    )


def approx_entity_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct resources, devices and IP addresses per entity."""
    return sketches.estimate_entity_cardinalities(
        TableReader(spark, data_dir).read("access_logs")
    )


def approx_ip_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accounts tried hourly per IP with failed logins, to detect credential stuffing."""
    return sketches.estimate_ip_fanout(TableReader(spark, data_dir).read("access_logs"))


def _load_normal_sessions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        TableReader(spark, data_dir)
        .labelled("entity_id", *columns)
        .where(~is_anomalous())
    )
