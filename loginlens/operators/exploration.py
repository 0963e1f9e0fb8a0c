"""Descriptive statistics of labelled sessions, used by the exploration charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions.clock import is_off_hours, login_hour, minute_of_day
from loginlens.functions.labels import is_anomalous
from loginlens.functions.numbers import seeded_hash
from loginlens.operators.quantiles import exact_quantiles
from loginlens.operators.sequences import top_n_per_group, with_position
from loginlens.runtime import materialize
from loginlens.sources.schemas import NORMAL_LABEL

HOUR_BINS = 24
DURATION_BINS = 30

# Attack labels that the charts compare with normal traffic.
STEALTHY_ATTACKS = ("lateral_movement", "exfiltration", "insider_drift")
PASSWORD_ATTACKS = ("brute_force", "credential_stuffing")

# Features expected to separate attacks from normal traffic.
DISCRIMINATIVE_FEATURES = (
    "geo_velocity_kmh",
    "time_since_last_hr",
    "hour_zscore",
    "resource_novelty",
    "fingerprint_mismatch",
    "trailing_auth_failures",
    "transition_novelty",
)


def summarize_by_label(sessions: DataFrame) -> DataFrame:
    """Compute each label's session share, auth success rate, median duration and off-hours rate.

    The unpartitioned window runs over only one row per label.
    """
    medians = exact_quantiles(sessions, "label", "session_duration", median=0.5).drop(
        "n"
    )
    label_counts = sessions.groupBy("label").agg(
        F.count("*").alias("n"),
        F.count_if("auth_success").alias("successes"),
        F.count_if(is_off_hours()).alias("off_hours"),
    )
    n = F.col("n")
    global_window = Window.partitionBy()
    total = F.sum(n).over(global_window)
    anomalies = F.sum(F.when(is_anomalous(), n).otherwise(0)).over(global_window)
    return label_counts.join(medians, "label", "left").select(
        "label",
        "n",
        F.bround(100 * n / total, 3).alias("pct"),
        F.bround(F.col("successes") / n, 3).alias("auth_success_rate"),
        F.bround("median", 3).alias("median_duration_min"),
        F.bround(F.col("off_hours") / n, 3).alias("off_hours_rate"),
        F.bround(100 * anomalies / total, 2).alias("anomaly_pct"),
    )


def entity_behaviour(sessions: DataFrame) -> DataFrame:
    """Compute each entity's session count, login hour stats and distinct resource/device counts."""
    return sessions.groupBy("entity_id").agg(
        F.count("*").alias("sessions"),
        F.avg(login_hour()).alias("hour_mean"),
        F.stddev_samp(login_hour()).alias("hour_std"),
        F.count_distinct("resource_accessed").alias("resources"),
        F.count_distinct("device_fingerprint").alias("fingerprints"),
    )


def compute_hour_histograms(sessions: DataFrame) -> DataFrame:
    """Count each entity's login hours in equal-width bins over its range, including empty bins.

    Binning uses whole minutes, so rounding cannot put a session on a bin edge in the wrong bin.
    """
    minute = F.col("minute")
    window = Window.partitionBy("entity_id")
    low, high = _padded_range(
        F.min(minute).over(window), F.max(minute).over(window), 30
    )
    counts = (
        sessions.groupBy("entity_id", minute_of_day().alias("minute"))
        .count()
        .withColumns({"low": low, "high": high})
    )
    return _build_histogram(counts, "entity_id", minute, HOUR_BINS).withColumns(
        {edge: F.col(edge) / 60 for edge in ("bin_start", "bin_end")}
    )


def compute_duration_histograms(sessions: DataFrame) -> DataFrame:
    """Compute the density of ``ln(1 + duration)`` for normal sessions and each stealthy attack."""
    counts = materialize(
        sessions.where(F.col("label").isin(NORMAL_LABEL, *STEALTHY_ATTACKS))
        .where(F.col("session_duration").isNotNull())
        .groupBy("label", F.log1p("session_duration").alias("x"))
        .count()
    )
    low, high = _padded_range(F.min("x"), F.max("x"), 0.5)
    # At most one row for each of the four labels above, so it is safe to broadcast.
    range_per_label = counts.groupBy("label").agg(low.alias("low"), high.alias("high"))
    bins = _build_histogram(
        counts.join(F.broadcast(range_per_label), "label"),
        "label",
        F.col("x"),
        DURATION_BINS,
    )
    total = F.sum("sessions").over(Window.partitionBy("label"))
    width = F.col("bin_end") - F.col("bin_start")
    return bins.withColumn("density", F.col("sessions") / (total * width))


def get_top_resources(sessions: DataFrame, n: int = 8) -> DataFrame:
    """Return the ``n`` most accessed resources for each entity."""
    usage = sessions.groupBy("entity_id", "resource_accessed").agg(
        F.count("*").alias("sessions")
    )
    return top_n_per_group(
        usage, ["entity_id"], [F.desc("sessions"), "resource_accessed"], n
    ).select("entity_id", "position", "resource_accessed", "sessions")


def get_top_entities(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` entities with the most sessions."""
    session_counts = sessions.groupBy("entity_id").agg(F.count("*").alias("sessions"))
    return _rank_top_n(session_counts, [F.desc("sessions"), "entity_id"], n, "position")


def index_entities(sessions: DataFrame) -> DataFrame:
    """Return the distinct entity ids, each with its 1-based ``position`` in id order."""
    return with_position(
        sessions.select("entity_id").distinct(), None, ["entity_id"], "position", 1
    )


def sample_entity_stats(sessions: DataFrame, n: int = 3, seed: int = 1) -> DataFrame:
    """Return session and distinct resource counts for a seeded uniform sample of entities."""
    entity_stats = sessions.groupBy("entity_id").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("resource_accessed").alias("resources"),
    )
    sample_key = seeded_hash("spot check", seed, "entity_id")
    return _rank_top_n(entity_stats, [sample_key, "entity_id"], n, "pick")


def summarize_sessions_per_ip(sessions: DataFrame) -> DataFrame:
    """Compute a five-number summary of sessions per IP for password attacks and normal traffic."""
    counts = (
        sessions.where(F.col("label").isin(NORMAL_LABEL, *PASSWORD_ATTACKS))
        .where(F.col("source_ip").isNotNull())
        .groupBy("label", "source_ip")
        .agg(F.count("*").alias("sessions"))
    )
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}
    return exact_quantiles(counts, "label", "sessions", **quantiles).select(
        "label",
        F.col("n").alias("addresses"),
        F.col("least").cast("long").alias("min_sessions"),
        "q1",
        "median",
        "q3",
        F.col("most").cast("long").alias("max_sessions"),
    )


def compute_command_share(sessions: DataFrame, command: str) -> DataFrame:
    """Compute the count and share of sessions that ran ``command`` for each label."""
    match_count = F.count_if(F.array_contains("command_sequence", command))
    return sessions.groupBy("label").agg(
        F.count("*").alias("sessions"),
        match_count.alias(f"with_{command}"),
        (match_count / F.count("*")).alias(f"{command}_share"),
    )


def feature_means(features: DataFrame) -> DataFrame:
    """Compute the mean of each discriminative feature per label, rounded to two decimals."""
    return features.groupBy("label").agg(
        F.count("*").alias("sessions"),
        *(F.bround(F.avg(name), 2).alias(name) for name in DISCRIMINATIVE_FEATURES),
    )


def _rank_top_n(
    df: DataFrame, order: list[Column | str], n: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def _padded_range(
    min_value: Column, max_value: Column, padding: float
) -> tuple[Column, Column]:
    """Return the histogram range, padded on both sides if the minimum equals the maximum."""
    margin = F.when(min_value == max_value, padding).otherwise(0)
    return min_value - margin, max_value + margin


def _build_histogram(
    counts: DataFrame, group_col: str, value: Column, n_bins: int
) -> DataFrame:
    """Sum ``count`` into equal-width bins from ``low`` to ``high``; the last includes ``high``."""
    low = F.col("low")
    span = F.col("high") - F.col("low")
    totals = [
        F.sum(F.when(F.col("bin") == i, F.col("count")).otherwise(0))
        for i in range(n_bins)
    ]
    return (
        counts.withColumn(
            "bin", F.least(F.floor((value - low) * n_bins / span), F.lit(n_bins - 1))
        )
        .groupBy(group_col, "low", "high")
        .agg(F.array(*totals).alias("totals"))
        .select("*", F.posexplode("totals").alias("bin", "sessions"))
        .select(
            *(group_col, "bin"),
            (low + span * F.col("bin") / n_bins).alias("bin_start"),
            (low + span * (F.col("bin") + 1) / n_bins).alias("bin_end"),
            "sessions",
        )
    )
