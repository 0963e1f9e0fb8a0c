"""SMOTE (Chawla et al., 2002): oversample attacks by interpolating between nearest neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.numbers import seeded_hash, seeded_uniform
from loginlens.models.inputs import SEED
from loginlens.models.neighbours import NEIGHBOURS, nearest_neighbours
from loginlens.operators.sequences import with_position
from loginlens.runtime import broadcast_if_small, materialize, staged


def synthetic_anomalies(points: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate enough synthetic anomalies to balance the classes in ``points``.

    ``points`` has ``session_id``, ``is_anomaly`` and ``point``. Rows are generated from a range and
    assigned to source anomalies round-robin, so they spread across tasks even with few sources.
    With fewer than two anomalies there is nothing to interpolate, and the result is empty.
    """
    is_anomaly = F.col("is_anomaly") == 1
    n_anomalies, n_normal = points.agg(
        F.count_if(is_anomaly), F.count_if(~is_anomaly)
    ).first()
    n_synthetic = max(0, n_normal - n_anomalies) if n_anomalies > 1 else 0

    minority = materialize(points.where(is_anomaly).select("session_id", "point"))
    hashed = minority.withColumn("draw", seeded_hash("source", seed, "session_id"))
    sources = with_position(hashed, None, ("draw", "session_id"), "turn")
    neighbour_points = minority.toDF("neighbour_id", "neighbour")
    neighbour_pairs = staged(
        nearest_neighbours(minority)
        .join(broadcast_if_small(neighbour_points, n_anomalies), "neighbour_id")
        .join(broadcast_if_small(sources, n_anomalies), "session_id")
    )
    neighbour_pairs = broadcast_if_small(neighbour_pairs, n_anomalies * NEIGHBOURS)
    k = F.lit(max(1, min(NEIGHBOURS, n_anomalies - 1)))
    samples = points.sparkSession.range(n_synthetic).select(
        (F.col("id") % max(1, n_anomalies)).alias("turn"),
        (F.pmod(seeded_hash("neighbour", seed, "id"), k) + 1)
        .cast("int")
        .alias("position"),
        seeded_uniform("mix", seed, "id").alias("mix"),
    )
    return samples.join(neighbour_pairs, ["turn", "position"]).select(
        F.col("session_id").alias("source_id"),
        "neighbour_id",
        "mix",
        F.zip_with("point", "neighbour", _interpolate).alias("feature_values"),
    )


def union_synthetic_rows(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the real rows with the ``synthetic`` rows, whose ``session_id`` is null."""
    synthetic_rows = synthetic.select(
        F.lit(1).alias("is_anomaly"), F.col("feature_values").alias("point")
    )
    real_rows = points.select("session_id", "is_anomaly", "point")
    return real_rows.unionByName(synthetic_rows, allowMissingColumns=True)


def _interpolate(start: Column, end: Column) -> Column:
    return start + F.col("mix") * (end - start)
