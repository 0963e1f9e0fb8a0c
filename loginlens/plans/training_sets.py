"""Training data preparation steps, exposed individually for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.labels import is_anomalous
from loginlens.models import inputs
from loginlens.models.neighbours import (
    APPROXIMATE_REACH,
    NEIGHBOURS,
    nearest_neighbours,
)
from loginlens.models.oversampling import union_synthetic_rows, synthetic_anomalies
from loginlens.plans.features import labelled_features
from loginlens.plans.project import Project
from loginlens.runtime import staged
from loginlens.sources.documents import write_document
from loginlens.sources.tables import TableReader


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = inputs.SEED,
) -> DataFrame:
    """Split labelled sessions into training and test sets for the detectors and the classifier.

    The result is written to ``splits`` and is the same split the training jobs use.
    """
    project = Project.open(spark, data_dir, output_dir)
    labelled_df = project.labelled()
    classifier_split_df = inputs.with_classifier_split(labelled_df, seed).select(
        "session_id", F.col("split").alias("classifier_split")
    )
    detector_split_df = inputs.with_detector_split(labelled_df, seed).withColumnRenamed(
        "split", "detector_split"
    )
    return project.write(
        "splits", detector_split_df.join(classifier_split_df, "session_id", "left")
    )


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build model inputs: impute missing values, encode the entity type and standardize.

    The scaler is fitted on training rows only. Its means, standard deviations and feature order
    are saved to ``models/scaler.json``.
    """
    project = Project.open(spark, data_dir, output_dir)
    encoded_df = inputs.with_raw_values(labelled_features(project.tables))
    encoded_df = staged(encoded_df.select("session_id", "label", "raw_values"))
    split_df = staged(inputs.with_detector_split(encoded_df))
    scaler = inputs.Scaler.fit(split_df.where(F.col("split") == inputs.TRAIN))
    write_document(spark, project.path("models/scaler.json"), scaler.to_document())
    return split_df.select(
        "session_id",
        "is_anomaly",
        "split",
        "raw_values",
        scaler.scaled().alias("scaled_values"),
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, count: int = NEIGHBOURS
) -> DataFrame:
    """Find each anomalous session's exact nearest neighbours among the anomalous sessions."""
    points = _build_standardized_points(TableReader(spark, data_dir))
    return nearest_neighbours(points.where(F.col("is_anomaly") == 1), count)


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    reach: float = APPROXIMATE_REACH,
) -> DataFrame:
    """Find approximate nearest neighbours among anomalies, trading recall for less shuffling."""
    points = _build_standardized_points(TableReader(spark, data_dir))
    return nearest_neighbours(points.where(F.col("is_anomaly") == 1), count, reach)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = inputs.SEED,
) -> DataFrame:
    """Balance the classes with SMOTE by interpolating synthetic anomalies between real ones.

    Returns the synthetic rows and writes their union with the real rows to
    ``balanced_training_set``.
    """
    project = Project.open(spark, data_dir, output_dir)
    points = _build_standardized_points(project.tables)
    synthetic_df = project.write(
        "synthetic_anomalies", synthetic_anomalies(points, seed)
    )
    project.write("balanced_training_set", union_synthetic_rows(points, synthetic_df))
    return synthetic_df


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each attack session a class index and a weight that balances the attack types."""
    return inputs.with_class_weights(staged(TableReader(spark, data_dir).attacks()))


def _build_standardized_points(tables: TableReader) -> DataFrame:
    """Return a ``point`` feature vector per labelled session, standardized over all of them."""
    features_df = staged(
        inputs.with_raw_values(labelled_features(tables)).select(
            "session_id", is_anomalous().cast("int").alias("is_anomaly"), "raw_values"
        )
    )
    return features_df.select(
        "session_id",
        "is_anomaly",
        inputs.Scaler.fit(features_df).scaled().alias("point"),
    )
