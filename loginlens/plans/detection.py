"""Train, compare and save the two intrusion detectors."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.models.boosting import BoostingConfig
from loginlens.models.detectors import BoostedDetector, ForestDetector
from loginlens.models.inputs import TEST, TRAIN, with_detector_split, with_raw_values
from loginlens.operators.evaluation import compare_detectors
from loginlens.operators.queue import AlertQueue
from loginlens.plans.features import FEATURE_BUILDING_STAGE, get_feature_table
from loginlens.plans.project import Project, Stage
from loginlens.runtime import run_concurrently, staged
from loginlens.sources.documents import read_document, write_document
from loginlens.sources.schemas import DOUBLE, STRING, record

BOOSTED_MODEL_PATH = "models/boosted_detector.json"
FOREST_MODEL_PATH = "models/isolation_forest.json"
_DETECTOR_CHOICES_PATH = "models/detector_choices.json"

# Maps each model to its held-out score column. Ties are resolved in favor of the first model.
SCORE_COLUMNS = {"boosted": "score", "isolation_forest": "anomaly_score"}

_HELD_OUT_SCORE_SCHEMA = record(
    session_id=STRING, true_label=STRING, score=DOUBLE, anomaly_score=DOUBLE
)


def held_out_scores(project: Project) -> DataFrame:
    """Read both detectors' stored scores for the held-out sessions."""
    return project.read("held_out_scores", _HELD_OUT_SCORE_SCHEMA)


def load_boosted_detector(project: Project) -> BoostedDetector:
    """Load the most recently trained supervised detector."""
    return BoostedDetector.load(project.spark, project.path(BOOSTED_MODEL_PATH))


def load_forest_detector(project: Project) -> ForestDetector:
    """Load the most recently trained unsupervised detector."""
    return ForestDetector.load(project.spark, project.path(FOREST_MODEL_PATH))


def detector_choices(project: Project) -> dict[str, Any]:
    """Read the ``primary`` model name and ``threshold`` (the lowest held-out boosted alert score)."""
    return read_document(project.spark, project.path(_DETECTOR_CHOICES_PATH))


def _run_training(project: Project, **boosting: float) -> DataFrame:
    inputs_df = _split_inputs(project)
    boosted, forest, _ = run_concurrently(
        project.spark,
        lambda: _fit_boosted(
            project, inputs_df, BOOSTED_MODEL_PATH, BoostingConfig(**boosting)
        ),
        lambda: _fit_forest(project, inputs_df, FOREST_MODEL_PATH),
        lambda: project.write(
            "detector_split", inputs_df.select("session_id", "split")
        ),
    )
    scores_df = project.write(
        "held_out_scores",
        inputs_df.where(F.col("split") == TEST).select(
            "session_id",
            F.col("label").alias("true_label"),
            boosted.risk().alias("score"),
            forest.anomaly_score().alias("anomaly_score"),
        ),
    )
    report_df = project.write(
        "detector_report", compare_detectors(scores_df, SCORE_COLUMNS)
    )
    choices = {
        "primary": report_df.where("is_primary").first().model,
        "threshold": AlertQueue.cut(scores_df).alerts.agg(F.min("score")).first()[0],
    }
    write_document(project.spark, project.path(_DETECTOR_CHOICES_PATH), choices)
    return report_df


DETECTOR_TRAINING_STAGE = Stage(
    "train_detectors", _run_training, (FEATURE_BUILDING_STAGE,), held_out_scores
)


def train_detectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = BoostingConfig.iterations,
    depth: int = BoostingConfig.depth,
    rate: float = BoostingConfig.rate,
    exact_splits: bool = BoostingConfig.exact_splits,
) -> DataFrame:
    """Train both detectors, compare them at four alert budgets, and select the primary model.

    Reads the stored feature table, building it first if needed. Saves the models under
    ``models``, and writes ``detector_split``, ``held_out_scores`` and ``detector_report``.
    """
    stage = DETECTOR_TRAINING_STAGE.using(
        iterations=iterations, depth=depth, rate=rate, exact_splits=exact_splits
    )
    return Project.open(spark, data_dir, output_dir).run(stage)


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for every session with an unsupervised isolation forest.

    Writes ``forest_scores`` and a separate model, without overwriting :func:`train_detectors` models.
    """
    project = Project.open(spark, data_dir, output_dir)
    project.ensure(FEATURE_BUILDING_STAGE)
    inputs_df = _split_inputs(project)
    forest = _fit_forest(project, inputs_df, "models/forest_scores.json")
    scores_df = inputs_df.select(
        "session_id", "is_anomaly", "split", forest.isolation().alias("isolation")
    )
    return project.write(
        "forest_scores",
        scores_df.withColumn("anomaly_score", F.col("isolation") - forest.offset),
    )


def boosted_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the attack probability for every session with boosted trees.

    Writes ``risk_scores`` and a separate model, without overwriting :func:`train_detectors` models.
    """
    project = Project.open(spark, data_dir, output_dir)
    project.ensure(FEATURE_BUILDING_STAGE)
    inputs_df = _split_inputs(project)
    risk_col = (
        _fit_boosted(project, inputs_df, "models/risk_scores.json")
        .risk()
        .alias("risk_score")
    )
    return project.write(
        "risk_scores", inputs_df.select("session_id", "is_anomaly", "split", risk_col)
    )


def _split_inputs(project: Project) -> DataFrame:
    encoded_df = with_raw_values(get_feature_table(project).read())
    return staged(
        with_detector_split(encoded_df.select("session_id", "label", "raw_values"))
    )


def _fit_boosted(
    project: Project,
    inputs_df: DataFrame,
    model_path: str,
    boosting: BoostingConfig = BoostingConfig(),
) -> BoostedDetector:
    detector = BoostedDetector.fit(inputs_df.where(F.col("split") == TRAIN), boosting)
    detector.save(project.spark, project.path(model_path))
    return detector


def _fit_forest(
    project: Project, inputs_df: DataFrame, model_path: str
) -> ForestDetector:
    detector = ForestDetector.fit(inputs_df.where(F.col("split") == TRAIN))
    detector.save(project.spark, project.path(model_path))
    return detector
