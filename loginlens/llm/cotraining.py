"""Semi-supervised quality classifier, co-trained on a few labels and many unlabelled documents.

One classifier uses document content and the other uses page metadata. In every round, each
pseudo-labels the unlabelled documents it predicts confidently, and the other is refitted with them.

Both are ridge classifiers, fitted exactly from sufficient statistics. A round therefore takes two
scans of a compact feature table, needs no sampling, and emits only fixed-size aggregates per task.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm.batches import to_struct_array
from loginlens.llm.quality_views import FeatureViews
from loginlens.runtime import staged

_log = logging.getLogger(__name__)

ViewStats = list[np.ndarray]

_RIDGE = 2.0
_ROWS_PER_STEP = 2048
_MAX_FAN_IN = 24
_CALIBRATION_STEPS = 50
# Regression targets are -1 and 1. For calibration, scores are binned around these grid points.
_SCORE_GRID = np.linspace(-2, 2, 401)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. ``exchanges`` is the number of pseudo-labelling rounds.

    A view emits a pseudo-label if that label's calibrated probability is at least ``confidence``.
    """

    views: FeatureViews = FeatureViews()
    exchanges: int = 3
    confidence: float = 0.97


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted model whose per-view ``weights`` map features to calibrated log-odds of high quality.

    ``taught`` holds the number of pseudo-labels that the content view and the metadata view
    received in each round.
    """

    views: FeatureViews
    weights: tuple[np.ndarray, ...]
    prior_log_odds: float
    taught: tuple[tuple[int, ...], ...]

    def probabilities(self, content: Column, metadata: Column) -> Column:
        """Return a struct of the per-view and combined probabilities of high quality."""
        views = self.views
        weights = self.weights
        prior = self.prior_log_odds

        def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for columns in batches:
                for rows in _split_batch(
                    pa.record_batch(list(columns), ["content", "metadata"])
                ):
                    inputs = views.matrices(*rows.columns)
                    content_logits, metadata_logits = map(np.matmul, inputs, weights)
                    yield to_struct_array(
                        content_probability=_sigmoid(content_logits),
                        metadata_probability=_sigmoid(metadata_logits),
                        # Both views include the prior, so subtract it to avoid double counting.
                        probability=_sigmoid(content_logits + metadata_logits - prior),
                    )

        schema = "content_probability double, metadata_probability double, probability double"
        return F.arrow_udf(predict, schema)(content, metadata)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, per-view probabilities, combined ``probability`` and ``kept``.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Rows with null or conflicting labels, or
    a null id, are treated as unlabelled. With no labels, all probabilities are 0.5. The
    ``min_probability`` threshold is inclusive. Texts are not truncated, null text is treated as
    empty, and null metadata is a distinct value. Duplicate rows are each used in training and
    scored, extra columns are ignored, and empty input produces empty output.
    """
    features = describe(documents, labels, settings.views)
    scores = co_train(features, settings).probabilities(
        F.col("content"), F.col("metadata")
    )
    return features.select("doc_id", scores.alias("scores")).select(
        "doc_id",
        "scores.*",
        (F.col("scores.probability") >= min_probability).alias("kept"),
    )


def filter_by_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all columns unchanged.

    Features are recomputed to avoid shuffling the texts in a join with their scores.
    """
    classifier = co_train(describe(documents, labels, settings.views), settings)
    scores = classifier.probabilities(*settings.views.describe())
    return documents.where(scores["probability"] >= min_probability)


def describe(documents: DataFrame, labels: DataFrame, views: FeatureViews) -> DataFrame:
    """Materialize both feature views with a ``target`` of 1 (good), -1 (bad) or 0 (unlabelled)."""
    sign = F.when(F.col("quality") == 1, 1).when(F.col("quality") == 0, -1)
    targets = labels.groupBy("doc_id").agg(
        ((F.min(sign) + F.max(sign)) / 2).alias("target")
    )
    features = documents.select("doc_id", *views.describe())
    return staged(features.join(targets, "doc_id", "left").fillna({"target": 0}))


def co_train(
    features: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityClassifier:
    """Fit both views on the labelled rows, then refit each with the other's pseudo-labels."""
    views = settings.views
    labelled = features.where(F.col("target") != 0)
    unlabelled = features.where(F.col("target") == 0)
    labelled_stats = _aggregate_stats(labelled, views, _labelled_moments)
    weights = _fit_views(labelled_stats, labelled, views)
    n_labelled = labelled_stats[0][0, 0]
    target_sum = labelled_stats[0][0, -1]
    prior = float(np.log((n_labelled + target_sum + 2) / (n_labelled - target_sum + 2)))

    pseudo_counts = []
    min_log_odds = np.log(settings.confidence / (1 - settings.confidence))
    for _ in range(settings.exchanges):
        pseudo_stats = _aggregate_stats(
            unlabelled, views, partial(_pseudo_labelled_moments, weights, min_log_odds)
        )
        weights = _fit_views(
            _merge_stats(labelled_stats, pseudo_stats), labelled, views
        )
        pseudo_counts.append(tuple(int(moments[0, 0]) for moments in pseudo_stats))
        _log.info(
            "Pseudo-labels for the content view: %d, for the metadata view: %d",
            *pseudo_counts[-1],
        )
    return QualityClassifier(views, weights, prior, tuple(pseudo_counts))


def _compute_moments(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the sufficient statistics for a ridge fit: X'X, with X'y appended as a column."""
    return np.column_stack([inputs.T @ inputs, inputs.T @ targets])


def _labelled_moments(inputs: ViewStats, targets: np.ndarray) -> ViewStats:
    return [_compute_moments(view, targets) for view in inputs]


def _pseudo_labelled_moments(
    weights: ViewStats, sure: float, inputs: ViewStats, _: np.ndarray
) -> ViewStats:
    """Compute each view's moments from the other's pseudo-labels, where ``abs(logit) >= sure``."""
    logits = list(map(np.matmul, inputs, weights))
    return [
        _compute_moments(
            view[np.abs(other) >= sure], np.sign(other[np.abs(other) >= sure])
        )
        for view, other in zip(inputs, reversed(logits))
    ]


def _fit_views(
    moments: ViewStats, labelled: DataFrame, views: FeatureViews
) -> tuple[np.ndarray, ...]:
    """Fit each view's ridge model and calibrate its scores to log-odds using the true labels."""
    inverses = [
        np.linalg.inv(view[:, :-1] + _RIDGE * np.eye(len(view))) for view in moments
    ]
    solutions = [inverse @ view[:, -1] for inverse, view in zip(inverses, moments)]
    histograms = _aggregate_stats(
        labelled, views, partial(_leave_one_out_histograms, inverses, solutions)
    )
    weights = []
    for solution, histogram in zip(solutions, histograms):
        intercept, slope = calibrate(histogram)
        weights.append(slope * solution + intercept * (np.arange(len(solution)) == 0))
    return tuple(weights)


def _leave_one_out_histograms(
    inverses: ViewStats, solutions: ViewStats, inputs: ViewStats, targets: np.ndarray
) -> ViewStats:
    """Compute a histogram of leave-one-out scores for each view and label."""
    edges = (_SCORE_GRID[1:] + _SCORE_GRID[:-1]) / 2
    histograms = []
    for view, inverse, solution in zip(inputs, inverses, solutions):
        leverage = np.einsum("ij,ij->i", view @ inverse, view)
        bins = np.searchsorted(
            edges, (view @ solution - leverage * targets) / (1 - leverage)
        )
        by_label = [
            np.bincount(bins[targets == y], minlength=len(_SCORE_GRID)) for y in (-1, 1)
        ]
        histograms.append(np.array(by_label))
    return histograms


def calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the intercept and slope that map scores to log-odds.

    Falls back to the prior if a class is missing or the view performs no better than chance.
    """
    neg, pos = histogram
    prior = float(np.log((pos.sum() + 1) / (neg.sum() + 1)))
    if not (neg.any() and pos.any()):
        return prior, 0.0
    smoothed_targets = pos * (pos.sum() + 1) / (pos.sum() + 2) + neg / (neg.sum() + 2)
    design = np.column_stack([np.ones_like(_SCORE_GRID), _SCORE_GRID])
    coef = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        fitted = _sigmoid(design @ coef)
        hessian = design.T * ((neg + pos) * fitted * (1 - fitted)) @ design
        gradient = design.T @ (smoothed_targets - (neg + pos) * fitted)
        coef += np.linalg.solve(hessian + 1e-3 * np.eye(2), gradient)
    return (float(coef[0]), float(coef[1])) if coef[1] > 0 else (prior, 0.0)


def _aggregate_stats(
    df: DataFrame,
    views: FeatureViews,
    stats_fn: Callable[[ViewStats, np.ndarray], ViewStats],
) -> ViewStats:
    """Apply ``stats_fn`` to the features and targets of each batch and sum the results."""
    zero_stats = stats_fn([np.empty((0, width)) for width in views.widths], np.empty(0))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _sum_and_serialize(
            stats_fn(
                views.matrices(chunk["content"], chunk["metadata"]),
                chunk["target"].to_numpy(),
            )
            for batch in batches
            for chunk in _split_batch(batch)
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (sums.as_py() for batch in batches for sums in batch["sums"])
        yield _sum_and_serialize(map(pickle.loads, serialized))

    # Tree-aggregate the partial sums (one row per task), so no task reads more than a few dozen.
    partial_sums = df.drop("doc_id").mapInArrow(aggregate_partition, "sums binary")
    n_tasks = df.rdd.getNumPartitions()
    while n_tasks > _MAX_FAN_IN:
        n_tasks = -(-n_tasks // _MAX_FAN_IN)
        partial_sums = partial_sums.repartition(n_tasks).mapInArrow(
            merge, "sums binary"
        )
    return reduce(
        _merge_stats,
        (pickle.loads(sums) for (sums,) in partial_sums.collect()),
        zero_stats,
    )


def _sum_and_serialize(partial_stats: Iterator[ViewStats]) -> pa.RecordBatch:
    return pa.record_batch(
        {"sums": [pickle.dumps(reduce(_merge_stats, partial_stats, [0, 0]))]}
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), _ROWS_PER_STEP):
        yield batch[start : start + _ROWS_PER_STEP]


def _merge_stats(left: ViewStats, right: ViewStats) -> ViewStats:
    return list(map(np.add, left, right))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
