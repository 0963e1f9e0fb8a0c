"""Tests for the alert queue and its evaluation metrics, checked against plain Python counts."""

import random

import pytest
from pyspark.sql import functions as F

from loginlens.operators import evaluation
from loginlens.operators.queue import (
    AlertQueue,
    compute_alert_limit,
    estimate_thresholds,
    percent_to_budget,
    compute_kpis_by_budget,
)
from loginlens.sources.schemas import DOUBLE, STRING, record
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import make_df

SCORES_SCHEMA = record(session_id=STRING, true_label=STRING, score=DOUBLE)


@pytest.fixture(scope="module")
def ranked():
    """Return 1,000 sessions with many tied scores, sorted by descending score."""
    rng, rows = random.Random(3), []
    for i in range(1000):
        score = rng.randrange(11) / 10
        label = "brute_force" if rng.random() < score / 3 else "normal"
        rows.append({"session_id": f"s{i}", "true_label": label, "score": score})
    return sorted(rows, key=lambda row: (-row["score"], row["session_id"]))


@pytest.fixture
def scored(spark, ranked):
    return make_df(spark, ranked[::-1], SCORES_SCHEMA)


def attacks(rows):
    return [row for row in rows if row["true_label"] != "normal"]


@pytest.mark.parametrize(
    ("sessions", "budget", "alerts"),
    [
        (0, 0.01, 0),
        (5, 0.01, 1),
        (199, 0.01, 1),
        (100, 0.29, 29),
        (1000, percent_to_budget(0.7), 7),
    ],
)
def test_alert_count(sessions, budget, alerts):
    assert compute_alert_limit(sessions, budget) == alerts


def test_queue_cutoff_handles_tied_scores(scored, ranked, either_way):
    queue = AlertQueue.cut(scored, 0.15)
    expected = {
        rank: row["session_id"] for rank, row in enumerate(ranked[:150], start=1)
    }
    assert collect_by_key(queue.alerts, "alert_rank", "session_id") == expected
    assert queue.at(0.01).count() == 10
    with pytest.raises(ValueError, match="budget"):
        queue.at(0.2)


def test_kpis_use_top_k_alerts_for_each_budget(scored, ranked):
    kpis = collect_rows(compute_kpis_by_budget(scored, scored))
    assert len(kpis) == 100
    for row in kpis:
        alerts = ranked[: row["budget_permille"]]
        assert row["n_alerts"] == len(alerts)
        assert row["precision"] == pytest.approx(len(attacks(alerts)) / len(alerts))
        assert row["recall"] == pytest.approx(
            len(attacks(alerts)) / len(attacks(ranked))
        )
        assert row["n_critical"] == sum(alert["score"] >= 0.9 for alert in alerts)


def test_roc_auc_matches_pairwise_concordance(scored, ranked, either_way):
    normal_scores = [row["score"] for row in ranked if row["true_label"] == "normal"]
    concordance = [
        (a["score"] > n) + (a["score"] == n) / 2
        for a in attacks(ranked)
        for n in normal_scores
    ]
    points = sorted(evaluation.compute_roc_curve(scored).collect())
    assert [point.point_no for point in points] == list(range(12))
    assert (points[0].tpr, points[-1].tpr, points[-1].fpr) == (0, 1, 1)
    assert points[0].auc == pytest.approx(sum(concordance) / len(concordance))


def test_roc_curve_is_empty_for_single_class(scored):
    assert evaluation.compute_roc_curve(scored.where("true_label = 'normal'")).isEmpty()


def test_best_detector_is_primary_with_ties_broken_by_order(scored):
    models = {"reversed": "opposite", "first": "score", "twin": "score"}
    report_df = evaluation.compare_detectors(
        scored.withColumn("opposite", -F.col("score")), models
    )
    assert [row.model for row in report_df.collect() if row.is_primary] == ["first"] * 4


def test_queue_confusion_matrix_covers_every_session(scored, ranked):
    true_positives = len(attacks(ranked[:10]))
    n_attacks = len(attacks(ranked))
    assert sorted(
        evaluation.queue_confusion_counts(AlertQueue.cut(scored)).collect()
    ) == [
        (0, 0, 990 - n_attacks + true_positives),
        (0, 1, 10 - true_positives),
        (1, 0, n_attacks - true_positives),
        (1, 1, true_positives),
    ]


def test_classification_reports_include_classes_without_true_positives(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")]
    predictions_df = spark.createDataFrame(
        pairs, "true_label string, predicted_type string"
    )
    assert sorted(evaluation.build_classification_report(predictions_df).collect()) == [
        ("a", 0.667, 0.667, 0.667, 3),
        ("accuracy", 0.5, 0.5, 0.5, 4),
        ("b", 0, 0, 0, 1),
        ("c", 0, 0, 0, 0),
        ("macro avg", 0.222, 0.222, 0.222, 4),
        ("weighted avg", 0.5, 0.5, 0.5, 4),
    ]
    assert sorted(evaluation.confusion_counts(predictions_df).collect()) == [
        (label, predicted, pairs.count((label, predicted)))
        for label in "abc"
        for predicted in "abc"
    ]


def test_estimated_thresholds_meet_budgets_within_tolerance(spark):
    scores_df = spark.range(200_000).select(F.sin("id").alias("score"))
    rows = sorted(estimate_thresholds(scores_df).collect())
    assert [row.target_alerts for row in rows] == [1000, 2000, 4000, 10_000]
    assert all(abs(row.alerts - row.target_alerts) <= 100 for row in rows)
