"""Evaluation metrics for the detectors and the attack classifier against ground-truth labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions.clock import to_calendar_date
from loginlens.functions.labels import is_anomalous
from loginlens.functions.numbers import precision_recall_f1, safe_divide, fast_round
from loginlens.operators.queue import (
    COMPARED_BUDGETS,
    DEFAULT_BUDGET,
    AlertQueue,
    build_daily_queues,
)
from loginlens.operators.sequences import RunningAggregate, Sequences, union_by_name
from loginlens.runtime import materialize, run_concurrently, staged

QUALITY_METRICS = ("precision", "recall", "f1")


def compare_detectors(
    scored: DataFrame,
    score_cols: Mapping[str, str],
    budgets: Sequence[float] = COMPARED_BUDGETS,
) -> DataFrame:
    """Compute alert queue metrics per model and budget. ``score_cols`` maps models to columns.

    ``is_primary`` marks the model with the best F1 at the default budget; ties go to the first.
    The unpartitioned window that selects it runs over only one row per model and budget.
    """
    budgets = sorted({*budgets, DEFAULT_BUDGET})

    def evaluate_model(model: str) -> DataFrame:
        scores = scored.select(
            "session_id", "true_label", F.col(score_cols[model]).alias("score")
        )
        report = AlertQueue.cut(scores, budgets[-1]).quality(budgets)
        return report.withColumn("model", F.lit(model))

    reports = run_concurrently(
        scored.sparkSession, *(partial(evaluate_model, model) for model in score_cols)
    )
    ranking_key = F.when(
        F.col("budget") == DEFAULT_BUDGET,
        F.struct("f1", -F.array_position(F.lit(list(score_cols)), F.col("model"))),
    )
    primary_model = F.max_by("model", ranking_key).over(Window.partitionBy())
    return union_by_name(reports).select(
        "model",
        "budget",
        "evaluated",
        "anomalies",
        "n_alerts",
        "caught",
        *QUALITY_METRICS,
        (F.col("model") == primary_model).alias("is_primary"),
    )


def compute_daily_metrics(
    scored: DataFrame, score_cols: Mapping[str, str], budget_pct: float
) -> DataFrame:
    """Compute detection metrics and correct classification counts for each model's daily queues.

    ``score_cols`` maps models to columns. ``scored`` also needs ``true_label`` and
    ``predicted_type``.
    """
    is_attack = is_anomalous("true_label")

    def build_alerts(model: str) -> DataFrame:
        score = F.col(score_cols[model]).alias("score")
        scores = scored.select(
            "session_id", "ts", "true_label", "predicted_type", score
        )
        return build_daily_queues(scores, budget_pct).withColumn("model", F.lit(model))

    alerts = union_by_name(map(build_alerts, score_cols))
    daily_totals = scored.groupBy(to_calendar_date().alias("day")).agg(
        F.count("*").alias("evaluated"), F.count_if(is_attack).alias("anomalies")
    )
    alert_counts = alerts.groupBy("day", "model").agg(
        F.count("*").alias("n_alerts"),
        F.count_if(is_attack).alias("caught"),
        F.count_if(F.col("predicted_type") == F.col("true_label")).alias("typed_right"),
    )
    return (
        alert_counts.join(daily_totals, "day")
        .select(
            "day",
            "model",
            "evaluated",
            "anomalies",
            "n_alerts",
            "caught",
            "typed_right",
        )
        .withColumns(precision_recall_f1("caught", "n_alerts", "anomalies"))
    )


def queue_confusion_counts(queue: AlertQueue) -> DataFrame:
    """Return the binary confusion matrix of the alert queue, one row per cell."""
    true_positives = F.count_if(is_anomalous("true_label"))
    false_positives = F.count("*") - true_positives
    cells = {
        (0, 0): queue.evaluated - queue.anomalies - false_positives,
        (0, 1): false_positives,
        (1, 0): queue.anomalies - true_positives,
        (1, 1): true_positives,
    }
    rows = [
        F.struct(
            F.lit(actual).alias("actual_anomaly"),
            F.lit(in_queue).alias("in_queue"),
            count.alias("sessions"),
        )
        for (actual, in_queue), count in cells.items()
    ]
    return queue.alerts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def label_distribution(scored: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count scored sessions and alerts per label, ranking the rarest label first.

    The unpartitioned window runs over only one row per label.
    """
    label = F.col("true_label").alias("label")
    session_counts = scored.groupBy(label).agg(F.count("*").alias("sessions"))
    alert_counts = alerts.groupBy(label).agg(F.count("*").alias("alerts"))
    return (
        session_counts.join(alert_counts, "label", "left")
        .fillna(0, ["alerts"])
        .select(
            "label",
            F.row_number().over(Window.orderBy("sessions", "label")).alias("position"),
            "sessions",
            "alerts",
            (F.col("alerts") / F.col("sessions")).alias("alert_share"),
        )
    )


def _aggregate_by_score(scored: DataFrame, group_col: str | None) -> DataFrame:
    """Count the sessions of each class at and above each distinct score.

    ``pairs_won`` counts the pairs in which an attack outscores a normal session with this score,
    with ties counted as half. Its sum divided by the number of attack/normal pairs is the ROC AUC.
    """
    is_attack = is_anomalous("true_label")
    score_counts = staged(
        scored.groupBy(*filter(None, [group_col]), "score")
        .agg(
            F.count_if(is_attack).alias("anomalies"),
            F.count_if(~is_attack).alias("normals"),
        )
        .withColumn("negated_score", -F.col("score"))
    )
    ranked = Sequences(score_counts, group_col, ["negated_score"]).with_running(
        levels_above=RunningAggregate("sum", F.lit(1)),
        anomalies_above=RunningAggregate("sum", F.col("anomalies")),
        normals_above=RunningAggregate("sum", F.col("normals")),
    )
    return ranked.withColumn(
        "pairs_won",
        F.col("normals") * (F.col("anomalies_above") + F.col("anomalies") / 2),
    )


def _aggregate_auc(score_counts: DataFrame, *group_cols: str) -> DataFrame:
    anomalies, normals = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("anomalies", "normals")
    )
    return score_counts.groupBy(*group_cols).agg(
        anomalies.alias("anomalies"),
        normals.alias("normals"),
        F.try_divide(F.sum("pairs_won"), anomalies.cast("double") * normals).alias(
            "auc"
        ),
    )


def compute_roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC curve, one point per distinct score. Empty if a class is missing."""
    score_counts = materialize(_aggregate_by_score(scored, None))
    totals = _aggregate_auc(score_counts).first()
    points = score_counts.select(
        (F.col("levels_above") + 1).alias("point_no"),
        F.col("score").alias("threshold"),
        (F.col("anomalies_above") + F.col("anomalies")).alias("true_positives"),
        (F.col("normals_above") + F.col("normals")).alias("false_positives"),
    )
    origin = scored.sparkSession.range(1).select("id", F.lit(None), "id", "id")
    return (
        points.union(origin)
        .withColumn("tpr", safe_divide(F.col("true_positives"), totals.anomalies))
        .withColumn("fpr", safe_divide(F.col("false_positives"), totals.normals))
        .withColumn("auc", F.lit(totals.auc).cast("double"))
        .where(F.col("auc").isNotNull())
    )


def compute_roc_auc(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each score column, with the column name in ``feature``."""
    scored = df.unpivot("true_label", list(score_cols), "feature", "score")
    names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(score_cols))).alias("feature")
    )
    return _aggregate_auc(
        union_by_name([_aggregate_by_score(scored, "feature"), names_df]), "feature"
    )


def compute_single_feature_auc(
    features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Apply :func:`compute_roc_auc` to labelled feature rows, treating nulls as 0.

    Values are rounded to nine decimals so that floating-point noise does not break ties.
    """
    values = [
        fast_round(F.coalesce(name, F.lit(0)).cast("double"), 9).alias(name)
        for name in feature_cols
    ]
    return compute_roc_auc(
        features.select(F.col("label").alias("true_label"), *values), feature_cols
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count sessions by ``true_label`` and ``predicted_type``, filling missing pairs with zero."""
    label_pair = F.struct("true_label", "predicted_type")
    matrix = (
        predictions.groupBy("true_label", "predicted_type")
        .count()
        .agg(
            F.array_union(
                F.collect_set("true_label"), F.collect_set("predicted_type")
            ).alias("classes"),
            F.map_from_entries(F.collect_list(F.struct(label_pair, "count"))).alias(
                "counts"
            ),
        )
    )
    return (
        matrix.withColumn("true_label", F.explode("classes"))
        .withColumn("predicted_type", F.explode("classes"))
        .select(
            "true_label",
            "predicted_type",
            F.coalesce(F.try_element_at("counts", label_pair), F.lit(0)).alias(
                "sessions"
            ),
        )
    )


def compute_class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute per-class ``support``, ``predicted`` and ``correct`` counts, precision, recall and F1."""
    class_name = F.col("class_name")
    is_actual = F.col("true_label") == class_name
    is_predicted = F.col("predicted_type") == class_name
    conditions = {
        "support": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    pair_classes = F.array_distinct(F.array("true_label", "predicted_type"))
    return (
        predictions.groupBy("true_label", "predicted_type")
        .count()
        .withColumn("class_name", F.explode(pair_classes))
        .groupBy("class_name")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumns(precision_recall_f1("correct", "predicted", "support"))
    )


def round_metrics(report: DataFrame) -> DataFrame:
    """Round precision, recall and F1 to three decimals."""
    return report.withColumns({name: F.bround(name, 3) for name in QUALITY_METRICS})


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Append accuracy, macro average and weighted average rows to :func:`compute_class_metrics`."""
    class_metrics = materialize(compute_class_metrics(predictions))
    support = F.sum("support")
    aggregators = {
        "accuracy": lambda name: safe_divide(F.sum("correct"), support),
        "macro avg": F.avg,
        "weighted avg": lambda name: safe_divide(
            F.sum(F.col(name) * F.col("support")), support
        ),
    }
    report = class_metrics.select("class_name", *QUALITY_METRICS, "support")
    for row_label, agg_fn in aggregators.items():
        summary = class_metrics.agg(
            F.lit(row_label), *map(agg_fn, QUALITY_METRICS), support
        )
        report = report.union(summary)
    return round_metrics(report.where(F.col("support").isNotNull()))
