"""The alert queue: the top-scoring fraction of sessions, ranked and assigned a severity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.clock import to_calendar_date
from loginlens.functions.display import (
    SEVERITY_THRESHOLDS,
    round_risk_score,
    format_percent,
    severity,
    format_timestamp,
)
from loginlens.functions.labels import is_anomalous
from loginlens.functions.numbers import precision_recall_f1
from loginlens.operators.sequences import with_position
from loginlens.runtime import prepare_lookup_table

# A budget is the fraction of all sessions that analysts have the capacity to review.
Budget = float | Fraction
DEFAULT_BUDGET = 0.01
COMPARED_BUDGETS = (0.005, 0.01, 0.02, 0.05)

# Analysts may choose any budget between these percentages.
MIN_BUDGET_PCT = 0.1
MAX_BUDGET_PCT = 10.0

# Alerts with a displayed risk score at or above this threshold need further review.
REVIEW_THRESHOLD = 0.75

_SKETCH_ACCURACY = 10_000


def percent_to_budget(budget_pct: float) -> Fraction:
    """Convert a percentage to an exact budget fraction."""
    return Fraction(str(budget_pct)) / 100


def validate_budget(budget_pct: float) -> None:
    """Raise ``ValueError`` if the budget percentage is outside the allowed range."""
    if not MIN_BUDGET_PCT <= budget_pct <= MAX_BUDGET_PCT:
        raise ValueError(
            f"The budget must be from {MIN_BUDGET_PCT} to {MAX_BUDGET_PCT} percent."
        )


def compute_alert_limit(n_sessions: int, budget: Budget) -> int:
    """Return the number of alerts a budget allows, at least one if there are any sessions.

    Uses exact fractions to avoid off-by-one errors from floating-point rounding.
    """
    return min(n_sessions, max(1, int(n_sessions * Fraction(str(budget)))))


@dataclass(frozen=True)
class AlertQueue:
    """The top-ranked alerts from ``evaluated`` scored sessions containing ``anomalies`` attacks.

    ``alerts`` holds the sessions within ``budget``, with a 1-based ``alert_rank``. The queue for
    any smaller budget is a prefix of this one and needs no re-ranking.
    """

    alerts: DataFrame
    budget: Budget
    evaluated: int
    anomalies: int

    @classmethod
    def cut(cls, scored: DataFrame, budget: Budget = DEFAULT_BUDGET) -> AlertQueue:
        """Select the top sessions within ``budget`` by descending ``score``, then ascending ID.

        A fraction of the log is too many rows for ``limit``. A quantile sketch gives a guaranteed
        lower bound on the last alert's score, and only sessions at or above it are ranked,
        exactly and in parallel. ``true_label`` is null for unlabeled sessions.
        """
        quantile = max(0.0, 1 - float(budget) - 2 / _SKETCH_ACCURACY)
        totals = scored.agg(
            F.count("*").alias("evaluated"),
            F.count_if(is_anomalous("true_label")).alias("anomalies"),
            F.percentile_approx("score", quantile, _SKETCH_ACCURACY).alias("floor"),
        ).first()
        candidates = scored.where(F.col("score") >= F.lit(totals.floor))
        ranked = with_position(
            candidates.withColumn("negated_score", -F.col("score")),
            key=None,
            order=("negated_score", "session_id"),
            name="alert_rank",
            first=1,
        )
        alerts = ranked.drop("negated_score").where(
            F.col("alert_rank") <= compute_alert_limit(totals.evaluated, budget)
        )
        return cls(alerts, budget, totals.evaluated, totals.anomalies)

    def size(self, budget: Budget) -> int:
        """Return the alert count for ``budget``, which must not exceed the queue's budget."""
        if Fraction(str(budget)) > Fraction(str(self.budget)):
            raise ValueError(
                f"The queue was cut at a budget of {self.budget}, below {budget}."
            )
        return compute_alert_limit(self.evaluated, budget)

    def at(self, budget: Budget) -> DataFrame:
        """Return the alerts for ``budget``, which must not exceed the queue's budget."""
        return self.alerts.where(F.col("alert_rank") <= self.size(budget))

    def quality(
        self, budgets: Sequence[Budget], review_threshold: float = REVIEW_THRESHOLD
    ) -> DataFrame:
        """Compute detection metrics and alert counts by severity, with one row per ``budget``.

        Alerts are counted once, in rank buckets between consecutive budgets, and the buckets are
        summed. ``fp_rate`` is false positives divided by alerts, not by normal sessions.
        """
        if not 0 <= review_threshold <= 1:
            raise ValueError("The review threshold must be from 0 to 1.")
        budgets = sorted(budgets)
        alert_limits = [self.size(budget) for budget in budgets]
        risk = round_risk_score(F.col("score"))
        count_conditions = {
            "n_alerts": F.lit(True),
            "caught": is_anomalous("true_label"),
            **{
                f"n_{name.lower()}": severity(risk) == name
                for name in SEVERITY_THRESHOLDS
            },
            "n_review": risk >= review_threshold,
        }
        rank = F.col("alert_rank")
        bucket = F.coalesce(
            *(F.when(rank <= limit, index) for index, limit in enumerate(alert_limits))
        )
        matching_budgets = F.slice(
            F.lit(list(map(float, budgets))), F.col("band") + 1, len(budgets)
        )
        return (
            self.alerts.groupBy(bucket.alias("band"))
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
            .withColumn("budget", F.explode(matching_budgets))
            .groupBy("budget")
            .agg(
                F.lit(self.evaluated).cast("long").alias("evaluated"),
                F.lit(self.anomalies).cast("long").alias("anomalies"),
                *(F.sum(name).alias(name) for name in count_conditions),
            )
            .withColumns(precision_recall_f1("caught", "n_alerts", "anomalies"))
            .withColumn("fp_rate", 1 - F.col("precision"))
        )


def alert_limit_column(n_sessions: Column, budget_pct: Column) -> Column:
    """Build the column equivalent of :func:`compute_alert_limit` using exact decimal arithmetic."""
    raw_limit = F.floor(n_sessions * budget_pct.cast("decimal(12,9)") / 100).cast(
        "long"
    )
    return F.least(n_sessions, F.greatest(raw_limit, F.lit(1)))


def build_daily_queues(scored: DataFrame, budget_pct: float) -> DataFrame:
    """Build one queue per calendar ``day``, with ``day_sessions`` and a 1-based ``alert_rank``.

    As in :meth:`AlertQueue.cut`, a quantile sketch per day avoids ranking most of the sessions.
    """
    with_day = scored.withColumn("day", to_calendar_date())
    quantile = max(0.0, 1 - budget_pct / 100 - 2 / _SKETCH_ACCURACY)
    daily_stats = with_day.groupBy("day").agg(
        F.count("*").alias("day_sessions"),
        F.percentile_approx("score", quantile, _SKETCH_ACCURACY).alias("floor"),
    )
    candidates = with_day.join(prepare_lookup_table(daily_stats), "day").where(
        F.col("score") >= F.col("floor")
    )
    ranked = with_position(
        candidates.withColumn("negated_score", -F.col("score")),
        key="day",
        order=("negated_score", "session_id"),
        name="alert_rank",
        first=1,
    )
    alert_limit = alert_limit_column(F.col("day_sessions"), F.lit(budget_pct))
    return ranked.where(F.col("alert_rank") <= alert_limit).drop(
        "negated_score", "floor"
    )


def compute_review_counts(
    scored: DataFrame, views: DataFrame, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Count the sessions at or above each threshold, overall and in each analyst view's queue.

    A queue is a prefix of the ranking, so one scan yields all counts without ranking any rows.
    """
    risk_pct = round_risk_score(F.col("score")).cast("decimal(4,3)") * 100
    n_sessions, *threshold_counts = scored.agg(
        F.count("*"),
        *(F.count_if(risk_pct >= threshold) for threshold in thresholds_pct),
    ).first()
    threshold_structs = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            F.lit(count).cast("long").alias("n_meeting"),
        )
        for pct, count in zip(thresholds_pct, threshold_counts)
    ]
    n_alerts = alert_limit_column(F.lit(n_sessions).cast("long"), F.col("budget_pct"))
    return views.select(
        "view_id", n_alerts.alias("n_alerts"), F.inline(F.array(*threshold_structs))
    ).select(
        "view_id",
        "threshold_pct",
        "n_alerts",
        F.least("n_alerts", "n_meeting").alias("n_review"),
        "n_meeting",
    )


def with_display_columns(alerts: DataFrame) -> DataFrame:
    """Add display columns for each alert's risk score, severity and timestamp."""
    risk = F.col("risk_score")
    return alerts.withColumn(
        "risk_score", round_risk_score(F.col("score"))
    ).withColumns(
        {
            "severity": severity(risk),
            "confidence": format_percent(risk),
            "risk_display": format_percent(risk),
            "timestamp_display": format_timestamp(),
        }
    )


def get_false_positives(alerts: DataFrame) -> DataFrame:
    """Return the alerts labeled normal, with their queue rank, predicted type and severity."""
    return alerts.where(~is_anomalous("true_label")).select(
        "session_id",
        "alert_rank",
        "entity_id",
        "ts",
        "predicted_type",
        "risk_score",
        "severity",
    )


def compute_kpis_by_budget(
    scored: DataFrame, raw_log: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute the dashboard KPIs for every budget that an analyst can choose."""
    step = percent_to_budget(MIN_BUDGET_PCT)
    max_budget = percent_to_budget(MAX_BUDGET_PCT)
    budgets = [step * multiple for multiple in range(1, max_budget // step + 1)]
    return (
        AlertQueue.cut(scored, max_budget)
        .quality(budgets, review_threshold)
        .select(
            F.round(F.col("budget") * 1000).cast("int").alias("budget_permille"),
            F.lit(raw_log.count()).cast("long").alias("raw_rows"),
            "evaluated",
            F.col("anomalies").alias("known_threats"),
            "n_alerts",
            "precision",
            "recall",
            "fp_rate",
            *(f"n_{name.lower()}" for name in SEVERITY_THRESHOLDS),
            "n_review",
        )
    )


def estimate_thresholds(
    scored: DataFrame, budgets: Sequence[float] = COMPARED_BUDGETS
) -> DataFrame:
    """Return each budget's approximate ``score`` threshold and the exact count at or above it.

    Used to choose a fixed threshold for live alerting. Requires two scans and no sort.
    """
    quantiles = [1 - budget for budget in budgets]
    n_sessions, thresholds = scored.agg(
        F.count("*"), F.percentile_approx("score", quantiles, _SKETCH_ACCURACY)
    ).first()
    budget_structs = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(compute_alert_limit(n_sessions, budget))
            .cast("long")
            .alias("target_alerts"),
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col("score") >= threshold).alias("alerts"),
        )
        for budget, threshold in zip(budgets, thresholds or [0.0] * len(budgets))
    ]
    return (
        scored.agg(F.array(*budget_structs).alias("rows"))
        .select(F.inline("rows"))
        .where(F.col("target_alerts") > 0)
    )
