"""Supervised and unsupervised intrusion detectors. Both need ``raw_values`` to fit and score."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.models.arrays import apply_per_batch, apply_per_block
from loginlens.models.attribution import base_value, shapley_values
from loginlens.models.boosting import BoostingConfig, fit_boosted_trees
from loginlens.models.inputs import SEED, Scaler
from loginlens.models.isolation import FOREST_TREES, grow_forest, isolation_scores
from loginlens.models.oversampling import union_synthetic_rows, synthetic_anomalies
from loginlens.models.storage import TreeModel

# Fraction of training sessions that the isolation forest gives a positive anomaly score.
CONTAMINATION = 0.02


@dataclass(frozen=True)
class BoostedDetector(TreeModel):
    """Supervised detector that predicts attack probability with gradient-boosted trees."""

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: BoostingConfig = BoostingConfig(),
        seed: int = SEED,
    ) -> BoostedDetector:
        """Standardize the features, balance ``is_anomaly`` with SMOTE, and fit the trees."""
        scaler = Scaler.fit(train_df)
        points = train_df.select(
            "session_id", "is_anomaly", scaler.scaled().alias("point")
        )
        examples = union_synthetic_rows(
            points, synthetic_anomalies(points, seed)
        ).select(
            "point", F.col("is_anomaly").alias("target"), F.lit(1.0).alias("weight")
        )
        return cls(scaler, fit_boosted_trees(examples, 1, settings))

    def log_odds(self) -> Column:
        """Return the log-odds that the session is an attack."""
        trees = self.trees
        return apply_per_block(
            lambda points: trees.predict(points)[0], self.scaler.scaled(), "double"
        )

    def risk(self) -> Column:
        """Return the probability that the session is an attack."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def contributions(self) -> Column:
        """Return the exact Shapley values for the log-odds, in feature order."""
        return apply_per_batch(
            partial(shapley_values, self.trees), self.scaler.scaled(), "array<double>"
        )

    @property
    def base_log_odds(self) -> float:
        """The baseline log-odds to which the feature contributions are added."""
        return base_value(self.trees)


@dataclass(frozen=True)
class ForestDetector(TreeModel):
    """Unsupervised isolation forest detector, with ``offset`` as its anomaly threshold."""

    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        trees: int = FOREST_TREES,
        seed: int = SEED,
        contamination: float = CONTAMINATION,
    ) -> ForestDetector:
        """Fit the forest without labels and calibrate the offset on the same rows."""
        scaler = Scaler.fit(train_df)
        points = train_df.select("session_id", scaler.scaled().alias("point"))
        forest = cls(scaler, grow_forest(points, trees, seed))
        scores = train_df.select(forest.isolation().alias("isolation"))
        (offset,) = scores.agg(
            F.percentile_approx("isolation", 1 - contamination)
        ).first()
        return cls(scaler, forest.trees, offset)

    def isolation(self) -> Column:
        """Return the isolation score in (0, 1], where higher is more anomalous."""
        return apply_per_block(
            partial(isolation_scores, self.trees), self.scaler.scaled(), "double"
        )

    def anomaly_score(self) -> Column:
        """Return the isolation score minus the offset. Positive values indicate anomalies."""
        return self.isolation() - self.offset
