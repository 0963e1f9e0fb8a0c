"""Model input preparation: feature encoding, train/test splits, scaling and class weights."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions.labels import is_anomalous
from loginlens.functions.numbers import seeded_hash
from loginlens.functions.phrases import TYPE_FLAG_PREFIX
from loginlens.operators.sequences import with_position
from loginlens.runtime import prepare_lookup_table
from loginlens.sources.schemas import ENTITY_TYPES, FEATURE_SCHEMA, SchemaError

SEED = 42
MODEL_FEATURES = (
    *FEATURE_SCHEMA.names,
    *(TYPE_FLAG_PREFIX + kind for kind in ENTITY_TYPES),
)

# One in every N sessions is held out for testing the detectors and the attack classifier.
DETECTOR_HOLD_OUT = 5
CLASSIFIER_HOLD_OUT = 4

TRAIN, TEST = "train", "test"


def with_raw_values(
    df: DataFrame, feature_names: tuple[str, ...] = MODEL_FEATURES
) -> DataFrame:
    """Assemble ``raw_values`` in order, filling nulls with 0 and one-hot encoding entity types."""
    values = []
    for name in feature_names:
        is_flag = name.startswith(TYPE_FLAG_PREFIX)
        source = "entity_type" if is_flag else name
        if source not in df.columns:
            raise SchemaError(f"The model input {name} needs the column {source}")
        value = (
            F.col(source) == name.removeprefix(TYPE_FLAG_PREFIX)
            if is_flag
            else F.col(source)
        )
        values.append(F.coalesce(value.cast("double"), F.lit(0.0)))
    return df.withColumn("raw_values", F.array(*values))


def with_split(
    df: DataFrame, stratum: str, test_every: int, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split``: one in ``test_every`` rows per stratum, rounded up, is 'test'.

    Each stratum is ordered by a hash of the session id and assigned round-robin, so the split
    depends only on the seed and the set of sessions.
    """
    hashed = df.withColumn(
        "draw", seeded_hash(f"split by {stratum}", seed, "session_id")
    )
    ranked = with_position(hashed, stratum, ("draw", "session_id"), "turn")
    split = F.when(F.col("turn") % test_every == 0, TEST).otherwise(TRAIN)
    return ranked.select(*df.columns, split.alias("split"))


def with_detector_split(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``is_anomaly`` and a ``split`` stratified by it."""
    flagged = labelled.withColumn("is_anomaly", is_anomalous().cast("int"))
    return with_split(flagged, "is_anomaly", DETECTOR_HOLD_OUT, seed)


def with_classifier_split(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Filter to anomalous sessions and add a ``split`` stratified by attack type."""
    return with_split(
        labelled.where(is_anomalous()), "label", CLASSIFIER_HOLD_OUT, seed
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Index the labels alphabetically and add balanced class weights.

    The unpartitioned windows only process one row per label.
    """
    class_size = F.col("class_rows")
    global_window = Window.partitionBy()
    class_weights = (
        df.groupBy("label")
        .agg(F.count("*").alias("class_rows"))
        .select(
            "label",
            (F.row_number().over(Window.orderBy("label")) - 1).alias("class_index"),
            class_size,
            (F.avg(class_size).over(global_window) / class_size).alias("weight"),
        )
    )
    return df.join(prepare_lookup_table(class_weights), "label").select(
        *df.columns, "class_index", "class_rows", "weight"
    )


def count_training_rows(train_df: DataFrame) -> int:
    """Return the number of training rows, raising ``ValueError`` if there are none."""
    n_rows = train_df.count()
    if n_rows == 0:
        raise ValueError("There are no sessions to train on.")
    return n_rows


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the feature order and the training means and standard deviations."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scaler:
        """Compute statistics of ``raw_values`` in one pass. Constant features scale to exactly 0."""
        feature_cols = [
            F.col("raw_values")[index] for index in range(len(MODEL_FEATURES))
        ]

        def mean_expr(value: Column) -> Column:
            return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
                F.avg(value)
            )

        def stddev_expr(value: Column) -> Column:
            return F.when(F.min(value) < F.max(value), F.stddev_pop(value))

        means, deviations = train_df.agg(
            F.array(*map(mean_expr, feature_cols)),
            F.array(*map(stddev_expr, feature_cols)),
        ).first()
        return cls(
            MODEL_FEATURES,
            tuple(mean or 0.0 for mean in means),
            tuple(deviation or 1.0 for deviation in deviations),
        )

    def scaled(self) -> Column:
        """Return the standardized ``raw_values`` as an array column."""
        raw = F.col("raw_values")
        statistics = enumerate(zip(self.means, self.deviations))
        return F.array(
            *((raw[i] - mean) / deviation for i, (mean, deviation) in statistics)
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the scaler to a dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Scaler:
        """Deserialize a scaler, raising ``SchemaError`` if it does not match ``MODEL_FEATURES``."""
        scaler = cls(**{name: tuple(values) for name, values in document.items()})
        if scaler.features != MODEL_FEATURES:
            raise SchemaError(
                f"The saved model expects {scaler.features}, not {MODEL_FEATURES}"
            )
        return scaler
