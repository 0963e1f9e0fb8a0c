"""Stub models with no tree splits, for tests that check query plans rather than scores."""

from loginlens.models.detectors import BoostedDetector
from loginlens.models.inputs import MODEL_FEATURES, Scaler
from loginlens.models.trees import Trees

_IDENTITY_SCALER = Scaler(
    MODEL_FEATURES, (0.0,) * len(MODEL_FEATURES), (1.0,) * len(MODEL_FEATURES)
)

CONSTANT_DETECTOR = BoostedDetector(_IDENTITY_SCALER, Trees.unsplit(1, 1))
