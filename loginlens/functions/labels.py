"""Predicates on the ground-truth label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.sources.schemas import NORMAL_LABEL


def is_anomalous(label_col: str = "label") -> Column:
    """Return whether the label indicates an attack."""
    return F.col(label_col) != NORMAL_LABEL
