"""Save and load models as JSON, which is lossless, human-readable and executes no code on load."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from loginlens.models.inputs import Scaler
from loginlens.models.trees import Trees
from loginlens.sources.documents import read_document, write_document


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble with the feature order and scaling used to train it."""

    scaler: Scaler
    trees: Trees

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including any subclass fields."""
        serialized_fields = {
            "scaler": self.scaler.to_document(),
            "trees": self.trees.to_document(),
        }
        write_document(spark, path, {**vars(self), **serialized_fields})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        document = read_document(spark, path)
        if document is None:
            raise FileNotFoundError(f"There is no complete model at {path}")
        scaler = Scaler.from_document(document.pop("scaler"))
        return cls(scaler, Trees.from_document(document.pop("trees")), **document)
