"""Two separate feature views of a document: text content and page metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.llm.batches import matrix_to_binary, binary_to_matrix, text_udf
from loginlens.llm.text_signals import compute_text_signals
from loginlens.llm.words import Words

_RATIOS = (
    ("n_symbols", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_function_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_words", "word_chars"),
)
# Content features are quantised to int8. Ratios are thermometer-encoded (one indicator for each
# threshold exceeded), which lets a linear model learn an arbitrary response curve.
_BYTE_SCALE = 127
_RATIO_STEPS = np.arange(8, _BYTE_SCALE, 10)


@dataclass(frozen=True)
class FeatureViews:
    """Feature extraction for the content and metadata views.

    The content view holds a hashed bag of words and style ratios. The metadata view hashes the
    ``categories`` values and the log-binned ``quantities``, line count and mean line length. It
    uses no word features.
    """

    categories: Sequence[str] = ("source", "lang")
    quantities: Sequence[str] = ("n_chars",)
    word_buckets: int = 256
    metadata_buckets: int = 256

    def describe(self) -> list[Column]:
        """Build the compact ``content`` and ``metadata`` feature columns."""
        text = F.coalesce("text", F.lit(""))
        n_lines = F.regexp_count(text, F.lit("\n")) + 1
        sizes = [*map(F.col, self.quantities), n_lines, F.octet_length(text) / n_lines]
        features = [
            *map(F.col, self.categories),
            *(F.floor(2 * F.log2(size)) for size in sizes),
        ]
        buckets = [
            F.pmod(F.hash(F.lit(index), feature), F.lit(self.metadata_buckets))
            for index, feature in enumerate(features)
        ]
        content = text_udf(lambda: self._encode_content, "binary")("text")
        return [content.alias("content"), F.array(*buckets).alias("metadata")]

    def matrices(
        self, content: pa.Array, metadata: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both feature matrices, with one row per document and a leading bias column."""
        n_rows = len(content)
        ratios, words = np.hsplit(binary_to_matrix(content, np.int8), [len(_RATIOS)])
        ratio_indicators = (ratios[:, :, None] > _RATIO_STEPS).reshape(n_rows, -1)
        multi_hot = np.zeros((n_rows, self.metadata_buckets))
        np.put_along_axis(
            multi_hot, metadata.flatten().to_numpy().reshape(n_rows, -1), 1, axis=1
        )
        bias = np.ones((n_rows, 1))
        # Dividing by a power of two keeps sums exact, regardless of task completion order.
        return np.hstack([bias, ratio_indicators, words / 128]), np.hstack(
            [bias, multi_hot]
        )

    @property
    def widths(self) -> tuple[int, int]:
        """The number of model inputs in each view."""
        return (
            1 + len(_RATIOS) * len(_RATIO_STEPS) + self.word_buckets,
            1 + self.metadata_buckets,
        )

    def _encode_content(self, texts: pa.StringArray) -> pa.Array:
        words = Words(texts)
        signals = compute_text_signals(texts, words)
        ratios = [
            signals[numer] / np.maximum(signals[denom], 1) for numer, denom in _RATIOS
        ]

        hashes = words.hashes().view(np.int64)
        flat_indices = words.owners * self.word_buckets + hashes % self.word_buckets
        bag_of_words = np.bincount(
            flat_indices, np.sign(hashes), len(texts) * self.word_buckets
        )
        bag_of_words = (np.sign(bag_of_words) * np.sqrt(np.abs(bag_of_words))).reshape(
            len(texts), -1
        )
        bag_of_words /= np.maximum(
            np.linalg.norm(bag_of_words, axis=1, keepdims=True), 1
        )
        features = np.column_stack([*np.sqrt(np.minimum(ratios, 1)), bag_of_words])
        return matrix_to_binary(np.rint(features * _BYTE_SCALE).astype(np.int8))
