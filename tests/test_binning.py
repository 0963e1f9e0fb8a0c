"""Tests that bin edges stay exact when values are shuffled in runs rather than individually."""

import numpy as np

from loginlens.models import binning
from loginlens.runtime import staged


def compute_reference_edges(column, weights, max_bins):
    values, inverse = np.unique(
        column.astype(np.float32).astype(float), return_inverse=True
    )
    value_weights = np.bincount(inverse, weights)
    bins = np.arange(len(values))
    if len(values) > max_bins:
        weighted_ranks = (
            value_weights.cumsum() - value_weights / 2
        ) / value_weights.sum()
        bins = np.floor(max_bins * (bins / len(values) + weighted_ranks) / 2)
    return ((values[:-1] + values[1:]) / 2)[np.diff(bins) > 0]


def test_edges_are_exact_when_runs_span_tasks_and_batches(spark, monkeypatch):
    rng = np.random.default_rng(0)
    num_rows = 3000
    staged_dfs = []
    columns = [
        rng.uniform(-1.1, -1, num_rows),
        rng.uniform(500, 501, num_rows).round(3),
        rng.choice([-2.0, -0.0, 0.0, 1e-30, 7.0], num_rows),
    ]
    weights = rng.integers(1, 50, num_rows).astype(float)
    small_batch_spark = spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    examples = small_batch_spark.createDataFrame(
        zip(np.transpose(columns).tolist(), weights.tolist()),
        "point array<double>, weight double",
    )
    monkeypatch.setattr(
        binning, "staged", lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1]
    )
    for edges, column in zip(
        binning.compute_bin_edges(examples, 16), columns, strict=True
    ):
        assert np.array_equal(edges, compute_reference_edges(column, weights, 16))
    assert sum(df.count() for df in staged_dfs) < 50
