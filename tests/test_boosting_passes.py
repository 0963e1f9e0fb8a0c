"""Tests that boosting deduplicates identical binned examples and processes them once per pass."""

import numpy as np

from loginlens.models import boosting
from loginlens.models.histograms import gradient_histograms
from loginlens.models.trees import Trees


def test_identical_binned_examples_are_deduplicated(spark):
    examples = spark.range(1000).selectExpr(
        "array(double(id), double(id % 2)) AS point",
        "int(id < 100) AS target",
        "1d AS weight",
    )
    edges = [np.array([499.5]), np.array([0.5])]
    (((bins, targets, _, _), counts),) = boosting._build_binned_blocks(
        examples, edges, 1
    ).collect()
    assert sorted(zip(targets, *bins, counts)) == [
        (0, 0, 0, 200),
        (0, 0, 1, 200),
        (0, 1, 0, 250),
        (0, 1, 1, 250),
        (1, 0, 0, 50),
        (1, 0, 1, 50),
    ]


def test_count_weighted_histograms_match_repeated_rows():
    rng = np.random.default_rng(0)
    active_trees = dict.fromkeys([0, 1], Trees.unsplit(3, 2))
    bins = rng.integers(4, size=(2, 50), dtype=np.uint8)
    margins = rng.normal(size=(3, 50))
    block = bins, rng.integers(3, size=50), rng.uniform(0.1, 9, 50), margins
    counts = rng.integers(1, 200, 50, dtype=np.uint8)
    repeated_block = tuple(array.repeat(counts, axis=-1) for array in block)
    assert np.array_equal(
        gradient_histograms(block, active_trees, [4, 4], counts),
        gradient_histograms(repeated_block, active_trees, [4, 4]),
    )
