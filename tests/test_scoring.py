"""Tests that rank-based, blockwise scoring matches a plain tree traversal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginlens.models.arrays import apply_per_block
from loginlens.models.trees import Trees


@pytest.mark.parametrize("depth", [1, 5, 9])
def test_predictions_match_tree_traversal_with_ties_and_non_finite_values(depth):
    rng = np.random.default_rng(depth)
    trees = Trees.unsplit(6, depth)
    trees.feature[:] = rng.integers(3, size=trees.feature.shape)
    split_mask = rng.random(trees.threshold.shape) < 0.8
    trees.threshold[split_mask] = rng.normal(size=split_mask.sum()).round(2)
    trees.value[:] = rng.normal(size=trees.value.shape)
    columns = rng.normal(size=(4, 500)).round(2)
    columns[:, :50] = rng.choice([np.nan, np.inf, -np.inf, -0.0], (4, 50))
    expected = sum(
        trees.value[tree, trees.descend(tree, columns, depth)] for tree in range(6)
    )
    assert np.array_equal(trees.predict(columns.T)[0], expected)
    assert trees.predict(columns.T[:0]).shape == (1, 0)


def test_apply_per_block_concatenates_batches_and_preserves_row_alignment(spark):
    point = F.array(F.col("id").cast("double"))
    result_df = spark.range(25_000, numPartitions=1).select(
        (
            apply_per_block(lambda points: points[:, 0], point, "double") == F.col("id")
        ).alias("is_own"),
        apply_per_block(
            lambda points: np.full(len(points), len(points)), point, "long"
        ).alias("size"),
    )
    assert result_df.distinct().collect() == [(True, 25_000)]
