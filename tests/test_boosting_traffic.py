"""Tests that the data collected to the driver during training is independent of task count."""

import pickle

from pyspark import RDD

from loginlens.models import boosting
from loginlens.models.boosting import BoostingConfig, fit_boosted_trees


def test_distributed_training_collects_only_splits_and_matches_single_task(
    spark, monkeypatch
):
    examples = spark.range(3000).selectExpr(
        "array(sin(id), cos(id * 7)) AS point",
        "int(1.5 + sin(id)) AS target",
        "1d AS weight",
    )
    config = BoostingConfig(iterations=2, depth=3)
    result_sizes = []
    original_collect = RDD.collect
    single_task_trees = fit_boosted_trees(examples, 3, config)

    def collect_spy(rdd):
        result = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    monkeypatch.setattr(boosting, "_MAX_TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "_HISTOGRAMS_PER_SUM", 3)
    assert (
        fit_boosted_trees(examples, 3, config).to_document()
        == single_task_trees.to_document()
    )
    assert 0 < max(result_sizes) < 4000
