"""Tests that labels are joined to sessions on the executors, without a broadcast."""

from loginlens.sources.tables import with_labels


def test_neither_scores_nor_labels_are_broadcast(spark, capsys):
    scores = spark.range(50).selectExpr(
        "string(id) AS session_id", "id / 50 AS risk_score"
    )
    labels = spark.range(60).selectExpr(
        "string(id % 40) AS session_id", "'normal' AS label"
    )
    labelled = with_labels(scores, labels)
    assert len(labelled.collect()) == 40
    labelled.explain()
    assert "Broadcast" not in capsys.readouterr().out
