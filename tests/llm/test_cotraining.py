"""Tests for the co-trained classifier, evaluated on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginlens.llm import cotraining
from loginlens.llm.cotraining import (
    CoTrainingConfig,
    calibrate,
    co_train,
    describe,
    filter_by_classifier,
    score_quality,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, medium_sample):
    labels = spark.read.parquet(f"{medium_sample}/labels.parquet")
    docs = spark.read.parquet(f"{medium_sample}/documents.parquet")
    scores = score_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert scores.count() == docs.count()
    assert held_out[held_out.quality == 1].kept.mean() >= 0.97
    assert held_out[held_out.quality == 0].kept.mean() <= 0.1
    assert np.mean((held_out.probability - held_out.quality) ** 2) < 0.03


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(cotraining, "_MAX_FAN_IN", 2)
    rng = random.Random(9)

    def generate_symbol_text():
        return " ".join(word + "###" for word in words(rng, 100))

    def generate_spam():
        # Synthetic spam that resembles prose except for its vocabulary.
        spam_words = "buy cheap pills win cash now".split()
        return prose(rng, 80) + " ".join(rng.choices(spam_words, k=40))

    groups = [
        (lambda: prose(rng), "library", 150, 1),
        (generate_symbol_text, "farm", 150, 0),
        (generate_spam, "farm", 300, None),
        (lambda: prose(rng), "library", 300, None),
        (generate_spam, "unknown", 40, None),
        (lambda: prose(rng), "unknown", 40, None),
    ]
    rows = [
        (generate(), source, label)
        for generate, source, n, label in groups
        for _ in range(n)
    ]
    docs = spark.createDataFrame(
        [(i, text, "en", source, None) for i, (text, source, _) in enumerate(rows)],
        DOCUMENT_SCHEMA,
    )
    docs = docs.withColumn("text", F.translate("text", "\n", " "))
    labels = spark.createDataFrame(
        [(i, row[2]) for i, row in enumerate(rows)], LABEL_SCHEMA
    )
    features = describe(docs, labels, CoTrainingConfig().views)

    def compute_unknown_source_accuracy(num_rounds):
        classifier = co_train(
            features, CoTrainingConfig(exchanges=num_rounds, confidence=0.9)
        )
        scores = classifier.probabilities(features.content, features.metadata)
        predictions = features.where("doc_id >= 900").select(
            "doc_id", scores.content_probability
        )
        assert len(classifier.taught) == num_rounds and all(map(all, classifier.taught))
        return np.mean(
            [(p >= 0.5) == (doc_id >= 940) for doc_id, p in predictions.collect()]
        )

    assert compute_unknown_source_accuracy(0) < 0.6
    assert compute_unknown_source_accuracy(1) > 0.9


def test_calibration_recovers_known_intercept_and_slope():
    scores = np.linspace(-2, 2, 401)
    positives = 1000 / (1 + np.exp(-(0.5 + 3 * scores)))
    assert calibrate(np.array([1000 - positives, positives])) == pytest.approx(
        (0.5, 3), abs=0.01
    )
    assert calibrate(np.array([positives, 1000 - positives]))[1] == 0


def test_handles_edge_case_rows_noisy_labels_and_extra_columns(spark):
    rng = random.Random(10)
    texts = [
        *(f(rng) for f in [prose, junk] * 60),
        prose(rng, 100_000),
        *[prose(rng)] * 3,
    ]
    ids = [*range(121), 7000, 7000, None, *range(500, 513)]
    with_metadata = documents(spark, texts + EDGE_CASE_TEXTS, ids)
    no_metadata = spark.createDataFrame(
        [(600, prose(rng), None, None, None)], DOCUMENT_SCHEMA
    )
    docs = with_clashing_columns(with_metadata.union(no_metadata))
    noisy_labels = [(0, 1), (100, 0), (100, 1), (102, None), (None, 0), (9999, 0)]
    labels = spark.createDataFrame(
        [(i, 1 - i % 2) for i in range(100)] + noisy_labels, LABEL_SCHEMA
    )

    scores = score_quality(docs, labels, CoTrainingConfig(exchanges=1)).collect()
    assert len(scores) == docs.count() and all(
        0 <= row.probability <= 1 for row in scores
    )
    retained_ids = {row.doc_id for row in scores if row.kept}
    assert retained_ids - {*range(500, 513)} == {*range(0, 121, 2), 600, 7000, None}
    filtered = filter_by_classifier(docs, labels, CoTrainingConfig(exchanges=1))
    expected = [row for row in docs.collect() if row.doc_id in retained_ids]
    assert to_sorted_tuples(filtered.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_no_labels_retains_all_documents_with_neutral_probability(spark, texts):
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    scores = score_quality(
        documents(spark, texts), labels, CoTrainingConfig(exchanges=1)
    )
    assert scores.select("probability", "kept").collect() == [(0.5, True)] * len(texts)
