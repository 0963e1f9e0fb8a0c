"""Test text signals against a pure-Python reference and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loginlens.llm.quality_rules import (
    AGAINST,
    LabelModel,
    expectation_maximisation,
    filter_by_rules,
    evaluate_quality_rules,
)
from loginlens.llm.text_signals import compute_text_signals, text_signals_column
from loginlens.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def plain_signals(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:])),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("aab   \n\n\r#é\u00a0🙂", max_size=60), min_size=1, max_size=5
    )
)
def test_signals_match_reference_implementation(texts):
    actual = compute_text_signals(pa.array(texts), Words(pa.array(texts)))
    for i, expected in enumerate(map(plain_signals, texts)):
        assert {name: actual[name][i] for name in expected} == expected


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.98, 0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((30_000, 8)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    positive_prior, vote_probs = expectation_maximisation(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert positive_prior == pytest.approx(0.7, abs=0.01)
    assert vote_probs[:, 1, 2] / 0.8 == pytest.approx(accuracies, abs=0.02)
    assert vote_probs[:, 0, 0] / 0.8 == pytest.approx(accuracies, abs=0.02)


def test_rejects_low_quality_documents_and_discounts_unreliable_rule(spark):
    rng = random.Random(6)
    repeated_line_texts = [prose(rng) + "\nrefrain" * 5 for _ in range(40)]
    docs_df = documents(
        spark,
        [
            *repeated_line_texts,
            *(generate(rng) for generate in [prose] * 260 + [junk] * 60),
        ],
    )
    rows = sorted(evaluate_quality_rules(docs_df).collect())
    assert [row.kept for row in rows] == [True] * 300 + [False] * 60
    assert sum(AGAINST in row.votes for row in rows[:40]) > 30

    accuracies = LabelModel.fit(
        docs_df.select(text_signals_column("text").alias("signals"))
    ).accuracies
    assert accuracies["repeated_lines"] < 0.8 < 0.95 < accuracies["plain_words"]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(7)
    docs_df = documents(spark, [prose(rng, rng.randint(50, 400)) for _ in range(300)])
    assert filter_by_rules(docs_df).count() == 300


def test_base_check_threshold_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    half_repeated = distinct_words[:75] + distinct_words[:25]
    texts = [
        distinct_words[:49],
        distinct_words[:50],
        half_repeated,
        half_repeated[:50] + half_repeated[51:],
    ]
    rows = sorted(
        evaluate_quality_rules(documents(spark, [*map(" ".join, texts)])).collect()
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_handles_edge_case_long_and_duplicate_rows_with_extra_columns(spark):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 200_000), *[prose(rng)] * 3]
    ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    evaluated_df = evaluate_quality_rules(docs_df).select(
        "doc_id", *plain_signals(""), "kept"
    )
    assert to_sorted_tuples(evaluated_df.collect()) == to_sorted_tuples(
        (doc_id, *plain_signals(text or "").values(), text not in EDGE_CASE_TEXTS)
        for doc_id, text in zip(ids, texts)
    )
    assert to_sorted_tuples(filter_by_rules(docs_df).collect()) == to_sorted_tuples(
        docs_df.collect()[-4:]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []
