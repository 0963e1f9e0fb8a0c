"""Quality filtering by weak supervision.

Each rule votes for a document, votes against it, or abstains. Rule accuracies are estimated from
vote agreement across the corpus, without labels. Documents are then classified by their posterior
probability of being good, so a single unreliable rule cannot reject one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm.text_signals import text_signals_column
from loginlens.runtime import staged

AGAINST, ABSTAIN, FOR = -1, 0, 1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Only distinct vote combinations are collected to the driver, at most 3 ** 12 rows.
MAX_RULES = 12

# Prior probabilities of voting against, abstaining and voting for, on junk and on good documents.
# The prior has a pseudo-count of _PRIOR_DOCUMENTS documents per class.
_PRIOR_VOTE_RATES = np.array([[0.45, 0.2, 0.35], [0.02, 0.18, 0.8]])
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function that thresholds the ratio of two text signals, ``part`` / ``whole``.

    It votes for a ratio at or beyond ``good`` and against one at or beyond ``bad``. It abstains
    between the thresholds or if ``whole`` is 0.
    """

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        """Return the rule's vote: :data:`FOR`, :data:`AGAINST` or :data:`ABSTAIN`."""
        ratio = F.try_divide(signals[self.part], signals[self.whole])
        scaled_ratio = (ratio - self.good) / (self.bad - self.good)
        return (
            F.when(scaled_ratio >= 1, AGAINST)
            .when(scaled_ratio <= 0, FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    Rule("letters", "n_letters", "word_chars", good=0.92, bad=0.8),
    Rule("plain_words", "n_plain_words", "n_words", good=0.85, bad=0.7),
    Rule("function_words", "n_function_words", "n_words", good=0.15, bad=0.06),
    Rule("capitals", "n_upper_words", "n_words", good=0.1, bad=0.4),
    Rule("exclamations", "n_exclamations", "n_words", good=0.02, bad=0.15),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.3),
    Rule("repeated_phrases", "n_repeat_words", "n_words", good=0.2, bad=0.5),
    Rule("echoes", "n_echo_words", "n_words", good=0.08, bad=0.2),
    Rule("dominant_word", "n_top_word", "n_words", good=0.18, bad=0.28),
)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model, in which votes are independent given a document's latent quality.

    ``vote_rates[rule, quality, vote + 1]`` is the probability that a rule casts that vote on junk
    (0) or on a good document (1).
    """

    rules: tuple[Rule, ...]
    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, signals_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit the model to the votes computed from the ``signals`` column of all rows."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"Give 1 to {MAX_RULES} rules.")
        vote_counts = sorted(
            signals_df.groupBy(_build_vote_array(rules, F.col("signals")))
            .count()
            .collect()
        )
        votes = np.array([votes for votes, _ in vote_counts], int).reshape(
            -1, len(rules)
        )
        counts = np.array([count for _, count in vote_counts], float)
        return cls(tuple(rules), *expectation_maximisation(votes, counts))

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.vote_rates * [[1 - self.good_share], [self.good_share]]
        correct = joint[:, 0, AGAINST + 1] + joint[:, 1, FOR + 1]
        wrong = joint[:, 0, FOR + 1] + joint[:, 1, AGAINST + 1]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + wrong)).tolist(),
            )
        )

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a document with these signals is good."""
        log_likelihood_ratios = np.log(
            self.vote_rates[:, 1] / self.vote_rates[:, 0]
        ).tolist()
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, weights in zip(self.rules, log_likelihood_ratios):
            log_odds += F.get(F.lit(weights), rule.vote(signals) + 1)
        return 1 / (1 + F.exp(-log_odds))

    def keeps(self, signals: Column, min_probability: float) -> Column:
        """Return whether a document passes the base check and meets ``min_probability``."""
        return ~fails_base_check(signals) & (
            self.probability(signals) >= min_probability
        )


def evaluate_quality_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model and score each document.

    Returns ``doc_id``, the text signals, ``base_failed``, ``kept``, ``probability`` and ``votes``.

    Texts are read once, in full. A null or empty text has no words and fails the base check.
    ``min_probability`` is inclusive. Duplicate rows and rows with a null id are included in both
    fitting and scoring. Other columns are ignored, and empty input gives empty output.
    """
    signals_df = staged(
        documents.select("doc_id", text_signals_column("text").alias("signals"))
    )
    model = LabelModel.fit(signals_df, rules)
    signals = F.col("signals")
    return signals_df.select(
        "doc_id",
        "signals.*",
        fails_base_check(signals).alias("base_failed"),
        model.keeps(signals, min_probability).alias("kept"),
        model.probability(signals).alias("probability"),
        _build_vote_array(rules, signals).alias("votes"),
    )


def filter_by_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_quality_rules`, with all columns unchanged.

    Signals are recomputed in the filter to avoid shuffling the texts for a join with the scores.
    """
    signals = text_signals_column("text")
    model = LabelModel.fit(documents.select(signals.alias("signals")), rules)
    return documents.where(model.keeps(signals, min_probability))


def fails_base_check(signals: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of rule votes."""
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the good-document share and vote rates from ``votes`` weighted by ``counts``."""
    one_hot = votes[:, :, None] == [AGAINST, ABSTAIN, FOR]
    priors = np.array([0.5, 0.5])
    rates = np.tile(_PRIOR_VOTE_RATES, (votes.shape[1], 1, 1))
    # Treat documents with no negative votes as good. Without this constraint, a corpus with no junk
    # would be split into two classes of good documents.
    no_negative_votes = ~(votes == AGAINST).any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        likelihood = priors * np.exp(np.einsum("drv,rqv->dq", one_hot, np.log(rates)))
        likelihood[no_negative_votes, 0] = 0
        expected = counts[:, None] * likelihood / likelihood.sum(axis=1, keepdims=True)

        totals = expected.sum(axis=0) + _PRIOR_DOCUMENTS
        n_votes = (
            np.einsum("drv,dq->rqv", one_hot, expected)
            + _PRIOR_DOCUMENTS * _PRIOR_VOTE_RATES
        )
        prev_rates = rates
        rates = n_votes / totals[:, None]
        priors = totals / totals.sum()
        if np.abs(rates - prev_rates).max() < _TOLERANCE:
            break
    return float(priors[1]), rates


def _build_vote_array(rules: Sequence[Rule], signals: Column) -> Column:
    return F.array(*(rule.vote(signals) for rule in rules))
