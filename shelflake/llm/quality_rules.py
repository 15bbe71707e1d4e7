"""Quality filtering by weak supervision: rule votes are weighted by accuracies learned without labels.

Each rule is a labelling function that votes good or bad, or abstains. Assuming votes are conditionally
independent given the true label, expectation-maximization (EM) estimates each rule's per-class accuracy.
Filtering uses the posterior probability, so a single noisy rule can't veto a document.
See Dawid and Skene (Applied Statistics, 1979), and Ratner et al., "Data Programming" (NeurIPS 2016).

All row-level work uses Spark's built-in functions. Fitting needs only the corpus-wide count of each
vote pattern, so at most 3^rules rows are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.text_counts import text_counts
from shelflake.session import materialize, configure_session

_MAX_RULES = 11
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

# Accuracy estimates are smoothed towards this prior, weighted by a pseudo-count of documents.
_PRIOR_ACCURACY = 0.8
_PRIOR_PSEUDO_COUNT = 4.0


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates over the `text_counts` columns. The rule abstains if neither is true."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words + 2"),
    Rule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.13 * word_chars + 40",
    ),
    Rule("capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 7",
        "try_divide(word_chars, n_words) NOT BETWEEN 2.5 AND 10",
    ),
    Rule(
        "stop_words",
        "n_stop_words > 0.15 * n_words",
        "n_stop_words < 0.08 * n_words - 2",
    ),
    Rule(
        "sentences",
        "try_divide(n_sentence_marks, n_words) BETWEEN 0.02 AND 0.3",
        "n_sentence_marks > 0.6 * n_words OR n_sentence_marks < 0.005 * n_words - 0.5",
    ),
    Rule(
        "variety",
        "n_distinct_words > pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.75)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
)

# Hard filter: documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class VoteModel:
    """Dawid-Skene label model: the prior of the good class and each rule's per-class accuracy."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    @classmethod
    def fit(cls, counts: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
        """Fit the model to the votes on all rows. On empty input, every rule keeps the prior accuracy."""
        if not 1 <= len(rules) <= _MAX_RULES:
            raise ValueError(f"between 1 and {_MAX_RULES} rules are supported")
        patterns = sorted(
            counts.groupBy(F.array(*(rule.vote for rule in rules))).count().collect()
        )
        votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
        pattern_counts = np.array([count for _, count in patterns])
        # Low-quality text usually fails only some rules, so majority vote would be a poor initialization.
        posterior = ((votes < 0).sum(axis=1) < min(2, len(rules))).astype(float)
        for _ in range(_MAX_ITERATIONS):
            prior_good = (pattern_counts @ posterior + 1) / (pattern_counts.sum() + 2)
            sensitivities = _estimate_accuracies(votes, pattern_counts * posterior)
            specificities = _estimate_accuracies(
                -votes, pattern_counts * (1 - posterior)
            )
            joint_good = prior_good * _compute_likelihood(votes, sensitivities)
            joint_bad = (1 - prior_good) * _compute_likelihood(-votes, specificities)
            prev_posterior = posterior
            posterior = joint_good / (joint_good + joint_bad)
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return cls(
            rules, float(prior_good), sensitivities.tolist(), specificities.tolist()
        )

    @property
    def posterior(self) -> Column:
        """The posterior probability that a row of `text_counts` is good."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, sensitivity, specificity in zip(
            self.rules, self.right_on_good, self.right_on_bad, strict=True
        ):
            weights = [
                math.log((1 - sensitivity) / specificity),
                0.0,
                math.log(sensitivity / (1 - specificity)),
            ]
            log_odds += F.lit(weights)[rule.vote + 1]
        return 1 / (1 + F.exp(-log_odds))


def _compute_likelihood(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the likelihood of each vote pattern given a true label of +1, ignoring abstentions."""
    return np.select([votes > 0, votes < 0], [accuracies, 1 - accuracies], 1.0).prod(
        axis=1
    )


def _estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts @ (votes > 0) + _PRIOR_PSEUDO_COUNT * _PRIOR_ACCURACY) / (
        counts @ (votes != 0) + _PRIOR_PSEUDO_COUNT
    )


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, *, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `text_counts`, `base_failed`, `kept`, `probability` and `objections`.

    `kept` is true if the row passes the base check and its `probability` of being good is at least
    `min_probability`. `objections` lists the rules that voted bad.

    Texts are scanned once, without truncation or shuffling. A null or empty `text` has no words and
    fails the base check. All rows, including duplicates, are used for fitting and returned, and a null
    `doc_id` is preserved. Other columns are ignored, and empty input produces empty output.
    """
    configure_session(documents.sparkSession)
    counts = materialize(text_counts(documents), "text-counts")
    probability = VoteModel.fit(counts, rules).posterior
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote < 0, rule.name) for rule in rules))
    )
    return counts.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "probability": probability,
            "objections": failed_rules,
        }
    )
