"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a latent label, good or bad. Its unary score is a linear function of its own features and
those of the adjacent lines, and a learned transition weight rewards adjacent lines with the same label.
A document's score is the length-weighted mean probability that a line is good, by forward-backward.
See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflake.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    offsets_to_segment_ids,
    segment_sums,
)
from shelflake.llm.corpus import (
    sample_labelled_documents,
    sanitize_text,
    with_struct_fields,
)
from shelflake.llm.fitting import fit_map_weights, sigmoid
from shelflake.llm.line_features import FEATURES, LineBatch
from shelflake.llm.workers import map_column

# Feature weights for a three-line window, then the first-line, last-line, bias and transition weights.
_NUM_WEIGHTS = 3 * len(FEATURES) + 4

# Features are fractions, so their weights need weaker regularization than the transition weight.
# Otherwise a low-quality line could never outweigh its neighbours.
_PRIOR_PRECISION = np.append(np.full(_NUM_WEIGHTS - 1, 0.015), 10.0)

# A labelling that contradicts the document label on a fraction s of the text is weighted by e^(-16 s).
_LABEL_STRENGTH = 16.0

_SCORE_SCHEMA = (
    "struct<score: double, lines: array<struct<line: int, length: int, good: double>>>"
)
_FEATURES_SCHEMA = (
    "struct<numbers: array<int>, lengths: array<int>, features: array<float>>"
)


@dataclass(frozen=True)
class LineQualityModel:
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        sample_documents: int = 8000,
        sample_lines: int = 400,
    ) -> LineQualityModel:
        """Fit the model on documents that have a `quality` of 1 or 0 in `labels`.

        Lines are unlabelled, and low-quality text often has a clean header and footer. A document label
        is therefore assumed to apply only to most of its length, and line labels are marginalized out.

        To bound memory use, at most `sample_documents` labelled documents are sampled, and those with
        more than `sample_lines` lines are skipped. With no labelled documents, every line is good with
        probability 0.5.
        """
        sample = sample_labelled_documents(
            documents, labels, "quality", sample_documents
        )
        features_col = map_column(
            documents.sparkSession,
            sample["text"],
            _extract_line_features,
            _FEATURES_SCHEMA,
        )
        training_df = (
            with_struct_fields(sample, features_col)
            .drop("text")
            .where(f"size(lengths) <= {sample_lines}")
        )
        table = training_df.toArrow().sort_by("doc_id")
        lengths, offsets = flatten_lists(table["lengths"])
        features = flatten_lists(table["features"])[0].reshape(-1, len(FEATURES))
        lines = LineBatch(
            offsets, flatten_lists(table["numbers"])[0], lengths, features
        )
        return cls(_fit_weights(lines, np.asarray(table["label"])))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and a `lines` array with the marginals of the non-blank lines.

        Each row is scored independently and in full, with no shuffle or deduplication. A null or blank
        `text` has no lines and scores 0. Input columns are preserved unless an output column has the
        same name.
        """
        scores_col = map_column(
            documents.sparkSession, sanitize_text(), self._score_texts, _SCORE_SCHEMA
        )
        return with_struct_fields(documents, scores_col)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        lines = LineBatch.of(texts)
        marginals = LinearChainBatch(
            lines, _build_context_features(lines) @ self.weights[:-1], self.weights[-1]
        ).good
        scores = segment_sums(marginals * lines.shares, lines.offsets).clip(0, 1)
        line_scores = to_struct_array(
            line=lines.numbers, length=lines.lengths, good=marginals
        )
        return to_struct_array(
            score=scores, lines=to_list_array(line_scores, lines.offsets)
        )


class LinearChainBatch:
    """Vectorized forward-backward inference over the lines of a batch of texts.

    A labelling's score is the sum of `unary_scores` over its good lines, plus `transition_weight` for each
    adjacent pair with the same label. With two labels, a message is a scalar: the log-odds of good over bad.
    """

    def __init__(
        self, lines: LineBatch, unary_scores: np.ndarray, transition_weight: float
    ) -> None:
        self._evidence = unary_scores
        self._bonus = transition_weight
        is_first = lines.is_first
        self._is_last = lines.is_last
        self._forward = self._sweep(is_first, self._is_last, 1)
        self._backward = self._sweep(self._is_last, is_first, -1)

    def _sweep(self, is_start: np.ndarray, is_end: np.ndarray, step: int) -> np.ndarray:
        log_odds = self._evidence.copy()
        indices = np.flatnonzero(is_start)
        while len(indices := indices[~is_end[indices]]):
            messages = np.logaddexp(log_odds[indices] + self._bonus, 0) - np.logaddexp(
                log_odds[indices], self._bonus
            )
            indices = indices + step
            log_odds[indices] += messages
        return log_odds

    @property
    def good(self) -> np.ndarray:
        """The marginal probability that each line is good."""
        return sigmoid(self._forward + self._backward - self._evidence)

    @property
    def log_partition(self) -> float:
        """The log partition function: the log of the total weight of all labellings."""
        return np.logaddexp(
            self._forward, np.where(self._is_last, 0, self._bonus)
        ).sum()

    @property
    def agreements(self) -> float:
        """The expected number of adjacent line pairs with the same label."""
        indices = np.flatnonzero(~self._is_last)
        left = self._forward[indices]
        right = self._backward[indices + 1]
        return sigmoid(
            self._bonus + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = LineBatch.of(texts)
    return to_struct_array(
        numbers=to_list_array(lines.numbers, lines.offsets),
        lengths=to_list_array(lines.lengths, lines.offsets),
        features=to_list_array(lines.features.ravel(), lines.offsets * len(FEATURES)),
    )


def _build_context_features(lines: LineBatch) -> np.ndarray:
    """Concatenate each line's features with its neighbours', padding with its own at text boundaries."""
    indices = np.arange(len(lines.lengths))
    is_first = lines.is_first
    is_last = lines.is_last
    prev_features = lines.features[indices - ~is_first]
    next_features = lines.features[indices + ~is_last]
    # Scale down the neighbours' features so that the prior favours the line's own.
    return np.column_stack(
        [
            lines.features,
            prev_features / 3,
            next_features / 3,
            is_first,
            is_last,
            indices >= 0,
        ]
    )


def _fit_weights(lines: LineBatch, labels: np.ndarray) -> np.ndarray:
    features = _build_context_features(lines).astype(float)
    label_bias = (
        _LABEL_STRENGTH
        * lines.shares
        * (2 * labels[offsets_to_segment_ids(lines.offsets)] - 1)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary_scores = features @ weights[:-1]
        transition_weight = weights[-1]
        unconditioned = LinearChainBatch(lines, unary_scores, transition_weight)
        conditioned = LinearChainBatch(
            lines, unary_scores + label_bias, transition_weight
        )
        gradient = np.append(
            (unconditioned.good - conditioned.good) @ features,
            unconditioned.agreements - conditioned.agreements,
        )
        return (
            unconditioned.log_partition
            - conditioned.log_partition
            + label_bias.clip(0).sum(),
            gradient,
        )

    return fit_map_weights(objective, np.zeros(_NUM_WEIGHTS), _PRIOR_PRECISION)
