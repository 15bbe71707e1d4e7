"""Document-level toxicity scoring based on the clauses matched by the abuse grammar.

The probability that a match is abusive is the strength of its stem (or of threats) multiplied by its
context weights. Clause and document scores combine their matches with a noisy-OR.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.abuse_grammar import (
    CLAUSE_ENDS,
    MATCH_SYMBOLS,
    Symbol,
    Weight,
    transduce,
)
from shelflake.llm.abuse_lexicon import (
    FIRST_STEM_ID,
    KNOWN_STEMS,
    learn_toxic_stems,
    lexer,
)
from shelflake.llm.arrays import to_list_array, to_struct_array, offsets_to_segment_ids
from shelflake.llm.corpus import (
    sample_labelled_documents,
    sanitize_text,
    with_struct_fields,
    hash_word_ngrams,
)
from shelflake.llm.fitting import fit_map_weights, sigmoid
from shelflake.llm.words import TokenizedTexts
from shelflake.llm.workers import map_column
from shelflake.session import materialize_and_measure

# Prior probabilities, before any training.
_CONTEXT_PRIORS = {
    Weight.UNSTRESSED: 0.9,
    Weight.UNINTENDED: 0.6,
    Weight.UNTARGETED: 0.7,
    Weight.NEGATED: 0.1,
    Weight.REPORTED: 0.2,
}
_PRIOR_MATCH_STRENGTH = 0.9
_BASELINE_TOXICITY = 0.01
_PRIOR_PRECISION = 1.0

# Reference length. Stems are more likely to occur by chance in longer texts; the effect size is learned.
_TYPICAL_WORD_COUNT = 300

_CLAUSE_TYPE = pa.struct(
    {"clause": pa.string(), "pattern": pa.string(), "score": pa.float64()}
)
_SCORE_SCHEMA = "struct<score: double, clauses: array<struct<clause: string, pattern: string, score: double>>>"
_MATCHES_SCHEMA = "array<struct<entry: int, circumstances: int, words: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier. `log_odds` holds, in order: the baseline for a text with no matches,
    the length coefficient, one weight per context flag, one per entry in `stems`, and one for threats.
    """

    stems: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def unlearned(cls, stems: tuple[str, ...] = KNOWN_STEMS) -> ToxicityModel:
        priors = np.array(
            [
                _BASELINE_TOXICITY,
                0.5,
                *_CONTEXT_PRIORS.values(),
                *[_PRIOR_MATCH_STRENGTH] * (len(stems) + 1),
            ]
        )
        return cls(stems, np.log(priors / (1 - priors)))

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        sample_documents: int = 16_000,
        max_stems: int = 256,
    ) -> ToxicityModel:
        """Learn additional slur stems and all weights from the binary `toxic` column of `labels`.

        Samples at most `sample_documents` labelled documents and drops most duplicates and
        near-duplicates. Returns the `unlearned` model if the sample is empty.
        """
        sample, metrics = materialize_and_measure(
            _drop_near_duplicates(
                sample_labelled_documents(documents, labels, "toxic", sample_documents)
            ),
            "sample",
            toxic_share=F.avg("label"),
        )
        stems = learn_toxic_stems(sample, metrics["toxic_share"] or 0, max_stems)
        prior = cls.unlearned(tuple(dict.fromkeys([*stems, *KNOWN_STEMS])))
        matches = map_column(
            sample.sparkSession,
            _newline_terminated_text(),
            prior._list_matches,
            _MATCHES_SCHEMA,
        )
        exploded = sample.select("doc_id", "label", F.inline_outer(matches))
        match_counts = exploded.groupBy(*exploded.columns).count().toArrow()
        return prior._refitted(
            match_counts.sort_by([(name, "ascending") for name in exploded.columns])
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity `score` in [0, 1] and the matched `clauses`, each with its pattern and score.

        Rows are scored independently, without shuffling, truncation or deduplication. A null or empty
        `text` gets the low baseline score of a text with no matches. Input columns are preserved
        unless an output column has the same name.
        """
        scores = map_column(
            documents.sparkSession,
            _newline_terminated_text(),
            self._score_texts,
            _SCORE_SCHEMA,
        )
        return with_struct_fields(documents, scores)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        matches = _GrammarMatches(texts, self.stems)
        log_harmless = _MatchProbabilities(
            matches.entries, matches.circumstances, matches.words
        ).log_harmless(self.log_odds)
        log_p_clean = np.bincount(
            matches.texts, log_harmless, len(texts)
        ) - np.logaddexp(0, self.log_odds[0])
        clauses = [[] for _ in range(len(texts))]
        for text_idx, clause in matches.clauses(log_harmless):
            clauses[text_idx].append(clause)
        return to_struct_array(
            score=-np.expm1(log_p_clean),
            clauses=pa.array(clauses, pa.list_(_CLAUSE_TYPE)),
        )

    def _list_matches(self, texts: pa.Array) -> pa.Array:
        matches = _GrammarMatches(texts, self.stems)
        features = to_struct_array(
            entry=matches.entries,
            circumstances=matches.circumstances,
            words=matches.words,
        )
        return to_list_array(
            features, np.searchsorted(matches.texts, np.arange(len(texts) + 1))
        )

    def _refitted(self, match_counts: pa.Table) -> ToxicityModel:
        """Return a new model fitted by MAP estimation, using the current weights as the prior.

        `match_counts` has one row per sampled document and distinct combination of match features.
        A document with no matches has a single row with null features.
        """
        doc_ids, first_indices = np.unique(
            np.asarray(match_counts["doc_id"]), return_index=True
        )
        labels = np.asarray(match_counts["label"])[first_indices]
        column_names = ("doc_id", "count", "entry", "circumstances", "words")
        matched_ids, counts, *features = map(
            np.asarray, match_counts.drop_null().select(column_names).columns
        )
        doc_indices = np.searchsorted(doc_ids, matched_ids)
        match_probs = _MatchProbabilities(*features)

        def objective(log_odds: np.ndarray) -> tuple[float, np.ndarray]:
            log_harmless = match_probs.log_harmless(log_odds)
            log_p_clean = np.bincount(
                doc_indices, counts * log_harmless, len(labels)
            ) - np.logaddexp(0, log_odds[0])
            p_toxic = -np.expm1(log_p_clean)
            doc_grad = np.where(labels, np.exp(log_p_clean) / p_toxic, -1)
            gradient = match_probs.gradient(
                log_odds, -doc_grad[doc_indices] * counts * np.expm1(-log_harmless)
            )
            gradient[0] = -sigmoid(log_odds[0]) * doc_grad.sum()
            return -np.where(labels, np.log(p_toxic), log_p_clean).sum(), gradient

        return ToxicityModel(
            self.stems, fit_map_weights(objective, self.log_odds, _PRIOR_PRECISION)
        )


class _GrammarMatches:
    """Abuse grammar matches in a batch of newline-terminated texts.

    Matches are stored as parallel arrays: `texts` (text index), `entries` (stem index, or `len(stems)`
    for a threat), `circumstances` (context flags) and `words` (word count of the text).
    """

    def __init__(self, texts: pa.Array, stems: tuple[str, ...]) -> None:
        self._words = TokenizedTexts.spaced(texts)
        ids, self._word_offsets = lexer(stems).encode(self._words)
        symbols = np.where(ids >= FIRST_STEM_ID, np.uint16(Symbol.SLUR), ids)
        candidates = _candidate_line_indices(symbols)
        outputs, context_flags = transduce(symbols[candidates])
        is_match = np.isin(outputs, MATCH_SYMBOLS)
        positions = candidates[is_match]
        self._kinds = outputs[is_match]
        self.circumstances = context_flags[is_match]
        self.entries = np.where(
            self._kinds == Symbol.THREAT, len(stems), ids[positions] - FIRST_STEM_ID
        )
        self.texts = (
            np.searchsorted(self._word_offsets[self._words.offsets], positions, "right")
            - 1
        )
        self.words = np.diff(self._words.offsets)[self.texts]
        self._clause_ends = np.append(-1, np.flatnonzero(np.isin(symbols, CLAUSE_ENDS)))
        self._clauses = np.searchsorted(self._clause_ends, positions)

    def clauses(self, log_harmless: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Yield (text index, record) for each matched clause, with the pattern of its strongest match."""
        for clause_idx, group in groupby(range(len(self._clauses)), self._clauses.item):
            match_indices = list(group)
            strongest = min(match_indices, key=log_harmless.item)
            pattern_parts = [
                Symbol(self._kinds[strongest]),
                *Weight(self.circumstances.item(strongest)),
            ]
            bounds = (
                self._clause_ends[clause_idx - 1] + 1,
                self._clause_ends[clause_idx] - 1,
            )
            first_word, last_word = (
                np.searchsorted(self._word_offsets, bounds, "right") - 1
            )
            words = self._words.vocabulary.take(
                self._words.codes[first_word : last_word + 1]
            ).to_pylist()
            record = {
                "clause": b"".join(words).decode().strip(),
                "pattern": " ".join(part.name.lower() for part in pattern_parts),
                "score": -np.expm1(log_harmless[match_indices].sum()),
            }
            yield self.texts[strongest], record


class _MatchProbabilities:
    """Per-match abuse probabilities as a function of the model's `log_odds`."""

    def __init__(
        self, entries: np.ndarray, circumstances: np.ndarray, words: np.ndarray
    ) -> None:
        self._weighted = slice(2, 2 + len(_CONTEXT_PRIORS))
        self._entries = self._weighted.stop + entries.astype(np.intp)
        self._applies = (circumstances[:, None] & np.array(list(_CONTEXT_PRIORS))) > 0
        self._lengths = np.log(words / _TYPICAL_WORD_COUNT)

    def _strengths(self, log_odds: np.ndarray) -> np.ndarray:
        return log_odds[self._entries] + log_odds[1] * self._lengths

    def log_harmless(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the log-probability that each match is not abusive."""
        context_penalties = self._applies @ np.logaddexp(0, -log_odds[self._weighted])
        return np.log(
            -np.expm1(-context_penalties - np.logaddexp(0, -self._strengths(log_odds)))
        )

    def gradient(self, log_odds: np.ndarray, upstream_grad: np.ndarray) -> np.ndarray:
        """Backpropagate `upstream_grad` from the match log-probabilities to `log_odds`."""
        strength_grad = upstream_grad * sigmoid(-self._strengths(log_odds))
        gradient = np.bincount(self._entries, strength_grad, len(log_odds)).astype(
            float
        )
        gradient[1] = strength_grad @ self._lengths
        gradient[self._weighted] = (
            upstream_grad @ self._applies * sigmoid(-log_odds[self._weighted])
        )
        return gradient


def _candidate_line_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the indices of all symbols on lines with a slur or harm verb. No other line can match."""
    line_ids = offsets_to_segment_ids(
        np.append(0, np.flatnonzero(symbols == Symbol.LINE_END) + 1)
    )
    return np.flatnonzero(
        np.isin(line_ids, line_ids[(symbols == Symbol.SLUR) | (symbols == Symbol.HARM)])
    )


def _newline_terminated_text() -> Column:
    return F.concat(sanitize_text(), F.lit("\n"))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and the MinHash of word 5-grams, which near-duplicates usually share."""
    tokenized = sample.withColumn("words", F.split("text", r"\s+"))
    min_hash = F.coalesce(
        F.array_min(hash_word_ngrams("words", 5)), F.xxhash64("text")
    ).alias("family")
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    return (
        tokenized.groupBy(min_hash, "label").agg(first_doc).select("first.*", "label")
    )
