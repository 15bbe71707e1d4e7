"""Language-independent numeric features for each line of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    places,
    mix64,
    segment_sums,
)
from shelflake.llm.words import TokenizedTexts

FEATURES = (
    "log_length",
    "log_word_length",
    "ends_sentence",
    "starts_with_capital",
    "repeats_a_line",
    "plain_words",
    "short_words",
    "capital_words",
    "numeric_words",
    "symbol_words",
    "exclaimed_words",
    "doubled_words",
    "repeated_phrases",
)
_PUNCTUATION = ".,;:?\"'()«»“”„’¿"


@dataclass(frozen=True)
class LineBatch:
    """The non-blank lines of a batch of texts, with `offsets` marking the text boundaries.

    `numbers` holds zero-based line numbers that also count blank lines. `lengths` is in characters.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        raw_lines = pc.split_pattern(texts, "\n")
        raw_offsets = np.asarray(raw_lines.offsets)
        trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
        is_nonblank = np.asarray(pc.binary_length(trimmed)) > 0
        lines = trimmed.filter(is_nonblank)
        offsets = lengths_to_offsets(is_nonblank)[raw_offsets]
        lengths = np.asarray(pc.utf8_length(lines))
        return cls(
            offsets,
            places(raw_offsets)[is_nonblank],
            lengths,
            _build_feature_matrix(lines, lengths, offsets),
        )

    @property
    def shares(self) -> np.ndarray:
        """Each line's length as a fraction of the total line length of its text."""
        return (
            self.lengths
            / segment_sums(self.lengths, self.offsets)[
                offsets_to_segment_ids(self.offsets)
            ]
        )

    @property
    def is_first(self) -> np.ndarray:
        return places(self.offsets) == 0

    @property
    def is_last(self) -> np.ndarray:
        return np.roll(self.is_first, -1)


def _build_feature_matrix(
    lines: pa.Array, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    words = TokenizedTexts.bare(lines)
    word_counts = np.diff(words.offsets)
    columns = {
        "log_length": np.log(lengths) / 5,
        "log_word_length": np.log(lengths / word_counts) / 2,
        "ends_sentence": pc.match_substring_regex(lines, "[.?。][\"')»”]?$"),
        "starts_with_capital": pc.match_substring_regex(lines, r"^\p{Lu}"),
        "repeats_a_line": _flag_repeated_ngrams(
            np.asarray(lines.dictionary_encode().indices), 1, offsets
        ),
    }
    for name, mask in _build_word_masks(words, words.offsets[offsets]).items():
        columns[name] = segment_sums(mask, words.offsets) / word_counts
    return np.column_stack([np.asarray(columns[name], np.float32) for name in FEATURES])


def _build_word_masks(
    words: TokenizedTexts, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a boolean mask of matching words for each word-level feature."""
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stripped)
    vocabulary_masks = {
        "plain_words": is_alpha,
        "short_words": pc.and_(is_alpha, pc.less_equal(pc.utf8_length(stripped), 3)),
        "capital_words": pc.utf8_is_upper(stripped),
        "numeric_words": pc.match_substring_regex(stripped, "[0-9]"),
        "symbol_words": pc.match_substring_regex(stripped, r"[#*$%&|<>{}\[\]=~^\\]"),
        "exclaimed_words": pc.match_substring(stripped, "!"),
    }
    return {
        **{
            name: np.asarray(mask)[words.codes]
            for name, mask in vocabulary_masks.items()
        },
        "doubled_words": (words.codes == np.roll(words.codes, 1))
        & (places(text_offsets) > 0),
        "repeated_phrases": _flag_repeated_ngrams(words.codes, 3, text_offsets),
    }


def _flag_repeated_ngrams(
    codes: np.ndarray, width: int, offsets: np.ndarray
) -> np.ndarray:
    """Flag each position that ends an n-gram of `width` codes already seen in the same segment."""
    hashes = mix64(offsets_to_segment_ids(offsets).astype(np.uint64) + np.uint64(1))
    for lag in range(width):
        hashes = mix64(hashes + np.roll(codes, lag).astype(np.uint64))
    is_repeat = places(offsets) >= width - 1
    ngram_ends = np.flatnonzero(is_repeat)
    is_repeat[ngram_ends[np.unique(hashes[ngram_ends], return_index=True)[1]]] = False
    return is_repeat
