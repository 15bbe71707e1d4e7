"""Split batches of texts into dictionary-encoded words, so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_REMEMBERED_WORDS = 700_000
_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: `codes` indexes into `vocabulary`, and `offsets` marks text boundaries."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def bare(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, discarding the whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = np.asarray(pc.binary_length(words)) > 0
        return cls._of(
            words.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[np.asarray(word_lists.offsets)],
        )

    @classmethod
    def spaced(cls, texts: pa.Array, separators: bytes = b" \n") -> TokenizedTexts:
        """Split texts into UTF-8 words with leading whitespace, so concatenating them restores the text.

        A word starts at each of the `separators` that is guaranteed not to follow other whitespace.
        """
        content, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(content, text_offsets, separators)
        return cls._of(
            to_binary_array(content, boundaries),
            np.searchsorted(boundaries, text_offsets),
        )

    @classmethod
    def _of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, np.asarray(encoded.indices), offsets)


def _find_word_boundaries(
    content: np.ndarray, text_offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    is_boundary = np.zeros(len(content) + 1, bool)
    for byte in separators:
        is_boundary[:-1] |= content == byte
    is_boundary[1:] &= content > ord(" ")
    after_multibyte = np.flatnonzero(is_boundary[1:] & (content >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        content[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encodes words as token ids, using a bounded cache shared across batches.

    `encode_func` takes distinct uncached words and returns each one's ids as the bytes of a `dtype` array.
    """

    def __init__(
        self, encode_func: Callable[[list[bytes]], Iterable[bytes]], dtype: str
    ) -> None:
        self._encode_new = encode_func
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and the offsets that mark word boundaries."""
        vocabulary_ids = pa.array(
            self._look_up(np.asarray(words.vocabulary).tolist()), pa.large_binary()
        )
        content, offsets = flatten_bytes(vocabulary_ids.take(words.codes))
        return content.view(self._dtype), offsets // self._dtype.itemsize

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_words = [words[i] for i in miss_indices]
        if len(self._known) + len(uncached_words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first are likely to be the most frequent.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        for i, word, ids in zip(
            miss_indices, uncached_words, self._encode_new(uncached_words), strict=True
        ):
            encoded[i] = ids
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        return encoded
