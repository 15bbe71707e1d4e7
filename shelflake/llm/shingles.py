"""Word n-gram shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelflake.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    matrix_to_list_array,
    mix64,
)
from shelflake.llm.words import TokenizedTexts

# MinHash signature length. Token i is a set's minimum shingle under the i-th hash function. Two sets
# share that token with probability equal to their Jaccard similarity.
NUM_TOKENS = 128

# Number of leading tokens that a summary stores as 32-bit values. Its sketch stores one byte per token.
NUM_WIDE_TOKENS = 32
SUMMARY_SCHEMA = (
    "struct<content: binary, size: long, tokens: array<int>, sketch: binary>"
)

_HASH_MULTIPLIERS = mix64(np.arange(1, NUM_TOKENS + 1, dtype=np.uint64))[
    :, None
] | np.uint64(1)
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's distinct shingles as 64-bit hashes."""
    shingle_sets = list(_iter_shingle_sets(texts, width))
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        lengths_to_offsets(np.array(list(map(len, shingle_sets)))),
    )


def summaries(texts: pa.Array, width: int) -> pa.Array:
    """Return each shingle set's 128-bit hash (null if empty), size, 32-bit MinHash tokens and sketch."""
    min_hashes = np.full((len(texts), NUM_TOKENS), np.iinfo(np.uint64).max)
    content_hashes, sizes = [], []
    for signature, shingles in zip(
        min_hashes, _iter_shingle_sets(texts, width), strict=True
    ):
        content_hashes.append(
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        )
        sizes.append(len(shingles))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch_hashes = (
                _HASH_MULTIPLIERS * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(signature, batch_hashes.min(axis=1), out=signature)
    tokens = mix64(min_hashes).astype(np.int32)
    return to_struct_array(
        content=pa.array(content_hashes, pa.binary()),
        size=np.array(sizes),
        tokens=matrix_to_list_array(tokens[:, :NUM_WIDE_TOKENS]),
        sketch=to_binary_array(
            tokens.astype(np.uint8).ravel(), np.arange(len(texts) + 1) * NUM_TOKENS
        ),
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's lowercase word n-grams of size `width`.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = TokenizedTexts.bare(texts)
    lower_vocab = np.asarray(pc.utf8_lower(words.vocabulary).cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lower_vocab), np.uint64, len(lower_vocab)
    )[words.codes]
    for start, end in pairwise(words.offsets):
        n_shingles = max(end - start - width + 1, min(end - start, 1))
        shingles = np.zeros(n_shingles, np.uint64)
        for pos in range(start, min(start + width, end)):
            shingles = (
                shingles * _WORD_HASH_MULTIPLIER + word_hashes[pos : pos + n_shingles]
            )
        shingles = np.sort(mix64(shingles))
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
