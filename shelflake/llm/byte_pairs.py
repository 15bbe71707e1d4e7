"""Byte-level byte-pair encoding (BPE) that produces the same token ids as the `tokenizers` library."""

from __future__ import annotations

import json
import re
from array import array
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelflake.llm.words import WordEncoder, TokenizedTexts
from shelflake.llm.workers import kept_during_stage

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in the vocabulary. The rest are remapped starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

_LONG_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer built from the tokenizer JSON in `definition`. Appends `end_id` to each text's ids.

    Special tokens in the input text are encoded as their own ids, unless `special_as_text` is set.
    """

    definition: bytes
    end_id: int = 0
    special_as_text: bool = False

    @cached_property
    def dtype(self) -> str:
        """The narrowest little-endian NumPy dtype for the ids. Raises ValueError for unsupported tokenizers."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError("only plain byte-level tokenizers are supported")
        added_token_ids = (token["id"] for token in config["added_tokens"])
        return (
            "<u2"
            if max(self.end_id, *config["model"]["vocab"].values(), *added_token_ids)
            < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets.

        No token spans a word and its trailing whitespace, so words are encoded independently.
        """
        words = TokenizedTexts.spaced(texts)
        ids, word_offsets = _get_word_encoder(self).encode(words)
        offsets = word_offsets[words.offsets]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@kept_during_stage
def _get_word_encoder(tokenizer: BytePairTokenizer) -> WordEncoder:
    """Return the word encoder. Each worker reuses it, along with its word cache, across tasks.

    `tiktoken` applies the same merges several times faster, provided that token ids follow merge
    order. It handles all words except very long ones and those containing an added token, so most
    workers never have to load the fallback tokenizer.
    """

    @cache
    def load_fallback_tokenizer() -> Tokenizer:
        fallback = Tokenizer.from_buffer(tokenizer.definition)
        fallback.no_truncation()
        fallback.no_padding()
        fallback.encode_special_tokens = tokenizer.special_as_text
        return fallback

    config = json.loads(tokenizer.definition)
    tiktoken_encoding = _build_tiktoken_encoding(config["model"])
    added_token_patterns = [
        re.escape(token["content"]) for token in config["added_tokens"]
    ]
    has_added_token = re.compile("|".join(added_token_patterns) or "(?!)").search
    typecode = np.dtype(tokenizer.dtype).char

    def encode_word(word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        if (
            tiktoken_encoding
            and len(word_bytes) <= _LONG_WORD_THRESHOLD
            and not has_added_token(word)
        ):
            return array(typecode, tiktoken_encoding.encode_ordinary(word)).tobytes()
        return array(
            typecode,
            load_fallback_tokenizer().encode(word, add_special_tokens=False).ids,
        ).tobytes()

    return WordEncoder(lambda words: map(encode_word, words), tokenizer.dtype)


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if np.any(np.diff([vocabulary[token] for token in merged_tokens]) <= 0):
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    tokens = [
        *map(chr, _PRINTABLE_BYTES),
        *map(chr, code_point_to_byte),
        *merged_tokens,
    ]
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
