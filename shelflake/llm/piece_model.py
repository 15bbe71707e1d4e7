"""SentencePiece model file parser and Viterbi segmentation of words into subword pieces."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import lru_cache
from itertools import pairwise

# SentencePiece's whitespace marker. It is replaced with a literal space when pieces are loaded.
SPACE_MARK = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADDS_SPACE = 3
_UNIGRAM, _BYTE_PAIRS = 1, 2

_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_STEP_CACHE_SIZE = 1 << 18


class _PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


class PieceModel:
    """A unigram or BPE model whose pieces don't cross word boundaries.

    `surfaces` maps each token id to its decoded UTF-8 bytes.
    """

    def __init__(self, model_file: bytes) -> None:
        fields = list(_fields(model_file))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIRS) or trainer_spec.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                "only unigram and byte-pair models that mark word starts are supported"
            )
        self.adds_space = bool(normalizer_spec.get(_ADDS_SPACE, True))
        self.surfaces: list[bytes] = []
        self._scores: dict[str, float] = {}
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._unknown_id = b""
        for field_number, value in fields:
            if field_number == _PIECE:
                self._add_piece(dict(_fields(value)))
        if any(" " in piece.lstrip(" ") for piece in self._scores):
            raise ValueError("the model has pieces that reach across words")
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        }
        weight_fn = (
            self._merge_weight if model_type == _BYTE_PAIRS else self._unigram_weight
        )
        self._weigh = lru_cache(_STEP_CACHE_SIZE)(weight_fn)
        self._step = lru_cache(_STEP_CACHE_SIZE)(self._pieces_ending_with)

    def _add_piece(self, piece: dict) -> None:
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(_KIND, _PieceType.NORMAL)
        piece_id = struct.pack("<i", len(self.surfaces))
        surface = b""
        if piece_type == _PieceType.NORMAL:
            (self._scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            self._ids[text], surface = piece_id, text.encode()
        elif piece_type == _PieceType.BYTE:
            surface = bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
            self._byte_ids[surface[0]] = piece_id
        elif piece_type == _PieceType.UNKNOWN:
            self._unknown_id, surface = piece_id, _UNKNOWN_SURFACE.encode()
        elif piece_type != _PieceType.CONTROL:
            raise ValueError(
                "models with user-defined or unused pieces aren't supported"
            )
        self.surfaces.append(surface)

    @property
    def separators(self) -> bytes:
        """The characters before which a text can be split into words without changing its token ids."""
        can_split_on_newline = self._byte_ids and not any(
            "\n" in piece for piece in self._scores
        )
        return b" \n" if can_split_on_newline else b" "

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode UTF-8 words as little-endian 32-bit token ids, using Viterbi search over their trie.

        Iterating in sorted order is a depth-first traversal of the trie. `path` has one entry per node
        from the root: its forward score, the last piece of its best segmentation, and its longest suffix
        that is a prefix of some piece. Nodes shared with the previous word are reused.
        """
        step, weight_fn = self._step, self._weigh
        path, prev_word, encoded = [(0.0, "", "")], "", {}
        for word_bytes in sorted(words):
            word, prefix_len = word_bytes.decode(), 0
            for prev_char, char in zip(prev_word, word, strict=False):
                if prev_char != char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            active_suffix = path[-1][2]
            for char in word[prefix_len:]:
                active_suffix, pieces = step(active_suffix, char)
                best_score, best_piece = -math.inf, char
                for piece in pieces:
                    score, prev_piece, _ = path[-len(piece)]
                    score += weight_fn(prev_piece, piece)
                    if score > best_score:
                        best_score, best_piece = score, piece
                path.append((best_score, best_piece, active_suffix))
            encoded[word_bytes], prev_word = self._ids_along(path), word
        return [encoded[word] for word in words]

    def _pieces_ending_with(
        self, active_suffix: str, char: str
    ) -> tuple[str, tuple[str, ...]]:
        """Return the next active suffix and the pieces ending at `char`, longest first.

        `char` itself is always included, even if it is out of vocabulary.
        """
        text = active_suffix + char
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [suffix for suffix in suffixes[:-2] if suffix in self._scores]
        return next(suffix for suffix in suffixes if suffix in self._prefixes), (
            *pieces,
            char,
        )

    def _unigram_weight(self, _prev_piece: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_weight(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE-encoding the concatenated pieces reproduces the same pair, otherwise -inf.

        BPE scores are merge ranks, so summing them is meaningless. However, the BPE encoding is the
        only segmentation in which every adjacent pair passes this check, so it is the only path with a
        finite score. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (NCMA 2023).
        """
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if max(scores) == -math.inf:
                break
            pos = scores.index(max(scores))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return (
            0.0
            if parts == ([prev_piece, piece] if prev_piece else [piece])
            else -math.inf
        )

    def _ids_along(self, path: list[tuple[float, str, str]]) -> bytes:
        ids, pos = [], len(path) - 1
        while pos:
            piece = path[pos][1]
            pos -= len(piece)
            if piece_id := self._ids.get(piece):
                ids.append(piece_id)
            elif self._byte_ids:
                ids.append(b"".join(self._byte_ids[byte] for byte in piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return b"".join(ids[::-1])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
