"""Tests for SentencePiece encoding against the reference library and brute force, and for round-trip decoding."""

from __future__ import annotations

import random
import struct
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shelflake.llm.corpus import read_table
from shelflake.llm.piece_model import PieceModel
from shelflake.llm.queries import sentence_piece_ids
from shelflake.llm.sentence_pieces import decode_pieces, encode_pieces
from shelflake.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary
from tests.llm.made_up import make_dataframe, make_edge_case_documents

UNIGRAM_SCORES = {
    "▁": -2.1,
    "a": -3.03,
    "b": -3.4,
    "ab": -5.31,
    "ba": -6.77,
    "▁a": -4.49,
    "aba": -7.9,
    "bbb": -12.0,
}


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return read_vocabulary(SENTENCEPIECE_MODEL_FILE)


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Manually serialize a model protobuf containing `<unk>` followed by the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    pieces = [
        encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def best_segmentation_score(word: str) -> float:
    scores = (
        UNIGRAM_SCORES[piece] + best_segmentation_score(word[len(piece) :])
        for piece in UNIGRAM_SCORES
        if word.startswith(piece)
    )
    return max(scores) if word else 0.0


def test_unigram_segmentation_is_optimal():
    words = [
        " " + "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    vocabulary = ["<unk>", *UNIGRAM_SCORES]
    encoded = PieceModel(serialize_unigram_model(UNIGRAM_SCORES)).encode_words(
        [word.encode() for word in words]
    )
    for word, ids in zip(words, encoded, strict=True):
        pieces = [vocabulary[piece_id] for piece_id in np.frombuffer(ids, "<i4")]
        normalized = word.replace(" ", "▁")
        assert "".join(pieces) == normalized
        assert sum(map(UNIGRAM_SCORES.get, pieces)) == pytest.approx(
            best_segmentation_score(normalized)
        )


def test_shared_prefix_is_searched_once():
    model = PieceModel(serialize_unigram_model(UNIGRAM_SCORES))
    words = [b"abab", b"bb", b"ababb", b"abaa", b"ab"]
    model.encode_words(words)
    cache_info = model._step.cache_info()
    assert cache_info.hits + cache_info.misses == len(
        {word[:end] for word in words for end in range(1, 6)}
    )


def test_unigram_model_without_byte_fallback_matches_reference(spark):
    texts = ["abba  a", " axyb z ", "b\nab"]
    model_file = serialize_unigram_model(UNIGRAM_SCORES)
    actual_ids = [
        row.ids
        for row in encode_pieces(
            make_dataframe(spark, enumerate(texts)), model_file
        ).collect()
    ]
    assert actual_ids == SentencePieceProcessor(model_proto=model_file).encode(texts)


def test_edge_case_and_random_texts_match_reference_and_round_trip(spark, model_file):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices("    aaeelnst.-=\n\r\té日🙂 ", k=rng.randint(1, 80)))
        for _ in range(1500)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(random_texts),
        *((0, " " * count + "x") for count in range(40)),
    ]
    result = decode_pieces(
        encode_pieces(make_dataframe(spark, rows), model_file), model_file
    ).toArrow()
    texts = [row[1] or "" for row in rows]
    assert result["ids"].to_pylist() == SentencePieceProcessor(
        model_proto=model_file
    ).encode(texts)
    assert result["decoded"].to_pylist() == texts


def test_corpus_token_ids_match_reference(spark, small_corpus, model_file):
    result = sentence_piece_ids(spark, small_corpus).join(
        read_table(spark, small_corpus, "documents"), "doc_id"
    )
    result = result.toArrow().to_pydict()
    assert result["ids"] == SentencePieceProcessor(model_proto=model_file).encode(
        result["text"]
    )
    assert all(result["decodes_to_text"])


def test_decode_handles_missing_control_and_invalid_ids(spark, model_file):
    hello_ids = SentencePieceProcessor(model_proto=model_file).encode("Hello")
    id_lists = [None, [], [1, *hello_ids, None, -4, 99_999, 2], [258]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<long>")
    assert [row.decoded for row in decode_pieces(ids_df, model_file).collect()] == [
        "",
        "",
        "Hello",
        "�",
    ]


def test_handles_empty_input_and_rejects_unsupported_models(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(make_dataframe(spark, []), model_file), model_file
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="across words"):
        encode_pieces(
            make_dataframe(spark, []), serialize_unigram_model({"a": -1, "a▁b": -2})
        )
