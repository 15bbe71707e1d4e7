"""Tests for tokenization, best-fit decreasing bin packing and the packed sequences."""

from __future__ import annotations

import dataclasses
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm.corpus import read_table
from shelflake.llm.packing import assign_best_fit, pack_documents
from shelflake.llm.queries import packed_pieces
from tests.llm.made_up import (
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
    write_tables,
)
from tests.support.plans import get_formatted_plan


def test_token_ids_match_reference_for_arbitrary_unicode(tokenizer, library_ids):
    rng = random.Random(3)
    fragments = [*"   ab1.'\n\r\t\x0b\x1c\x85  ᠎   　é日", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    words = [
        f" a{chr(code_point)}'s"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts += ["".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_special_token_can_be_encoded_as_plain_text(tokenizer):
    texts = pa.array(["a<|endoftext|>"])
    assert 50256 in tokenizer.encode(texts)[0]
    assert (
        50256
        not in dataclasses.replace(tokenizer, special_as_text=True).encode(texts)[0]
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_assigns_each_piece_to_best_fit_bin(case):
    window, lengths = case
    remaining_capacities = []
    for length, bin_index in zip(
        lengths, assign_best_fit(lengths, window), strict=True
    ):
        if candidates := [
            capacity for capacity in remaining_capacities if capacity >= length
        ]:
            assert remaining_capacities[bin_index] == min(candidates)
        else:
            assert bin_index == len(remaining_capacities)
            remaining_capacities.append(window)
        remaining_capacities[bin_index] -= length


def test_packs_each_edge_case_token_once_and_splits_only_long_documents(
    spark, tokenizer, library_ids
):
    rows = make_edge_case_documents() + [
        (doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(80)
    ]
    window = 128
    piece_counts = Counter()
    for sequence in pack_documents(
        make_dataframe(spark, rows), tokenizer, window=window, pool_bytes=60_000
    ).collect():
        ids, offset = np.frombuffer(sequence.ids, tokenizer.dtype).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_counts[
                piece.doc_id,
                piece.doc_tokens,
                piece.start,
                tuple(ids[offset : offset + piece.length]),
            ] += 1
            offset += piece.length
        assert offset == len(ids) == sequence.n_tokens <= window
    assert piece_counts == Counter(
        (row[0], len(ids), start, tuple(ids[start : start + window]))
        for row in rows
        for ids in [library_ids(row[1])]
        for start in range(0, len(ids), window)
    )


def test_packing_uses_one_shuffle_and_is_independent_of_partitioning(spark, tokenizer):
    documents_df = make_dataframe(
        spark, [(doc_id, generate_prose(doc_id % 50, 40)) for doc_id in range(200)]
    )
    packed_df = pack_documents(documents_df, tokenizer, pool_bytes=8000)
    repartitioned_packed_df = pack_documents(
        documents_df.repartition(3), tokenizer, pool_bytes=8000
    )
    assert get_formatted_plan(packed_df).count(") Exchange") == 1
    sequences = packed_df.collect()
    assert sequences == repartitioned_packed_df.collect() == sorted(sequences)
    assert len({row.sequence_id for row in sequences}) == len(sequences)


@pytest.mark.parametrize(
    "repeated",
    [(7, generate_prose(7, 20)), (None, "")],
    ids=["text", "empty without id"],
)
def test_heavily_duplicated_row_does_not_skew_pools(spark, tokenizer, repeated):
    rows = [repeated] * 3000 + [
        (doc_id, generate_prose(doc_id, 20)) for doc_id in range(300)
    ]
    documents_df = make_dataframe(spark, rows)
    sequences = pack_documents(documents_df, tokenizer, pool_bytes=20_000).collect()
    pieces = [
        (sequence.sequence_id >> 32, piece.doc_id)
        for sequence in sequences
        for piece in sequence.pieces
    ]
    assert Counter(doc_id for _, doc_id in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(Counter(pool for pool, _ in pieces).values()) < len(rows) / 8
    assert (
        pack_documents(
            documents_df.repartition(3), tokenizer, pool_bytes=20_000
        ).collect()
        == sequences
    )


def test_packs_corpus_with_low_padding_overhead(spark, small_corpus, library_ids):
    ids_by_doc = {
        row.doc_id: library_ids(row.text)
        for row in read_table(spark, small_corpus, "documents").collect()
    }
    pieces = packed_pieces(spark, small_corpus).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * math.ceil(
        total_tokens / 1024
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert packed_pieces(spark, write_tables(tmp_path)).collect() == []
