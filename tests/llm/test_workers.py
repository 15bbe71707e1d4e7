"""Tests for the utilities shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflake.llm import words as words_module
from shelflake.llm.corpus import sample_labelled_documents, sanitize_text
from shelflake.llm.fitting import fit_map_weights
from shelflake.llm.words import WordEncoder, TokenizedTexts
from shelflake.llm.workers import per_group, map_groups
from shelflake.session import setting
from tests.llm.made_up import LABELS_SCHEMA, make_dataframe

TEXTS = st.lists(st.text("ab é\n\t 　"), min_size=1, max_size=5)


def words_by_text(tokenized: TokenizedTexts) -> list[list]:
    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        words[start:end]
        for start, end in zip(
            tokenized.offsets[:-1], tokenized.offsets[1:], strict=True
        )
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_spaced_tokens_round_trip(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert words_by_text(TokenizedTexts.bare(sliced)) == [
        [w.decode() for w in t.encode().split()] for t in texts
    ]
    assert [
        b"".join(words).decode()
        for words in words_by_text(TokenizedTexts.spaced(sliced))
    ] == texts


def test_encoder_caches_words_and_stays_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(words_module, "_REMEMBERED_WORDS", 4)
    cache_misses = []
    encoder = WordEncoder(lambda words: cache_misses.extend(words) or words, "u1")
    for text in ("a b b", "a b c", "d e f g", "a c g"):
        assert (
            encoder.encode(TokenizedTexts.spaced(pa.array([text])))[0].tobytes()
            == text.encode()
        )
    assert cache_misses.count(b"a") == cache_misses.count(b" b") == 1
    assert cache_misses.count(b" c") == 2


def test_reassembles_groups_spanning_arrow_batches(spark):
    df = spark.range(200).selectExpr("bigint(sqrt(id)) AS root")
    count_rows = per_group(
        lambda group: [pa.table({"root": group["root"][:1], "size": [group.num_rows]})]
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = dict(
            map_groups(df, ["root"], count_rows, "root long, size long").collect()
        )
    assert actual == dict(df.groupBy("root").count().collect())


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xff").cast("string").alias("text"))
    assert invalid_df.select(sanitize_text()).first()[0] == "a�"


def test_sample_respects_limit_and_deduplicates_labelled_ids(spark):
    documents_df = make_dataframe(spark, [(doc_id, "text") for doc_id in range(30)] * 2)
    edge_case_labels = [(3, 0), (25, None), (26, 7), (None, 1)]
    labels_df = make_dataframe(
        spark, [(doc_id, 1) for doc_id in range(20)] + edge_case_labels, LABELS_SCHEMA
    )
    sample = sample_labelled_documents(documents_df, labels_df, "quality", 99).collect()
    assert sorted(row.doc_id for row in sample) == list(range(20))
    assert sample_labelled_documents(documents_df, labels_df, "quality", 5).count() == 5


def test_fitted_weights_match_ridge_solution():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(50, 6))
    targets = rng.normal(size=50)

    def squared_error(weights):
        errors = inputs @ weights - targets
        return errors @ errors / 2, errors @ inputs

    expected = np.linalg.solve(inputs.T @ inputs + 2 * np.eye(6), targets @ inputs)
    np.testing.assert_allclose(
        fit_map_weights(squared_error, np.zeros(6), 2), expected, atol=2e-3
    )
