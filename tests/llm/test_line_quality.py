"""Tests for the line-level conditional random field (CRF) quality model."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm.corpus import read_table
from shelflake.llm.line_features import FEATURES, LineBatch
from shelflake.llm.line_quality import LinearChainBatch, LineQualityModel
from shelflake.llm.queries import document_quality, with_quality_scores
from tests.llm.made_up import (
    LABELS_SCHEMA,
    make_dataframe,
    junk,
    make_edge_case_documents,
    generate_prose,
)
from tests.support.plans import get_formatted_plan

TRAINING_DOCUMENTS = [
    (doc_id, generate_prose(doc_id) if doc_id % 3 else junk(doc_id))
    for doc_id in range(150)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]


@pytest.fixture(scope="module")
def model(spark) -> LineQualityModel:
    edge_case_labels = [(9000, 0), (9001, 1), (9005, 1), (9100, None)]
    return LineQualityModel.fit(
        make_dataframe(spark, TRAINING_DOCUMENTS + make_edge_case_documents()),
        make_dataframe(spark, TRAINING_LABELS + edge_case_labels, LABELS_SCHEMA),
    )


def test_forward_backward_matches_brute_force():
    lines = LineBatch.of(pa.array(["a\nb\nc\nd", "", "e", "f\ng"]))
    emission_scores = np.random.default_rng(1).normal(0, 2, 7)
    transition_weight = 1.3
    labellings = np.array(list(product((0, 1), repeat=7)))
    agreements = sum(labellings[:, i] == labellings[:, i + 1] for i in (0, 1, 2, 5))
    weights = np.exp(labellings @ emission_scores + transition_weight * agreements)

    chains = LinearChainBatch(lines, emission_scores, transition_weight)
    assert chains.log_partition == pytest.approx(np.log(weights.sum()))
    assert chains.good == pytest.approx(weights @ labellings / weights.sum())
    assert chains.agreements == pytest.approx(weights @ agreements / weights.sum())


def test_line_features_are_independent_of_other_documents():
    text = "go go GO! 42 #x\n\n  One two three.\nOne two three."
    single_doc = LineBatch.of(pa.array([text]))
    multi_doc = LineBatch.of(pa.array(["One two three.\ngo", text, "go"]))
    assert single_doc.numbers.tolist() == [0, 2, 3]
    np.testing.assert_array_equal(single_doc.features, multi_doc.features[2:5])
    features_by_name = dict(zip(FEATURES, single_doc.features.T, strict=True))
    for name in (
        "doubled_words",
        "capital_words",
        "numeric_words",
        "symbol_words",
        "exclaimed_words",
    ):
        assert features_by_name[name] == pytest.approx([0.2, 0, 0])
    assert features_by_name["repeats_a_line"].tolist() == [0, 0, 1]
    assert features_by_name["repeated_phrases"] == pytest.approx([0, 0, 1 / 3])


def test_lines_are_classified_and_weighted_by_length(spark, model):
    text = "\n".join(
        [
            generate_prose(500, 150),
            junk(500, 60),
            junk(504, 60),
            generate_prose(501, 150),
        ]
    )
    row = model.score(make_dataframe(spark, [(1, text)])).first()
    is_good = [line.good > 0.5 for line in row.lines]
    assert is_good[:4] + is_good[-4:] == [True] * 8 and is_good[5:7] == [False] * 2
    _, lengths, marginals = zip(*row.lines, strict=True)
    assert row.score == pytest.approx(np.average(marginals, weights=lengths))


def test_scores_edge_case_rows_without_shuffle(spark, model):
    scored_df = model.score(make_dataframe(spark, make_edge_case_documents()))
    assert "Exchange" not in get_formatted_plan(scored_df)
    rows = scored_df.select("doc_id", "score", "words").collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(make_edge_case_documents()) and {
        row.words for row in rows
    } == {"extra"}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9000] == scores[9001] == scores[9002] == 0
    assert min(scores[9005], scores[9100], scores[None]) > 0.9


def test_handles_empty_labels_or_documents(spark, model):
    untrained_model = LineQualityModel.fit(
        make_dataframe(spark, TRAINING_DOCUMENTS),
        make_dataframe(spark, [], LABELS_SCHEMA),
    )
    assert untrained_model.score(
        make_dataframe(spark, TRAINING_DOCUMENTS[:1])
    ).first().score == pytest.approx(0.5)
    assert model.score(make_dataframe(spark, [])).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark):
    flipped_labels = [
        (doc_id, label if zlib.crc32(str(doc_id).encode()) % 5 else 1 - label)
        for doc_id, label in TRAINING_LABELS
    ]

    def compute_scores(labels):
        scored_df = with_quality_scores(
            make_dataframe(spark, TRAINING_DOCUMENTS),
            make_dataframe(spark, labels, LABELS_SCHEMA),
        )
        return dict(scored_df.select("doc_id", "score").collect())

    assert flipped_labels != TRAINING_LABELS and compute_scores(
        flipped_labels
    ) == compute_scores(TRAINING_LABELS)


def test_accuracy_on_held_out_documents(spark, large_corpus):
    predictions_df = document_quality(spark, large_corpus).join(
        read_table(spark, large_corpus, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        predictions_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
