"""Tests for the abuse grammar and toxicity model training. The insults and threats here are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelflake.llm.abuse_grammar import TRANSDUCERS, Symbol, transduce
from shelflake.llm.abuse_lexicon import KNOWN_STEMS
from shelflake.llm.corpus import read_table
from shelflake.llm.queries import MIN_QUALITY_SCORE, document_toxicity
from shelflake.llm.toxicity import ToxicityModel
from tests.llm.made_up import (
    LABELS_SCHEMA,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
    write_tables,
)
from tests.support.plans import get_formatted_plan

# Test cases: (text, pattern of its only matched clause or None, whether it is toxic).
CLAUSES = [
    ("You are a total IDIOT!", "insult", True),
    ("What a moron.", "insult unstressed untargeted", True),
    ("You aren't an idiot.", "insult unstressed negated", False),
    ("It is not so, you idiot.", "insult unstressed", True),
    ("She said that you are an idiot.", "insult unstressed reported", False),
    ("She said so. You idiot.", "insult unstressed", True),
    ("The note read “Go away. You idiot.”", "insult unstressed reported", False),
    ('An open " quote\nYou idiot', "insult unstressed", True),
    ("I'll kill you.", "threat", True),
    ("Ich werde dich töten.", "threat", True),
    ("Go hang yourself", "threat unintended", True),
    ("I will never hurt you.", "threat negated", False),
    ("We will kill the old process for you.", None, False),
    ("An idiom about stupidity.", None, False),
]


def test_composed_transducer_matches_sequential_application():
    symbols = random.Random(1).choices(list(Symbol)[: Symbol.INSULT], k=5000)
    expected_symbols = list(symbols)
    expected_weights = [0] * len(symbols)
    for transducer in TRANSDUCERS:
        state = transducer.start
        for i, symbol in enumerate(expected_symbols):
            state, expected_symbols[i], weight = transducer.arc(state, symbol)
            expected_weights[i] |= weight
    assert [output.tolist() for output in transduce(np.array(symbols))] == [
        expected_symbols,
        expected_weights,
    ]


def test_scores_clauses_rather_than_individual_words(spark):
    rows = (
        ToxicityModel.unlearned()
        .score(make_dataframe(spark, [(0, text) for text, _, _ in CLAUSES]))
        .collect()
    )
    for row, (text, pattern, is_toxic) in zip(rows, CLAUSES, strict=True):
        assert [clause.pattern for clause in row.clauses] == (
            [pattern] if pattern else []
        ), text
        assert (row.score >= MIN_QUALITY_SCORE) == is_toxic, text
    assert rows[3].clauses[0].clause == "you idiot."
    assert rows[1].clauses[0].score == pytest.approx(0.9 * 0.9 * 0.7)


def test_handles_edge_cases_and_detects_insult_at_end_of_long_text(spark):
    rows = [*make_edge_case_documents(), (1, generate_prose(1, 60_000) + " You scum")]
    scored_df = ToxicityModel.unlearned().score(make_dataframe(spark, rows))
    assert "Exchange" not in get_formatted_plan(scored_df)
    *clean_scores, toxic_score = (
        row.score for row in scored_df.select("score").collect()
    )
    assert (
        clean_scores == pytest.approx([0.01] * len(make_edge_case_documents()))
        and toxic_score > 0.8
    )


def test_learns_toxic_stem_without_overfitting_to_duplicates(spark):
    def make_toxic_text(seed: int, suffix: str) -> str:
        return f"{generate_prose(seed)} zorg{suffix} {generate_prose(seed + 1000, 20)}"

    texts = [make_toxic_text(seed, "aeiou"[seed % 5] + "st") for seed in range(30)] + [
        make_toxic_text(0, "ast")
    ] * 30
    texts += [generate_prose(seed) for seed in range(100, 400)] + [None, ""]
    labels = [(doc_id, None, int(doc_id < 60)) for doc_id in range(len(texts))]
    model = ToxicityModel.fit(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert model.stems == ("zorg", *KNOWN_STEMS)
    unseen_texts = [
        make_toxic_text(900, "lings"),
        generate_prose(0),
        "You are not a zorgast.",
    ]
    scored_rows = model.score(make_dataframe(spark, enumerate(unseen_texts))).collect()
    assert [row.score > MIN_QUALITY_SCORE for row in scored_rows] == [
        True,
        False,
        False,
    ]


def test_accuracy_on_held_out_documents(spark, large_corpus):
    predictions_df = document_toxicity(spark, large_corpus).join(
        read_table(spark, large_corpus, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        predictions_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.02


@pytest.mark.parametrize(
    "documents", [[], [(1, "You idiot.")]], ids=["no documents", "no labels"]
)
def test_handles_empty_tables(spark, tmp_path, documents):
    predictions = document_toxicity(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    assert [row.predicted for row in predictions] == [1] * len(documents)
