"""Tests for text statistics and quality rules whose weights are learned without labels."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm.corpus import read_table
from shelflake.llm.quality_rules import Rule, VoteModel, apply_quality_rules
from shelflake.llm.queries import rule_verdicts
from shelflake.llm.sql import BASE_COUNTS_SQL
from shelflake.llm.text_counts import text_counts
from tests.llm.made_up import (
    make_dataframe,
    junk,
    make_edge_case_documents,
    generate_prose,
    write_tables,
)
from tests.support.compare import assert_matches_sql
from tests.support.plans import get_formatted_plan


def test_counts_match_hand_computed_values(spark):
    text = "a b c d e f\n \nX🙂 #1 |\na b c d e f\n\na b c d e"
    row = text_counts(make_dataframe(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (19, 23, 2)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 17)
    assert (row.n_lines, row.n_distinct_words, row.n_stop_words, row.n_capitals) == (
        4,
        8,
        3,
        1,
    )


def test_counts_match_reference_sql(spark, small_corpus, tmp_path):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "b ", "<\n"], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    texts = [*(row[1] for row in make_edge_case_documents()), *repetitive_texts]
    for data_dir in (small_corpus, write_tables(tmp_path, documents=enumerate(texts))):
        counts_df = rule_verdicts(spark, data_dir).drop(
            "kept", "probability", "objections"
        )
        assert_matches_sql(counts_df.toArrow(), BASE_COUNTS_SQL, data_dir)


def test_tokenizes_once_without_python_udfs_or_shuffle(spark, small_corpus):
    plan = get_formatted_plan(text_counts(read_table(spark, small_corpus, "documents")))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == plan.count("xxhash64") == 1


def test_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(4)
    accuracies = [0.97, 0.9, 0.85, 0.7, 0.55]
    true_labels = np.where(rng.random(30_000) < 0.75, 1, -1)
    votes = {}
    for i, accuracy in enumerate(accuracies):
        is_correct, has_vote = rng.random((2, len(true_labels))) < [[accuracy], [0.8]]
        votes[f"vote{i}"] = np.where(is_correct, true_labels, -true_labels) * has_vote
    rules = [Rule(name, f"{name} = 1", f"{name} = -1") for name in votes]
    model = VoteModel.fit(spark.createDataFrame(pa.table(votes)), rules)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)

    cases_df = spark.createDataFrame(
        [(1, 0, 0, -1, -1), (-1, 0, 0, 1, 1), (0, 0, 0, 0, 0)], list(votes)
    )
    best_rule_accepts, best_rule_rejects, all_abstain = (
        row[0] for row in cases_df.select(model.posterior).collect()
    )
    assert (
        best_rule_accepts > 0.9
        and best_rule_rejects < 0.5
        and all_abstain == pytest.approx(model.good_share)
    )


def test_rejects_low_quality_text_but_tolerates_single_rule_violation(spark):
    clean_texts = [
        generate_prose(seed) + "\nAmen." * 4 * (seed % 10 == 0) for seed in range(300)
    ]
    rows = [
        *enumerate([*clean_texts, *map(junk, range(60))]),
        *make_edge_case_documents(),
    ]
    results = apply_quality_rules(make_dataframe(spark, rows)).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows)
    assert [by_id[doc_id].kept for doc_id in range(360)] == [True] * 300 + [False] * 60
    assert by_id[10].objections == ["repeated_lines"]
    assert all(
        by_id[doc_id].base_failed and not by_id[doc_id].kept
        for doc_id in (9000, 9001, 9003, 9007)
    )
    assert by_id[None].kept and by_id[9100].kept


def test_predictions_agree_with_unseen_labels(spark, small_corpus):
    predictions_df = rule_verdicts(spark, small_corpus).join(
        read_table(spark, small_corpus, "labels"), "doc_id"
    )
    base_passed_df = predictions_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rate_by_label = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_dataframe(spark, [])).collect() == []
