"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from shelflake.session import materialize
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    edited,
    make_dataframe,
    junk,
    make_edge_case_documents,
    generate_prose,
    write_tables,
)

TO_CYRILLIC = str.maketrans("abdefghilnorstwyAEHILNOTRW", "абдефгхилнорствыАЕХИЛНОТРВ")


def test_each_stage_drops_expected_documents(spark, tmp_path, library_ids):
    languages = enumerate(["en", "de"] * 50)
    clean_rows = [
        (doc_id, generate_prose(doc_id + 50, 100, lang), lang, "shop")
        for doc_id, lang in languages
    ]
    low_quality_rows = [
        (doc_id, junk(doc_id), "en", "shop") for doc_id in range(100, 140)
    ]
    cyrillic_row = (200, generate_prose(200).translate(TO_CYRILLIC), None, "shop")
    duplicate_rows = [
        (300, clean_rows[7][1], "de", None),
        (301, edited(clean_rows[8][1], 1, 1), "en", "shop"),
    ]
    edge_case_rows = [
        row
        for row in make_edge_case_documents()
        if row[0] in (9000, 9001, 9002, 9005, 9100, 9101, None)
    ]
    data_dir = write_tables(
        tmp_path,
        labels=[(row[0], int(row[0] < 100)) for row in clean_rows + low_quality_rows],
    )
    rows = [
        *clean_rows,
        *low_quality_rows,
        cyrillic_row,
        *duplicate_rows,
        *edge_case_rows,
    ]

    documents_df, previous_ids, dropped_by_stage = (
        make_dataframe(spark, rows),
        {row[0] for row in rows},
        {},
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        assert documents_df.columns == DOCUMENTS_SCHEMA.names
        retained_texts = {row.doc_id: row.text for row in documents_df.collect()}
        dropped_by_stage[name], previous_ids = (
            previous_ids - retained_texts.keys(),
            set(retained_texts),
        )

    assert dropped_by_stage == {
        "quality": {*range(100, 140), 9000, 9001, 9002},
        "language": {200},
        "near_duplicates": {300, 301},
    }
    token_counts = dict(
        pack(spark, documents_df, data_dir).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(library_ids(text)) for doc_id, text in retained_texts.items()
    }


def test_language_stage_handles_edge_cases_and_missing_labels(spark):
    retained_rows = corpus_pipeline.keep_known_languages(
        spark, make_dataframe(spark, make_edge_case_documents()), ""
    ).collect()
    ids = [row.doc_id for row in retained_rows]
    assert (
        not {9000, 9001, 9002, 9004} & set(ids)
        and {9005, 9101, None} <= set(ids)
        and ids.count(9100) == 2
    )
    assert (
        corpus_pipeline.keep_known_languages(
            spark, make_dataframe(spark, [(1, "text")]), ""
        ).count()
        == 1
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
