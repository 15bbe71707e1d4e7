"""Tests for language identification from text, HTML markup and URLs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelflake.llm.corpus import read_table
from shelflake.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from shelflake.llm.language_model import LanguageModel
from shelflake.llm.queries import corpus_languages
from shelflake.llm.web import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from tests.llm.made_up import (
    PAGES_SCHEMA,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
    write_tables,
)

# This word is equally frequent in every language, so it carries no signal on its own.
SHARED_WORD = "kiwikiwi"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (0, f"{generate_prose(seed, 99, lang)} {SHARED_WORD}", lang)
        for lang in ("de", "en", "es")
        for seed in range(30)
    ]
    return LanguageModel.fit(
        make_dataframe(spark, [*rows, (1, None, "en"), (2, "unlabelled", None)])
    )


@pytest.fixture(scope="module")
def identified(as_if_large, model) -> dict:
    pages = {
        "host": ("http://shop.laden.com/x", SHARED_WORD),
        "domain": ("http://new.tienda.com/", SHARED_WORD),
        "learned suffix": ("http://new.cat/", SHARED_WORD),
        "country suffix": ("http://unseen.at/", SHARED_WORD),
        "declared": ("http://one.org/", f'<html lang="es-MX">{SHARED_WORD}'),
        "nothing": ("http://two.net/", SHARED_WORD),
        "wrongly declared": (
            "http://shop.laden.com/y",
            f'<html lang="de">{generate_prose(7, 80, "en")}',
        ),
        "unknown declared": (None, f'<html lang="fi">{generate_prose(8, 80, "es")}'),
        "empty": ("http://shop.laden.com/z", '<html lang="de"><p>42</p>'),
        "null": (None, None),
    }
    host_languages = [
        ("shop.laden.com", "de"),
        ("www.tienda.com", "es"),
        ("news.com", "en"),
    ] * 30
    host_languages += [(f"site{i}.cat", "es") for i in range(15)]
    background_pages = [
        (f"https://{host}/", f"<html lang={lang}>{generate_prose(9, 40, lang)}")
        for host, lang in host_languages
    ]
    rows = [
        (page_id, *page)
        for page_id, page in enumerate([*pages.values(), *background_pages])
    ]
    predictions = identify_languages(
        extract_page_evidence(make_dataframe(as_if_large, rows, PAGES_SCHEMA)), model
    ).collect()
    assert len(predictions) == len(rows)
    return dict(zip(pages, sorted(predictions), strict=False))


@pytest.mark.parametrize(
    "case, language",
    [
        ("host", "de"),
        ("domain", "es"),
        ("learned suffix", "es"),
        ("country suffix", "de"),
        ("declared", "es"),
    ],
)
def test_metadata_determines_language_of_ambiguous_text(identified, case, language):
    assert (identified[case].language, identified[case].kept) == (language, True)


def test_long_text_overrides_metadata_and_low_confidence_is_rejected(identified):
    assert (
        identified["wrongly declared"].language,
        identified["wrongly declared"].declared,
    ) == ("en", "de")
    assert identified["unknown declared"].language == "es"
    assert identified["nothing"].confidence < 0.6 and not identified["nothing"].kept
    for case in ("empty", "null"):
        assert identified[case][1:4] == ("und", 0, False)


def test_handles_edge_cases_and_keeps_only_accepted_languages(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, generate_prose(1, 50, "de")),
        (2, "Съешь же ещё этих мягких булок"),
    ]
    predictions = identify_languages(
        extract_document_evidence(make_dataframe(spark, rows)), model, accepted=["en"]
    ).collect()
    predictions_by_id = {row.key.id: (row.language, row.kept) for row in predictions}
    assert len(predictions) == len(rows)
    assert {predictions_by_id[doc_id] for doc_id in (9000, 9001, 9002, 9004, 2)} == {
        ("und", False)
    }
    assert {predictions_by_id[doc_id] for doc_id in (9005, 9100, 9101)} == {
        ("en", True)
    }
    assert predictions_by_id[1] == ("de", False)


def test_parses_html_and_urls(spark):
    html = '<nav>menu</nav><script>a="</p>"</script><!-- <b> -->one&amp;<p\nid=1>two 1 < 2<style>open'
    host = extract_host(F.lit(" HTTPS://me@WWW.Shop.co.uk.:80/a@b"))
    result_df = spark.range(1).select(
        F.regexp_replace(extract_visible_text(F.lit(html)), " +", " "),
        extract_declared_language(F.lit("<HTML dir=ltr xml:lang='DE-at'>")),
        extract_declared_language(
            F.lit('<html><meta content="fr" http-equiv="Content-Language">')
        ),
        extract_declared_language(F.lit('<html lang=""><p lang="es">')),
        host,
        extract_domain(host),
        extract_tld(host),
        extract_domain(F.lit("intranet")),
    )
    row = result_df.first()
    assert row[:4] == (" one two 1 < 2 ", "de", "fr", None)
    assert row[4:] == ("www.shop.co.uk", "shop.co.uk", "uk", "intranet")


def test_accuracy_on_held_out_documents_and_on_pages(spark, small_corpus):
    documents_df = read_table(spark, small_corpus, "documents")
    predictions_df = corpus_languages(spark, small_corpus).join(
        documents_df, "doc_id", "left"
    )
    is_correct = F.expr("int(kept AND language = coalesce(lang, declared))")
    accuracies = (
        predictions_df.where("held_out OR doc_id IS NULL")
        .groupBy("held_out")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert len(accuracies) == 2 and all(accuracy > 0.98 for _, accuracy in accuracies)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_languages(spark, write_tables(tmp_path)).collect() == []
