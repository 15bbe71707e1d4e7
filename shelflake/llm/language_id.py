"""Bayesian language identification from a document's text, declared language and host.

    posterior(language)  ∝  P(text | language) · P(declared | language) · P(language | host)

Each text's likelihoods act as soft votes, which are aggregated to estimate the other two factors.
Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD
towards the corpus. Each level excludes the votes of the level below, so no text reinforces itself.
A long text outweighs a wrong declaration, while a short one relies more on its host's prior.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.corpus import document_key, row_key, sanitize_text
from shelflake.llm.language_model import UNDETERMINED, LanguageModel
from shelflake.llm.web import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from shelflake.operators.frames import from_records
from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.joins import Salt, salted_left_join, skew_join
from shelflake.session import materialize

# The country-code TLDs in which each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Prior odds multiplier for the dominant language of a country-code TLD.
_COUNTRY_ODDS = 10.0

# Prior probability that a declared language is correct.
_DECLARED_LANGUAGE_ACCURACY = 0.8

# Smoothing strength: the prior's weight as a pseudo-count of texts.
_SMOOTHING = 5.0


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Build the `identify_languages` input from pages with `page_id`, `url` and `html` columns."""
    html = sanitize_text("html")
    return pages.select(
        row_key("page_id", html).alias("key"),
        extract_visible_text(html).alias("text"),
        extract_declared_language(html).alias("declared"),
        extract_host(sanitize_text("url")).alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Build the `identify_languages` input from documents, with a null `declared` and `source` as `host`."""
    return documents.select(
        document_key().alias("key"),
        F.col("text").cast("string"),
        F.lit(None).cast("string").alias("declared"),
        F.lower(sanitize_text("source")).alias("host"),
    )


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    *,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Predict a `language` and `confidence` for each row of `key`, `text`, `declared` and `host`.

    `text_language` is the prediction from the text alone. `kept` is true if the language is in `accepted`
    (by default, all trained languages) and the confidence is at least `min_confidence`.

    Texts that are null, empty or have no letters are undetermined with confidence 0 and contribute no
    votes. Texts that match no trained language are also undetermined. A null `declared` provides no
    evidence, and null hosts are treated as a single host. Ties are broken by language name. Duplicate
    rows are all counted and returned, and other columns are ignored. Texts are read once and never shuffled.
    """
    spark = evidence.sparkSession
    languages = model.languages
    accepted = languages[:-1] if accepted is None else accepted
    votes = model.likelihoods(spark, sanitize_text()).alias("votes")
    declared = F.col("declared").cast("string")
    scored = materialize(
        evidence.select("key", declared, sanitize_text("host").alias("host"), votes),
        "votes",
    )
    # Declared languages unknown to the model are all mapped to UNDETERMINED.
    declaration = F.when(declared.isNull(), "").when(
        declared.isin(*languages), declared
    )
    scored = scored.withColumn("claim", declaration.otherwise(UNDETERMINED))

    votes_by_declaration = {
        row.claim: np.array(row.votes)
        for row in _sum_votes_by_key(scored, "claim", languages).collect()
    }
    corpus_votes = sum(votes_by_declaration.values(), np.ones(len(languages)))
    priors = _estimate_host_priors(scored, languages, corpus_votes / corpus_votes.sum())
    declaration_likelihoods = from_records(
        spark,
        _estimate_declaration_likelihoods(votes_by_declaration, languages),
        "claim string, fit array<double>",
    )
    scored = salted_left_join(
        scored, priors, Salt("host", find_hot_keys("host", scored), ["key"])
    )
    scored = scored.join(F.broadcast(declaration_likelihoods), "claim")

    prior = _smooth_votes("host_votes", "votes", "domain_prior")
    posteriors = scored.withColumn(
        "odds", _multiply_arrays(_multiply_arrays("votes", "fit"), prior)
    )
    language = _argmax_language("odds", languages)
    confidence = F.coalesce(
        F.try_divide(F.array_max("odds"), _sum_array("odds")), F.lit(0.0)
    )
    return posteriors.select(
        "key",
        language.alias("language"),
        confidence.alias("confidence"),
        (language.isin(list(accepted)) & (confidence >= min_confidence)).alias("kept"),
        _argmax_language("votes", languages).alias("text_language"),
        "declared",
        "host",
    )


def _estimate_declaration_likelihoods(
    votes: dict[str, np.ndarray], languages: Sequence[str]
) -> list[dict]:
    """Estimate P(declared | language) for each declaration. An empty string means no declaration."""
    declared_votes = sum(
        (total for declaration, total in votes.items() if declaration),
        np.zeros(len(languages)),
    )
    priors = _DECLARED_LANGUAGE_ACCURACY * np.eye(len(languages)) + (
        1 - _DECLARED_LANGUAGE_ACCURACY
    ) / len(languages)
    likelihoods = {
        declaration: (votes.get(declaration, 0) + _SMOOTHING * prior)
        / (declared_votes + _SMOOTHING)
        for declaration, prior in zip(languages, priors, strict=True)
    }
    likelihoods[""] = np.ones(len(languages))
    return [
        {"claim": declaration, "fit": likelihood.tolist()}
        for declaration, likelihood in likelihoods.items()
    ]


def _estimate_host_priors(
    scored: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `domain_prior` estimated from the other hosts."""
    hosts = materialize(_sum_votes_by_key(scored, "host", languages), "hosts")
    hosts = hosts.withColumns(
        {"domain": extract_domain(F.col("host")), "suffix": extract_tld(F.col("host"))}
    )
    hierarchy = hosts
    for level in ("domain", "suffix"):
        level_votes = _sum_votes_by_key(hosts, level, languages).withColumnRenamed(
            "votes", f"{level}_votes"
        )
        hierarchy = skew_join(hierarchy, level_votes, level)
    tld_matches = (
        F.col("suffix").isin(list(COUNTRY_SUFFIXES.get(language, ())))
        for language in languages
    )
    boosts = F.array(
        *(F.when(is_match, _COUNTRY_ODDS).otherwise(1.0) for is_match in tld_matches)
    )
    priors = (
        hierarchy.withColumn(
            "corpus_prior", _multiply_arrays(F.lit(corpus_prior.tolist()), boosts)
        )
        .withColumn(
            "suffix_prior",
            _smooth_votes("suffix_votes", "domain_votes", "corpus_prior"),
        )
        .withColumn(
            "domain_prior", _smooth_votes("domain_votes", "votes", "suffix_prior")
        )
    )
    return materialize(
        priors.selectExpr("host", "votes AS host_votes", "domain_prior"), "priors"
    )


def _sum_votes_by_key(df: DataFrame, key: str, languages: Sequence[str]) -> DataFrame:
    sums = (F.sum(F.col("votes")[index]) for index in range(len(languages)))
    return df.groupBy(key).agg(F.array(*sums).alias("votes"))


def _smooth_votes(votes: str, excluded_votes: str, parent_prior: str) -> Column:
    """Return unnormalized Dirichlet means: leave-one-out votes plus pseudo-counts from the parent prior."""
    other_votes = F.zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    pseudo_counts = _multiply_arrays(
        parent_prior,
        F.array_repeat(_SMOOTHING / _sum_array(parent_prior), F.size(parent_prior)),
    )
    return F.zip_with(other_votes, pseudo_counts, lambda x, y: x + y)


def _multiply_arrays(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _sum_array(values: str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _argmax_language(odds: str, languages: Sequence[str]) -> Column:
    max_odds = F.array_max(odds)
    language = F.element_at(
        F.lit(list(languages)), F.array_position(odds, max_odds).cast("int")
    )
    return F.when(max_odds > 0, language).otherwise(UNDETERMINED)
