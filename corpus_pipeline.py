"""Build packed training sequences from raw documents: quality and language filters, deduplication, packing.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
All stages but the last are filters that return the retained rows unchanged, with the `documents` schema.
Any extra columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.corpus import read_table, exclude_documents
from shelflake.llm.jaccard_join import JaccardJoin
from shelflake.llm.language_id import extract_document_evidence, identify_languages
from shelflake.llm.language_model import UNDETERMINED, LanguageModel
from shelflake.llm.queries import (
    MIN_QUALITY_SCORE,
    pieces_when_packed,
    with_quality_scores,
)
from shelflake.session import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the line classifier, including those with null or blank text.

    The classifier is trained on the `labels` table. Duplicate rows are kept or dropped together.
    """
    scored = with_quality_scores(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored.where(F.col("score") >= MIN_QUALITY_SCORE).select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or no confident match to any language in the `lang` column.

    Rows with a null `lang` or `source` are classified normally. Duplicate rows are kept or dropped together.
    If no row has a language label, there is no training data and all rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = LanguageModel.fit(docs)
    if model.languages == (UNDETERMINED,):
        return docs
    predictions = identify_languages(extract_document_evidence(docs), model)
    return exclude_documents(docs, predictions.where("NOT kept").select("key"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest `doc_id` per group.

    A null `doc_id` sorts last. Texts with no words never match other documents.
    """
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed sequence. Null text yields only the end token."""
    return pieces_when_packed(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
