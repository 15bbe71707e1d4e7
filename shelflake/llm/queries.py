"""Queries that run each operator on its full input table with standard settings.

Every query takes a Spark session and a directory containing the Parquet tables `documents`, `labels`,
`pages` and `embeddings`. Any output files are written to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.byte_pairs import BytePairTokenizer
from shelflake.llm.corpus import id_from_key, in_fold, read_table
from shelflake.llm.embedding_dedup import CosineJoin
from shelflake.llm.jaccard_join import JaccardJoin
from shelflake.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from shelflake.llm.language_model import LanguageModel
from shelflake.llm.line_quality import LineQualityModel
from shelflake.llm.packing import pack_documents
from shelflake.llm.quality_rules import apply_quality_rules
from shelflake.llm.sentence_pieces import encode_pieces
from shelflake.llm.toxicity import ToxicityModel
from shelflake.llm.training_shards import ShardLayout, TrainingShards
from shelflake.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_vocabulary,
)
from shelflake.llm.warc_reader import read_archives
from shelflake.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from shelflake.runs import YEAR_END
from shelflake.session import scratch_dir

# Decision threshold: classifiers predict label 1 for scores at or above this value.
MIN_QUALITY_SCORE = 0.3


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's quality score, line count and bad line count.

    One fifth of the documents are marked `held_out`, and their labels are excluded from training.
    """
    scored = with_quality_scores(
        read_table(spark, table_dir, "documents"),
        read_table(spark, table_dir, "labels"),
    )
    n_bad_lines = F.size(F.filter("lines", lambda line: line["good"] < 0.5)).alias(
        "n_bad_lines"
    )
    return _select_predictions(
        scored, in_fold(0, 5), F.size("lines").alias("n_lines"), n_bad_lines
    )


def with_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a line quality model, excluding the held-out labels, and score all documents."""
    return LineQualityModel.fit(documents, labels.where(~in_fold(0, 5))).score(
        documents
    )


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched clauses. A quarter of the labels are held out."""
    documents = read_table(spark, table_dir, "documents")
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        documents, read_table(spark, table_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.score(documents), held_out, F.col("clauses"))


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    path = scratch_dir(spark, "warc")
    write_archives(read_table(spark, table_dir, "pages"), path, YEAR_END.at)
    return read_archives(spark, path).select(
        F.col("headers")[PAGE_ID.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("headers")[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def sentence_piece_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    documents = read_table(spark, table_dir, "documents")
    encoded = encode_pieces(
        documents, read_vocabulary(SENTENCEPIECE_MODEL_FILE), verify=True
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), "decodes_to_text"
    )


def training_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write training shards and return each sequence's location and CRC32 check result (`intact`)."""
    tokenizer = BytePairTokenizer(read_vocabulary(BYTE_BPE_FILE))
    layout = ShardLayout("epoch-1", dtype=tokenizer.dtype)
    sequences = pack_documents(
        read_table(spark, table_dir, "documents"), tokenizer, window=layout.window
    )
    shards = TrainingShards.write(sequences, scratch_dir(spark, "shards"), layout)
    read_checksums = shards.read(spark).select(
        "slot", F.crc32("record").alias("read_crc32")
    )
    # Force a sort-merge join: Spark estimates one record per shard and would otherwise broadcast them.
    return (
        shards.index(spark)
        .join(read_checksums.hint("merge"), "slot", "left")
        .selectExpr(
            "slot",
            f"slot div {layout.shard_sequences} AS shard",
            f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
            "sequence_id",
            "n_tokens",
            "pieces",
            "record_crc32",
            "record_crc32 <=> read_crc32 AS intact",
        )
    )


def packed_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed sequence of at most 1,024 tokens."""
    return pieces_when_packed(read_table(spark, table_dir, "documents"))


def pieces_when_packed(documents: DataFrame) -> DataFrame:
    """Pack the documents into sequences and return one row per document chunk.

    `ids_crc32` is computed from the packed sequence, over the chunk's little-endian 32-bit token ids.
    """
    sequences = pack_documents(
        documents, BytePairTokenizer(read_vocabulary(BYTE_BPE_FILE)), dtype="<u4"
    )
    checksum = (
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32"
    )
    chunks = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return chunks.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine >= 0.95), connected component and `kept` flag."""
    return CosineJoin().groups(read_table(spark, table_dir, "embeddings"))


def corpus_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has a `page_id` or a `doc_id`.

    The text model is trained on the documents' `lang` labels, excluding the fifth marked `held_out`.
    """
    documents = read_table(spark, table_dir, "documents")
    model = LanguageModel.fit(documents.where(~in_fold(0, 5)))
    page_evidence = extract_page_evidence(read_table(spark, table_dir, "pages"))
    page_evidence = page_evidence.withColumn(
        "key", F.struct(id_from_key("key").alias("page_id"))
    )
    doc_evidence = extract_document_evidence(documents).withColumn(
        "key", F.struct(id_from_key("key").alias("doc_id"))
    )
    predictions = identify_languages(
        doc_evidence.unionByName(page_evidence, allowMissingColumns=True), model
    )
    return predictions.select("key.*", *predictions.columns[1:]).withColumn(
        "held_out", in_fold(0, 5)
    )


def rule_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's main text statistics and whether it passes the weighted quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = apply_quality_rules(read_table(spark, table_dir, "documents"))
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability", "objections"
    )


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's cluster and neighbour count (Jaccard >= 0.8 over five-word shingles)."""
    return JaccardJoin().groups(read_table(spark, table_dir, "documents"))
