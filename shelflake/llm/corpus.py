"""Shared corpus helpers for reading tables, sanitizing text, building row keys and sampling labelled rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.joins import broadcast_if_small
from shelflake.session import configure_session

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{table_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def hash_word_ngrams(words_column: str, width: int) -> Column:
    """Return a 64-bit hash of each n-gram of length `width` in the array column `words_column`."""
    num_ngrams = F.size(words_column) - (width - 1)
    starts = F.when(num_ngrams > 0, F.sequence(F.lit(0), num_ngrams - 1)).otherwise(
        F.array()
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(words_column, start + i) for i in range(width))
        ),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_column = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, struct)
    field_names = df.schema[temp_column].dataType.fieldNames()
    return df.withColumns(
        {field: F.col(temp_column)[field] for field in field_names}
    ).drop(temp_column)


def row_key(id_column: str, content: Column) -> Column:
    """Build an (id, content hash) key to distinguish duplicate or null ids. Keys sort by id, nulls last."""
    non_null_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return F.struct(non_null_id.alias("id"), F.xxhash64(content).alias("hash"))


def id_from_key(key_column: str) -> Column:
    """Extract the original id from a `row_key` column."""
    return F.nullif(F.col(key_column)["id"], F.lit(_MAX_ID))


def document_key() -> Column:
    return row_key("doc_id", sanitize_text())


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `documents` on `document_key` against the single column of `excluded_keys`."""
    temp_column = f"_{uuid.uuid4().hex}"
    keys = broadcast_if_small(excluded_keys.toDF(temp_column), "unwanted")
    return documents.join(keys, document_key() == F.col(temp_column), "left_anti")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Never null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, size: int
) -> DataFrame:
    """Sample up to `size` documents by id hash, returning `doc_id`, `text` and `label`.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, taking the maximum label and text.
    """
    non_null_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        non_null_labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))
