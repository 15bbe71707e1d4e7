"""Naive Bayes language model over the byte trigrams of a text's words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.arrays import flatten_bytes, matrix_to_list_array, segment_sums
from shelflake.llm.corpus import sanitize_text
from shelflake.llm.workers import map_column, map_partitions

# The ISO 639 code for an undetermined language, modelled as a uniform trigram distribution.
UNDETERMINED = "und"

_MAX_LANGUAGES = 255
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Fraction of each language's trigrams assumed to come from names, loan words and noise.
_FOREIGN_SHARE = 0.2

# Each letter appears in three trigrams, so its evidence would otherwise be counted three times.
_TRIGRAM_OVERLAP = 3

# Lookup table that keeps lower-case ASCII letters and non-ASCII bytes, and maps all other bytes to 0.
_LETTER_BYTES = np.array(
    [byte * (byte >= 0x80 or chr(byte).islower()) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model with one `log_odds` row per language. The last of `languages` is `UNDETERMINED`."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> LanguageModel:
        """Fit the model from the trigram counts of every `text` labelled with a `lang`.

        Counts are aggregated on the executors, so only one value per language and hash bucket is collected.
        Raises `ValueError` for more than 255 languages. Without labelled rows, every text is undetermined.
        """
        texts = documents.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        texts = texts.where(F.col("lang") != UNDETERMINED)
        languages = sorted(
            row.lang for row in texts.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        )
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {_MAX_LANGUAGES} values")
        bucket_counts = (
            map_partitions(
                texts, _count_trigrams, "lang string, bucket long, count long"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
        language_indices = pc.index_in(
            bucket_counts["lang"], pa.array(languages, pa.string())
        )
        counts[np.asarray(language_indices), np.asarray(bucket_counts["bucket"])] = (
            np.asarray(bucket_counts["count"])
        )
        frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
        log_odds = np.log(
            (1 - _FOREIGN_SHARE) * frequencies * _NUM_BUCKETS + _FOREIGN_SHARE
        )
        log_odds[-1] = log_odds[:, 0] = 0
        return cls((*languages, UNDETERMINED), log_odds.astype(np.float32))

    def likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return the full text's likelihood per language, normalized to sum to 1, or zeros if it has no letters."""
        return map_column(spark, text, self._likelihoods, "array<double>")

    def _likelihoods(self, texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        log_likelihoods = np.column_stack(
            [
                segment_sums(log_odds.take(buckets), offsets)
                for log_odds in self.log_odds
            ]
        )
        scaled = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            / _TRIGRAM_OVERLAP
        )
        has_letters = np.maximum.reduceat(buckets, offsets[:-1]) > 0
        return matrix_to_list_array(
            scaled / scaled.sum(axis=1, keepdims=True) * has_letters[:, None]
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte (0 for non-letters) and the text offsets."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    content, offsets = flatten_bytes(padded)
    letters = _LETTER_BYTES[content]
    hashes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        0x9E3779B1
    )
    buckets = np.zeros(len(content), np.intp)
    buckets[1:-1] = (hashes >> (32 - _BUCKET_BITS)) * (letters[1:-1] > 0)
    return buckets, offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            totals[language] = totals.get(language, 0) + np.bincount(
                buckets, minlength=_NUM_BUCKETS
            )
    for language, counts in totals.items():
        nonempty_buckets = np.flatnonzero(counts[1:]) + 1
        yield pa.table(
            {
                "lang": pa.repeat(language, len(nonempty_buckets)),
                "bucket": nonempty_buckets,
                "count": counts[nonempty_buckets],
            }
        )
