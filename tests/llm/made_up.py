"""Synthetic prose, low-quality text and edge-case rows. None of it is taken from real text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

_LANGUAGES = {
    "en": (
        "the of and to in is that it",
        "th er on an re he in ed nd ha at en es or ing ly wh",
    ),
    "de": (
        "der und die zu den von das mit",
        "sch ung ein ch ge ver keit lich ä ö ü tz pf be en er",
    ),
    "es": (
        "de la que el los y se por",
        "ción ado ra os ja ñ ue ll mente ó í co ga es do",
    ),
}

# Column names that the operators use for output or intermediate results.
_CONFLICTING_COLUMN_NAMES = (
    "score lines clauses label key node root content ids decoded words windows count size path pool start "
    "length offset slot digest payload original record vector votes host kept n_words n_links summary copy"
)


def generate_prose(seed: int, words: int = 120, language: str = "en") -> str:
    """Generate sentences of stop words and pseudowords, with about 30 words per line."""
    rng, (stop_words, syllables) = random.Random(seed), map(
        str.split, _LANGUAGES[language]
    )
    tokens = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, chosen by the seed."""
    tokens = generate_prose(seed, words).split()
    return [
        " ".join(f"{word}$#*" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 4),
        " ".join(word for word in tokens[:6] for _ in range(words // 6)),
    ][seed % 4]


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, blank and very long texts, non-Latin scripts and a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c \n",
        "word",
        "12 34 -- ?!",
        generate_prose(1, 60_000),
        "x" * 30_000,
        "a\n" * 5000,
        "日本語の文章です。 Привет, мир! 🙂 é \x00 no break   　 x  y",
        "  two  spaces \n\n and <|endoftext|> it's <s> here;\r\n",
    ]
    duplicate = (9100, generate_prose(2), "en", "shop", 1)
    rows = [(9000 + i, text, "en", "shop", None) for i, text in enumerate(texts)]
    return [
        *rows,
        duplicate,
        duplicate,
        (9101, generate_prose(3), None, None, None),
        (None, generate_prose(4), "en", "shop", 5),
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame with up to two partitions and extra columns that expose name collisions in the operators."""
    extra_columns = {
        name: F.lit("extra")
        for name in _CONFLICTING_COLUMN_NAMES.split()
        if name not in schema.names
    }
    return (
        spark.createDataFrame(make_arrow_table(rows, schema))
        .coalesce(2)
        .withColumns(extra_columns)
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
