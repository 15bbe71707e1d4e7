"""Per-document text statistics, computed with only Spark's built-in functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.corpus import sanitize_text, hash_word_ngrams

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from have in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y".split()
)


def text_counts(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `text` statistics. Words are delimited by ASCII whitespace.

    `n_repeat_words` counts the words covered by 5-grams that occur more than once, and `n_dup_lines`
    counts the non-blank lines that duplicate an earlier line. Null text is treated as empty.
    """
    # Each step is a separate projection whose arrays are referenced more than once. Otherwise Spark
    # would inline them and recompute them for every element inside higher-order functions.
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(f"{_WORD_CHARACTER}+"), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ),
            "marks": F.regexp_replace("text", r"[\p{L}\p{M}\x20\x09-\x0D]++", ""),
        }
    )
    tokenized = (
        tokenized.withColumn("windows", hash_word_ngrams("words", _NGRAM_SIZE))
        .withColumn("ranked", _sort_ngrams_if_repeated("windows"))
        .withColumn("repeats", _duplicate_window_starts("ranked"))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_matching_chars("marks", "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words("repeats"),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_stop_words": F.size(
            F.filter("words", lambda word: word.isin(sorted(STOP_WORDS)))
        ),
        "n_non_letters": F.length("marks"),
        "n_capitals": _count_matching_chars("text", r"\p{Lu}"),
        "n_sentence_marks": _count_matching_chars("marks", ".!?。"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_matching_chars(text_col: str, char_class: str) -> Column:
    return F.length(F.regexp_replace(text_col, f"[^{char_class}]++", ""))


def _sort_ngrams_if_repeated(ngrams_col: str) -> Column:
    """Pair n-grams with their start positions and sort them so that duplicates are adjacent.

    Most texts have no duplicates, in which case the sort is skipped and the result is null.
    """
    indexed = F.transform(
        ngrams_col,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("at")),
    )
    return F.when(
        F.size(F.array_distinct(ngrams_col)) < F.size(ngrams_col), F.sort_array(indexed)
    )


def _duplicate_window_starts(sorted_col: str) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_col, i - 1)["window"], F.get(sorted_col, i + 1)["window"]
        )

    return F.sort_array(F.filter(sorted_col, is_duplicate)["at"])


def _count_covered_words(starts_col: str) -> Column:
    """Count the words covered by n-grams, clipping each at the next start to avoid double counting."""
    lengths = F.transform(
        starts_col,
        lambda start, i: F.least(F.get(starts_col, i + 1) - start, F.lit(_NGRAM_SIZE)),
    )
    return F.coalesce(
        F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length), F.lit(0)
    )
