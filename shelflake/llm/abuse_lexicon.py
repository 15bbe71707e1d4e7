"""Map words to the abuse grammar's symbols, and learn additional slur stems from labelled documents."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelflake.llm.abuse_grammar import Symbol
from shelflake.llm.words import WordEncoder
from shelflake.llm.workers import kept_during_stage

# The grammar's cue words in English, German, French and Spanish.
_CUES = {
    Symbol.PAUSE: ", : but aber sondern mais pero sino",
    Symbol.SENTENCE_END: ". ! ? ;",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.REPORT: "called claimed quoted said says shouted told wrote nannte sagt sagte schrieb "
    "dit écrit traité dice dijo escribió llamó",
    Symbol.NEGATION: "cannot never no nobody nor not kein keine nicht niemals jamais pas jamás nunca",
    Symbol.TARGET: "you your yourself yourselves bist du ihr seid toi tu eres tú usted",
    Symbol.OBJECT: "dich dir euch te vous",
    Symbol.INTENT: "going gonna shall should want will werde werden allons vais vamos voy",
    Symbol.HARM: "burn destroy hang hurt kill murder punch shoot stab strangle erschießen töten umbringen "
    "frapper tuer golpear matar",
    Symbol.STRESS: "absolute complete damn filthy fucking total utter verdammter espèce sale maldito",
}
_WORD_TO_SYMBOL = {
    word: symbol for symbol, words in _CUES.items() for word in words.split()
}
_WORD_TO_SYMBOL["\n"] = Symbol.LINE_END

# Slur stems match word prefixes. A stem that ends with this marker must match the whole word.
WORD_END = "$"

# Seed lexicon of common insults in the same languages, matched even without training.
_KNOWN_SLURS = (
    "asshole bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid "
    "arschloch dummkopf trottel vollidiot abruti connard crétin imbécile estúpido gilipollas idiota imbécil"
)
KNOWN_STEMS = tuple(word + WORD_END for word in _KNOWN_SLURS.split())

# A token's id is its symbol value or, for a slur, this offset plus the index of its stem.
FIRST_STEM_ID = len(Symbol)

_TOKEN_PATTERN = re.compile(r'[^\W\d_]+|[,:.!?;\n"“”„«»]')
_SHORTEST_STEM, _LONGEST_STEM = 3, 8

# A learned stem must occur mostly in toxic documents, with a likelihood ratio of at least e^12 over the base rate.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 12.0
_MIN_GAIN = 3.0
_CANDIDATES_PER_STEM = 16


@kept_during_stage
def lexer(stems: tuple[str, ...]) -> WordEncoder:
    """Return an encoder from whitespace-delimited words to token ids, cached per worker across tasks."""
    stems_by_prefix = defaultdict(list)
    for index, stem in enumerate(stems):
        stems_by_prefix[stem[:_SHORTEST_STEM]].append((stem, FIRST_STEM_ID + index))

    def get_token_id(token: str) -> int:
        marked_token = token + WORD_END
        for stem, stem_id in stems_by_prefix.get(marked_token[:_SHORTEST_STEM], ()):
            if marked_token.startswith(stem):
                return _WORD_TO_SYMBOL.get(token, stem_id)
        return _WORD_TO_SYMBOL.get(token, Symbol.WORD)

    def encode_word(word: bytes) -> bytes:
        text = (
            word.decode()
            .lower()
            .replace("’", "'")
            .replace("n't", " not")
            .replace("'ll", " will")
        )
        return array("H", map(get_token_id, _TOKEN_PATTERN.findall(text))).tobytes()

    return WordEncoder(lambda words: map(encode_word, words), "<u2")


def learn_toxic_stems(
    sample_df: DataFrame, toxic_fraction: float, max_stems: int
) -> list[str]:
    """Learn up to `max_stems` stems that predict toxicity from a sample with `doc_id`, `text` and `label`."""
    if not 0 < toxic_fraction < 1:
        return []
    doc_stems_df = sample_df.select(
        "doc_id", "label", F.explode_outer(_extract_stems("text")).alias("stem")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    precision = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * F.log(precision / toxic_fraction) + F.coalesce(
        clean_count * F.log((1 - precision) / (1 - toxic_fraction)), F.lit(0)
    )
    candidates_df = (
        doc_stems_df.groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(
            (precision >= max(_MIN_PRECISION, (1 + toxic_fraction) / 2))
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(max_stems * _CANDIDATES_PER_STEM)
    )
    toxic_matches_df = doc_stems_df.where("label = 1").join(
        F.broadcast(candidates_df), "stem"
    )
    rows = (
        toxic_matches_df.groupBy("stem", "clean")
        .agg(F.collect_list("doc_id").alias("doc_ids"))
        .collect()
    )
    return _select_covering_stems(
        sorted(rows, key=lambda row: (-len(row.stem), row.stem)), max_stems
    )


def _extract_stems(text_col: str) -> Column:
    """Return the text's distinct word prefixes, plus each whole word with its end marker."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}{2,}"), 0)
    )
    lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    marked_words = F.transform(words, lambda word: F.concat(word, F.lit(WORD_END)))
    stems = F.transform(
        marked_words, lambda word: F.array(word, *(word.substr(1, n) for n in lengths))
    )
    return F.array_distinct(F.flatten(stems))


def _select_covering_stems(candidates: Sequence[Row], max_stems: int) -> list[str]:
    """Greedily select the stems that cover the most toxic documents, breaking ties by input order.

    Selecting a stem halves its documents' weights, so words that merely co-occur with slurs, as in
    duplicate documents, gain too little. A prefix of a selected stem is scored only on its additional matches.
    """
    if not candidates:
        return []
    doc_ids = np.unique(np.concatenate([row.doc_ids for row in candidates]))
    remaining = {
        row.stem: (np.searchsorted(doc_ids, row.doc_ids), row.clean)
        for row in candidates
    }
    doc_weights, selected = np.ones(len(doc_ids)), []
    while remaining and len(selected) < max_stems:
        gains = {
            stem: doc_weights[doc_indices].sum() - clean_count / 2
            for stem, (doc_indices, clean_count) in remaining.items()
        }
        best_stem = max(gains, key=gains.get)
        if gains[best_stem] < _MIN_GAIN:
            break
        selected.append(best_stem)
        covered_indices, false_positives = remaining[best_stem]
        doc_weights[covered_indices] /= 2
        for stem, (doc_indices, clean_count) in list(remaining.items()):
            if gains[stem] < _MIN_GAIN or stem.startswith(best_stem):
                del remaining[stem]
            elif best_stem.startswith(stem):
                remaining[stem] = (
                    np.setdiff1d(doc_indices, covered_indices),
                    clean_count - false_positives,
                )
    return selected
