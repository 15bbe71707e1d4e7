"""A grammar of abusive clauses, composed of five small weighted finite-state transducers.

Each transducer reads one symbol per word or punctuation mark and emits one for the next transducer.
The insult and threat transducers emit match symbols. The target, negation and reported-speech
transducers then weight each match by its preceding context. Weights are probabilities that multiply
along a path. Arcs reference weights by name, so that their values can be learned.
See Mohri, "Weighted Automata Algorithms" (2009).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from functools import cache, reduce
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np


class Symbol(IntEnum):
    WORD = 0
    PAUSE = auto()
    SENTENCE_END = auto()
    LINE_END = auto()
    QUOTE = auto()
    REPORT = auto()
    NEGATION = auto()
    TARGET = auto()
    OBJECT = auto()
    INTENT = auto()
    HARM = auto()
    STRESS = auto()
    SLUR = auto()
    INSULT = auto()
    THREAT = auto()


class Weight(IntFlag):
    """Context flags that lower the probability that a match is abusive."""

    NONE = 0
    UNSTRESSED = auto()
    UNINTENDED = auto()
    UNTARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()


MATCH_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)
SENTENCE_ENDS = (Symbol.SENTENCE_END, Symbol.LINE_END)
CLAUSE_ENDS = (Symbol.PAUSE, *SENTENCE_ENDS)
_ADDRESSEE_SYMBOLS = (Symbol.TARGET, Symbol.OBJECT)

# Number of subsequent tokens for which a cue stays active.
_CUE_WINDOW = 4
_VERB_WINDOW = 2


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    weight: Weight = Weight.NONE


@dataclass(frozen=True)
class Transducer:
    start: Hashable
    arc: Callable[[Any, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with `other`, which reads this transducer's output. Their weights multiply."""

        def composed_transition(states: tuple, symbol: Symbol) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight | second.weight
            )

        return Transducer((self.start, other.start), composed_transition)


def _insult_transition(stressed: bool, symbol: Symbol) -> Arc:
    """Match a slur, with a higher weight after an intensifier or another slur."""
    if symbol == Symbol.SLUR:
        return Arc(True, Symbol.INSULT, Weight.NONE if stressed else Weight.UNSTRESSED)
    return Arc(symbol == Symbol.STRESS, symbol)


def _threat_transition(state: tuple[int, int, int], symbol: Symbol) -> Arc:
    """Match a harm verb and its victim, in either order: "will hurt you", "werde dich töten"."""
    intent, verb, victim = state
    if (symbol in _ADDRESSEE_SYMBOLS and verb) or (symbol == Symbol.HARM and victim):
        return Arc(
            (0, 0, 0), Symbol.THREAT, Weight.NONE if intent else Weight.UNINTENDED
        )
    cues = zip(
        state,
        (Symbol.INTENT, Symbol.HARM, Symbol.OBJECT),
        (_CUE_WINDOW, _VERB_WINDOW, _CUE_WINDOW),
    )
    return Arc(
        tuple(
            _advance_cue_window(left, symbol, (cue,), CLAUSE_ENDS, window_size)
            for left, cue, window_size in cues
        ),
        symbol,
    )


def _target_transition(left: int, symbol: Symbol) -> Arc:
    """Down-weight an insult unless it closely follows a reference to an addressee."""
    weight = Weight.UNTARGETED if symbol == Symbol.INSULT and not left else Weight.NONE
    return Arc(
        _advance_cue_window(
            left, symbol, (*_ADDRESSEE_SYMBOLS, Symbol.THREAT), SENTENCE_ENDS
        ),
        symbol,
        weight,
    )


def _negation_transition(left: int, symbol: Symbol) -> Arc:
    weight = Weight.NEGATED if symbol in MATCH_SYMBOLS and left else Weight.NONE
    return Arc(
        _advance_cue_window(left, symbol, (Symbol.NEGATION,), CLAUSE_ENDS),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight matches in quotes or after a reporting verb in the same sentence. Line ends close open quotes."""
    reporting, quoted = state
    weight = (
        Weight.REPORTED
        if symbol in MATCH_SYMBOLS and (reporting or quoted)
        else Weight.NONE
    )
    reporting = symbol == Symbol.REPORT or (reporting and symbol not in SENTENCE_ENDS)
    quoted = symbol != Symbol.LINE_END and quoted != (symbol == Symbol.QUOTE)
    return Arc((reporting, quoted), symbol, weight)


def _advance_cue_window(
    left: int,
    symbol: Symbol,
    cues: tuple,
    terminators: tuple,
    window_size: int = _CUE_WINDOW,
) -> int:
    """Return the number of tokens left in the cue window after reading `symbol`."""
    if symbol in cues:
        return window_size
    return 0 if symbol in terminators else max(left - 1, 0)


TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((0, 0, 0), _threat_transition),
    Transducer(0, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def transduce(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the composed transducer and return each arc's output and weight. A line end resets the state."""
    successors, outputs, weights = _build_transition_tables()
    path = accumulate(
        symbols.tolist(), lambda state, symbol: successors[state][symbol], initial=0
    )
    states = np.fromiter(path, np.intp, len(symbols))
    return outputs[states, symbols], weights[states, symbols]


@cache
def _build_transition_tables() -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Build the composed transducer's transition tables, indexed by reachable state and symbol."""
    composed = reduce(Transducer.then, TRANSDUCERS)
    state_ids = {composed.start: 0}
    states = [composed.start]
    rows = []
    for state in states:
        arcs = [composed.arc(state, symbol) for symbol in Symbol]
        for arc in arcs:
            if state_ids.setdefault(arc.state, len(states)) == len(states):
                states.append(arc.state)
        rows.append([(state_ids[arc.state], arc.output, arc.weight) for arc in arcs])
    successors, outputs, weights = np.array(rows, np.int16).transpose(2, 0, 1)
    return successors.tolist(), outputs, weights
