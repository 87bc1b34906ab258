"""A weighted finite-state grammar of abusive clauses, composed of five small transducers.

A clause is represented as a sequence of word roles. Each transducer has a few states and copies
tokens from input to output. The first two assign a weight to the token that completes an insult or
a threat. The others scale that weight based on the preceding context in the clause. Composition
multiplies the weights and produces one deterministic state machine with one table lookup per word.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Role(IntEnum):
    """The role of a word in a clause."""

    OTHER = 0
    BREAK = 1
    INSULT = 2
    INTENT = 3
    HARM = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    SPEAKER = 10


class Voice(IntEnum):
    """Speaker attribution state. ``FIRST_PERSON`` is the author's voice right after "I" or "we"."""

    OWN = 0
    FIRST_PERSON = 1
    REPORTING = 2
    QUOTING = 3


class Token(NamedTuple):
    """A word's role, and the weight of the match that ends on it, if any."""

    role: Role
    weight: float = 0.0

    def scaled(self, factor: float) -> "Token":
        return Token(self.role, self.weight * factor)


class Transducer(NamedTuple):
    """A start state and a transition function: (state, input token) -> (state, output token)."""

    start: Hashable
    step: Callable[[Hashable, Token], tuple[Hashable, Token]]


# Number of following words in each cue's scope. Pauses, such as commas, do not count as words.
INTENT_WINDOW = 3
HARM_WINDOW = 2
TARGET_WINDOW = 5
NEGATION_WINDOW = 4

# Multipliers applied to a match's weight in each context.
UNTARGETED_WEIGHT = 0.6
NEGATED_WEIGHT = 0.15
REPORTED_WEIGHT = 0.25


def _match_insult(state: None, token: Token) -> tuple[None, Token]:
    """Match an insulting term."""
    return state, Token(token.role, 1.0) if token.role is Role.INSULT else token


def _match_threat(
    state: tuple[int, int], token: Token
) -> tuple[tuple[int, int], Token]:
    """Match intent, then harm, then its target: "we will hurt you"."""
    intent, harm = state
    if token.role is Role.PAUSE:
        return state, token
    if harm and token.role is Role.TARGET:
        return (0, 0), Token(token.role, 1.0)
    harm = _advance_window(harm, HARM_WINDOW, intent > 0 and token.role is Role.HARM)
    return (
        _advance_window(intent, INTENT_WINDOW, token.role is Role.INTENT),
        harm,
    ), token


def _downweight_untargeted(reach: int, token: Token) -> tuple[int, Token]:
    """Downweight a match that has no target: "what a stupid plan"."""
    if token.role is Role.PAUSE:
        return reach, token
    is_targeted = reach > 0 or token.role is Role.TARGET
    reach = _advance_window(reach, TARGET_WINDOW, token.role is Role.TARGET)
    return reach, token if is_targeted else token.scaled(UNTARGETED_WEIGHT)


def _downweight_negated(reach: int, token: Token) -> tuple[int, Token]:
    """Downweight a negated match: "you are not an idiot", but not "no, you idiot"."""
    if token.role is Role.PAUSE:
        return 0, token
    output = token.scaled(NEGATED_WEIGHT) if reach else token
    return _advance_window(reach, NEGATION_WINDOW, token.role is Role.NEGATION), output


def _downweight_reported_speech(voice: Voice, token: Token) -> tuple[Voice, Token]:
    """Weaken a match that is quoted or put in another's mouth: "they called you a loser".

    A report ends with its quotation, and "I said" reports nobody but the writer.
    """
    if token.role is Role.QUOTE:
        return Voice.OWN if voice is Voice.QUOTING else Voice.QUOTING, token
    if voice in (Voice.REPORTING, Voice.QUOTING):
        return voice, token.scaled(REPORTED_WEIGHT)
    if token.role is Role.REPORT and voice is not Voice.FIRST_PERSON:
        return Voice.REPORTING, token
    return Voice.FIRST_PERSON if token.role is Role.SPEAKER else Voice.OWN, token


def _advance_window(words_left: int, window_size: int, is_cue: bool) -> int:
    return window_size if is_cue else max(words_left - 1, 0)


ABUSE_TRANSDUCERS = (
    Transducer(None, _match_insult),
    Transducer((0, 0), _match_threat),
    Transducer(0, _downweight_untargeted),
    Transducer(0, _downweight_negated),
    Transducer(Voice.OWN, _downweight_reported_speech),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(state: tuple, token: Token) -> tuple[tuple, Token]:
        first_state, token = first.step(state[0], token)
        second_state, token = second.step(state[1], token)
        return (first_state, second_state), token

    return Transducer((first.start, second.start), step)


class Grammar:
    """Composed transducers compiled to transition and weight tables over their reachable states.

    A ``BREAK`` token resets to the start state.
    """

    def __init__(self, transducers: tuple[Transducer, ...] = ABUSE_TRANSDUCERS):
        start, step = reduce(compose, transducers)
        states, state_ids = [start], {start: 0}
        self._moves, weights = [], []
        for state in states:
            arcs = [step(state, Token(role)) for role in Role]
            arcs[Role.BREAK] = (start, Token(Role.BREAK))
            for next_state, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self._moves.append([state_ids[next_state] for next_state, _ in arcs])
            weights.append([output.weight for _, output in arcs])
        self._weights = np.array(weights)

    def weigh(self, roles: np.ndarray) -> np.ndarray:
        """Return the weight of the match ending at each word, or 0 if there is none."""
        transitions = self._moves
        states = accumulate(
            roles.tolist(), lambda state, role: transitions[state][role], initial=0
        )
        return self._weights[np.fromiter(states, np.int64)[:-1], roles]
