"""Build a Boolean query over the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The query is only a
necessary condition: unsupported constructs add no constraint, so there are no false negatives.
Trigrams are lowercase printable ASCII, so they apply regardless of the pattern's case.
"""

import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of literal strings a subpattern may be expanded into.
MAX_EXPANSIONS = 8

REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
PRINTABLE = range(0x20, 0x7F)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches everything when empty."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the Boolean query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    with warnings.catch_warnings():
        # Python warns about character set operations that it parses differently from Java.
        warnings.simplefilter("error")
        try:
            return _sequence_query(syntax.parse(pattern))
        except (re.error, FutureWarning):
            return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _sequence_query(nodes: Sequence) -> Query:
    conditions, literals = [], {""}
    for opcode, value in nodes:
        expansions = _expand_node(opcode, value)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        conditions.append(_literals_query(literals))
        literals = expansions or {""}
        if not expansions:
            conditions.append(_fallback_query(opcode, value))
    return _all_of([*conditions, _literals_query(literals)])


def _fallback_query(opcode, value) -> Query:
    """Build the query for a node that cannot be expanded into a small set of literals."""
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, value[1]))
    if opcode in REPEAT_OPCODES and value[0] > 0:
        return _sequence_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _literals_query(literals: set[str]) -> Query:
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    }
    return _any_of(
        _all_of(trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )


def _expand_node(opcode, value) -> set[str] | None:
    """Return the lowercased strings a node can match, or None if unsupported or too many."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value in PRINTABLE else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
        return _union_expansions(
            _expand_node(syntax.LITERAL, code) for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        if (syntax.LITERAL, ord("[")) in value:
            raise re.error("Java may read this as a nested set")
        return _union_expansions(_expand_node(*member) for member in value)
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if opcode in REPEAT_OPCODES and value[1] <= MAX_EXPANSIONS:
        min_count, max_count, nodes = value
        return _union_expansions(
            _expand_sequence(list(nodes) * n) for n in range(min_count, max_count + 1)
        )
    return None


def _expand_sequence(nodes: Sequence) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(*node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        prefixes
        and suffixes
        and _union_expansions(
            [{prefix + suffix for prefix in prefixes for suffix in suffixes}]
        )
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= MAX_EXPANSIONS else None


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
