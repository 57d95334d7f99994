"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012)."""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser

from pyspark.sql import Column

# Expansion limits for exact string sets and character classes.
_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8

_REPEAT_OPS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (ops.AT, ops.ASSERT, ops.ASSERT_NOT)


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR query whose terms are lowercase trigrams or nested queries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds[T: (bool, Column)](self, has_trigram: Callable[[str], T]) -> T:
        """Evaluate the query with a trigram membership predicate. The query must have terms."""
        results = (
            has_trigram(term) if isinstance(term, str) else term.holds(has_trigram)
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, results)


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Return a query every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse_sequence(_parser.parse(pattern)))


def min_match_length(pattern: str) -> int:
    return _parser.parse(pattern).getwidth()[0]


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the set of strings the nodes can match if it is small, otherwise a query."""
    conjuncts, strings = [], {""}
    for opcode, argument in nodes:
        node_result = _analyse_node(opcode, argument)
        if isinstance(node_result, Query):
            conjuncts += [strings, node_result]
            strings = {""}
        elif len(strings) * len(node_result) > _MAX_EXACT_STRINGS:
            conjuncts.append(strings)
            strings = node_result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in node_result}
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def _analyse_node(opcode, argument) -> set[str] | Query:
    if opcode is ops.LITERAL:
        return _analyse_char_class([(opcode, argument)])
    if opcode is ops.IN:
        return _analyse_char_class(argument)
    if opcode is ops.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is ops.BRANCH:
        branches = [_analyse_sequence(branch) for branch in argument[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in _REPEAT_OPS:
        min_repeats, max_repeats, body = argument
        body_result = _analyse_sequence(body)
        if min_repeats == 0:
            return (
                body_result | {""}
                if max_repeats == 1 and isinstance(body_result, set)
                else MATCH_ALL
            )
        required = _analyse_sequence(list(body) * min(min_repeats, 3))
        return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return {""} if opcode in _ZERO_WIDTH_OPS else MATCH_ALL


def _analyse_char_class(members: list[tuple]) -> set[str] | Query:
    """Expand a small character class. ASCII only, because the index stores lowercased bytes."""
    codepoints = set()
    for opcode, argument in members:
        if opcode not in (ops.LITERAL, ops.RANGE):
            return MATCH_ALL
        low, high = argument if opcode is ops.RANGE else (argument, argument)
        if high > 127:
            return MATCH_ALL
        codepoints.update(range(low, high + 1))
    characters = {chr(codepoint).lower() for codepoint in codepoints}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    minimal_strings = [
        s for s in sorted(known) if not any(other in s for other in known - {s})
    ]
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    distinct = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in distinct else Query(False, distinct)
