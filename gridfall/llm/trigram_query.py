"""Derive the trigrams a text must contain to match a regular expression, following Cox (2012).

A trigram is three bytes of ASCII-lowercased UTF-8 packed into an integer. The analysis only ever
relaxes conditions, so a query may produce false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

_MAX_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = int | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the set of strings it matches, or a query as a fallback.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build the query for a `re.ASCII` pattern; return `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyse_sequence(_parser.parse(pattern.pattern, pattern.flags)))


def trigrams_in(query: Query) -> set[int]:
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    required = frozenset(subqueries) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(subqueries: Iterable[Query]) -> Query:
    alternatives = frozenset(subqueries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(int.from_bytes(string[i : i + 3]) for i in range(len(string) - 2))
        for string in known
    )


def _analyse_sequence(elements: Iterable[tuple]) -> _MatchInfo:
    strings, subqueries = {b""}, []
    for info in map(_analyse_element, elements):
        if not isinstance(info, set):
            subqueries += [_as_query(strings), info]
            strings = {b""}
        elif len(strings) * len(info) > _MAX_STRINGS:
            subqueries.append(_as_query(strings))
            strings = info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in info}
    return _all_of([*subqueries, _as_query(strings)]) if subqueries else strings


def _analyse_element(element: tuple) -> _MatchInfo:
    match element:
        case syntax.LITERAL, code_point:
            return {_folded(code_point)}
        case syntax.IN, members:
            return _analyse_character_class(members)
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyse_sequence(subpattern)
        case syntax.ATOMIC_GROUP, subpattern:
            return _analyse_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, repeat:
            return _analyse_repetition(*repeat)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _analyse_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(info, set) for info in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _analyse_repetition(
    min_count: int, max_count: int, subpattern: Iterable[tuple]
) -> _MatchInfo:
    if (min_count, max_count) == (0, 1):
        return _analyse_alternation([{b""}, _analyse_sequence(subpattern)])
    prefix_info = _analyse_sequence(list(subpattern) * min(min_count, 3))
    return prefix_info if min_count == max_count <= 3 else _as_query(prefix_info)


def _analyse_character_class(members: Iterable[tuple]) -> _MatchInfo:
    code_points: set[int] = set()
    for member in members:
        match member:
            case syntax.LITERAL, code_point:
                code_points.add(code_point)
            case syntax.RANGE, (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
                code_points.update(range(low, high + 1))
            case _:
                return MATCH_ALL
    return (
        set(map(_folded, code_points))
        if len(code_points) <= _MAX_CHAR_CLASS_SIZE
        else MATCH_ALL
    )


def _folded(point: int) -> bytes:
    return chr(point).encode(errors="surrogatepass").lower()
