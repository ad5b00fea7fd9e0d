"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are three UTF-8 bytes with A-Z lowercased, so one index supports both case-sensitive and ASCII
case-insensitive patterns. Patterns are parsed with Python's own regex parser.
"""

import re
from collections.abc import Callable, Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


class AllOf(NamedTuple):
    parts: tuple


class AnyOf(NamedTuple):
    parts: tuple


# A trigram, a combination of queries, or None if every text may match.
Query = bytes | AllOf | AnyOf | None


class _PatternInfo(NamedTuple):
    """Analysis result for a subpattern: all `strings` it can match if that set is small, otherwise a `query`."""

    strings: frozenset[bytes] | None = None
    query: Query = None

    def as_query(self) -> Query:
        if self.strings is None:
            return self.query
        minimal_strings = (
            text
            for text in self.strings
            if not any(other in text for other in self.strings - {text})
        )
        return _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(minimal_strings)
        )


def required_trigrams(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for `pattern`, compiled with `re.ASCII`."""
    return _analyze_sequence(syntax.parse(pattern, re.ASCII)).as_query()


def trigrams_in(query: Query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(trigrams_in, query.parts)) if query else set()


def evaluate(
    query: Query,
    get_postings: Callable[[int], object],
    intersect: Callable,
    union: Callable,
) -> object:
    """Combine the posting lists of a query's trigrams, looking up each trigram by its big-endian integer value."""
    if isinstance(query, bytes):
        return get_postings(int.from_bytes(query))
    postings = (evaluate(part, get_postings, intersect, union) for part in query.parts)
    return reduce(intersect if isinstance(query, AllOf) else union, postings)


def _analyze_sequence(items: Iterable[tuple]) -> _PatternInfo:
    """Expand each run of adjacent items with small string sets into their cross product; every run must match."""
    run_strings, required, is_exact = frozenset([b""]), [], True
    for info in (_analyze_item(*item) for item in items):
        if (
            info.strings is not None
            and len(run_strings) * len(info.strings) <= _MAX_STRINGS
        ):
            run_strings = frozenset(
                prefix + suffix for prefix in run_strings for suffix in info.strings
            )
        else:
            required += [_PatternInfo(run_strings).as_query(), info.query]
            run_strings, is_exact = info.strings or frozenset([b""]), False
    return (
        _PatternInfo(run_strings)
        if is_exact
        else _PatternInfo(
            query=_all_of([*required, _PatternInfo(run_strings).as_query()])
        )
    )


def _analyze_item(operator: object, operand: object) -> _PatternInfo:
    match operator:
        case syntax.LITERAL:
            return _PatternInfo(
                frozenset([chr(operand).encode(errors="surrogatepass").lower()])
            )
        case syntax.IN if len(operand) <= _MAX_CHAR_CLASS_SIZE and all(
            kind is syntax.LITERAL for kind, _ in operand
        ):
            return _merge_alternatives([_analyze_item(*member) for member in operand])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _PatternInfo(frozenset([b""]))
        case syntax.SUBPATTERN if not operand[1] & re.UNICODE:
            return _analyze_sequence(operand[3])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if max_count <= 3:
                return _merge_alternatives(
                    [
                        _analyze_sequence(list(body) * count)
                        for count in range(min_count, max_count + 1)
                    ]
                )
            return _PatternInfo(
                query=_analyze_sequence(list(body) * min(min_count, 3)).as_query()
            )
    return _PatternInfo()


def _merge_alternatives(alternatives: list[_PatternInfo]) -> _PatternInfo:
    if all(info.strings is not None for info in alternatives):
        strings = frozenset().union(*(info.strings for info in alternatives))
        if len(strings) <= _MAX_STRINGS:
            return _PatternInfo(strings)
    return _PatternInfo(query=_any_of(info.as_query() for info in alternatives))


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(query for query in queries if query is not None)
    return AllOf(parts) if len(parts) > 1 else next(iter(parts), None)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(queries)
    if None in parts:
        return None
    return AnyOf(parts) if len(parts) > 1 else parts[0]
