"""Which trigrams a text must hold to match a regular expression."""

from __future__ import annotations

import itertools
from re import _constants as kind
from re import _parser

#: A part of an expression that can be more strings than this counts as unknown.
MOST_STRINGS = 64

Alternatives = frozenset[frozenset[str]]


def _strings(part: tuple) -> set[str] | None:
    """All strings that match a part of an expression, in lower case; None if unknown."""
    op, value = part
    if op is kind.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if op is kind.IN:
        single = [_strings(x) if x[0] is kind.LITERAL else None for x in value]
        return None if None in single else set().union(*single)
    if op is kind.SUBPATTERN:
        return _all_strings(value[-1])
    if op is kind.BRANCH:
        each = [_all_strings(x) for x in value[1]]
        return None if None in each else set().union(*each)
    if op is kind.MAX_REPEAT and value[1] <= 3:
        each = [_all_strings(list(value[2]) * n) for n in range(value[0], value[1] + 1)]
        return None if None in each else set().union(*each)
    return {""} if op is kind.AT else None


def _all_strings(parts) -> set[str] | None:
    found = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, more)}
    return found


def _needed(strings: set[str]) -> Alternatives:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Alternatives, b: Alternatives) -> Alternatives:
    """Either side's needs joined; sets that hold another one add nothing."""
    joined = {x | y for x, y in itertools.product(a, b)}
    return frozenset(x for x in joined if not any(y < x for y in joined))


NOTHING: Alternatives = frozenset([frozenset()])


def _of_parts(parts) -> Alternatives:
    needs, run = NOTHING, {""}
    for part in parts:
        more = _strings(part)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a, b in itertools.product(run, more)}
            continue
        needs, run = _both(needs, _needed(run)), more if more is not None and len(more) <= MOST_STRINGS else {""}
        op, value = part
        if more is None and op is kind.SUBPATTERN:
            needs = _both(needs, _of_parts(value[-1]))
        elif more is None and op is kind.MAX_REPEAT and value[0]:
            needs = _both(needs, _of_parts(value[2]))
        elif more is None and op is kind.BRANCH:
            needs = _both(needs, frozenset().union(*(_of_parts(x) for x in value[1])))
    return _both(needs, _needed(run))


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of trigrams, in lower case: each text that matches ``pattern`` holds all
    of one set at least, whatever the case of its letters.  Empty if a text can
    match without any trigram that is known beforehand."""
    needs = _of_parts(_parser.parse(pattern))
    return [] if frozenset() in needs else sorted(sorted(x) for x in needs)
