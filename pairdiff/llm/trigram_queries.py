"""Boolean trigram queries that a text must satisfy before a regular expression can match it.

``required_trigrams`` turns a pattern into alternatives, each a set of
trigrams that all occur in any text matched that way.  Patterns are read with
the parser of Python's ``re``; letters are lower-cased, so the query holds for
a lower-cased text whatever case the pattern accepts.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

MOST_ALTERNATIVES = 64
SMALL_SET = 8
GAP = "\0"


def _alternatives(parsed) -> list[str]:
    """Every way to match, as literal text with a gap where anything may stand."""
    out = [""]
    for kind, arg in parsed:
        if kind is op.LITERAL:
            options = [chr(arg).lower()]
        elif kind is op.SUBPATTERN:
            options = _alternatives(arg[-1])
        elif kind is op.BRANCH:
            options = [x for branch in arg[1] for x in _alternatives(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[:2] == (0, 1):
            options = ["", *_alternatives(arg[2])]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0] >= 1:
            options = _repeated(_alternatives(arg[2]), arg[0], exact=arg[0] == arg[1])
        elif kind is op.IN and len(arg) <= SMALL_SET and all(x is op.LITERAL for x, _ in arg):
            options = [chr(x).lower() for _, x in arg]
        elif kind is op.AT:
            options = [""]
        else:
            options = [GAP]
        combined = list(dict.fromkeys(a + b for a in out for b in options))
        out = combined if len(combined) <= MOST_ALTERNATIVES else [x + GAP for x in out]
    return out


def _repeated(options: list[str], least: int, exact: bool) -> list[str]:
    """Every way to match ``least`` or more repetitions, each of which may take another of the options."""
    times = min(least, 3)
    while times > 1 and len(options) ** times > MOST_ALTERNATIVES:
        times -= 1
    more = GAP * (times < least or not exact)
    return ["".join(x) + more for x in product(options, repeat=times)]


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of mandatory trigrams; empty when some match needs none, so every text is a candidate."""
    found = {
        frozenset(run[i : i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
        for text in _alternatives(_parser.parse(pattern))
    }
    if frozenset() in found:
        return []
    return sorted((x for x in found if not any(y < x for y in found)), key=sorted)
