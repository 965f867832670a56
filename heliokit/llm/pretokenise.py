"""Cut text into the pieces that byte-level BPE encodes, without a regular expression.

The split pattern's alternatives (contractions, letters, numbers, other signs,
each with at most one space before, and white space) form a small automaton.
Each code point is a function from the state before it to the state after it.
Functions compose associatively, so the state at every place of a text comes
from doubling steps over whole arrays; a place is done once the composed
function gives the same state from anywhere.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import tiktoken

# What a code point is. A white-space run's last sign stands apart if text follows it.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_OTHER, SHORT, LONG = range(8)
# What the current piece is. CUT_2 and CUT_1 wait for letters of a contraction, DONE is behind it.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, BLANK, CUT_2, CUT_1, DONE = range(8)


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each Unicode code point.

    The tokenizer library itself sorts them, so that letters new to Unicode count as it has them.
    """
    # Surrogates are no characters of a text.
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        matches = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matches.encode_ordinary(points)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a code point, and whether a new piece begins with it."""
    if kind == LETTER:
        if state in (CUT_2, CUT_1):
            return state + 1, False
        return IN_LETTERS, state not in (IN_LETTERS, BLANK)
    if kind == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, BLANK)
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    if kind in (LAST_BLANK, LAST_OTHER):
        return (BLANK if kind == LAST_BLANK else DONE), True
    if state in (IN_OTHER, BLANK):
        return IN_OTHER, False
    return {OTHER: IN_OTHER, SHORT: CUT_1, LONG: CUT_2}[kind], True


@cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that compositions of code points give.

    Returns the number of each pair's composition, the functions' values, whether
    each is constant, and where pieces begin by (state, kind). Functions 0-7 belong
    to the kinds, 8-15 to the kinds at a text's start.
    """
    functions = [tuple(step(s, k)[0] for s in range(8)) for k in range(8)]
    functions += [(step(DONE, k)[0],) * 8 for k in range(8)]
    number = {}
    for i, f in enumerate(functions):
        number.setdefault(f, i)
    known = 0
    while known < len(functions):
        known = len(functions)
        for f in functions[:known]:
            for g in functions[:known]:
                both = tuple(g[s] for s in f)
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
    then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    values = np.array(functions, np.uint8)
    begins = np.array([[step(s, k)[1] for k in range(8)] for s in range(8)])
    return then, values, (values == values[:, :1]).all(axis=1), begins


def kinds_of(points: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The kind of each code point; ``last`` marks the last one of each text."""
    kind = code_point_classes()[points]
    blank = kind == SPACE
    ends = np.flatnonzero(blank[:-1] & ~blank[1:] & ~last[:-1])
    kind[ends] = np.where(points[ends] == 32, LAST_BLANK, LAST_OTHER)
    quote = np.flatnonzero(points == 39)
    padded = np.r_[points, 0, 0]
    closed = np.r_[last, True, True]
    one, two = padded[quote + 1], padded[quote + 2]
    inside = ~closed[quote]
    kind[quote[inside & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = np.isin(one * 128 + np.minimum(two, 127), [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
    kind[quote[inside & ~closed[quote + 1] & pairs & (one < 128)]] = LONG
    return kind


def piece_starts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in ``points`` (code points of texts laid end to end) where pieces begin.

    ``starts`` holds each text's first place and, at the end, the total length.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    then, values, constant, begins = automaton()
    first = np.zeros(len(points), bool)
    first[starts[:-1][np.diff(starts) > 0]] = True
    kind = kinds_of(points, np.r_[first[1:], True])
    function = kind + first.astype(np.uint8) * np.uint8(8)
    reach, open_at = 1, np.flatnonzero(~constant[function])
    while len(open_at):
        function[open_at] = then[function[open_at - reach], function[open_at]]
        open_at = open_at[~constant[function[open_at]]]
        reach *= 2
    before = values[function[:-1], 0]
    return np.flatnonzero(first | np.r_[True, begins[before, kind[1:]]])
