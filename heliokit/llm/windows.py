"""Hashes of token windows, many documents at a time.

Texts are laid end to end in one NumPy array of 64-bit token values (bytes or
words). A running sum of ``value * BASE**position`` modulo 2**64 gives the hash
of any window by one subtraction, whatever the window's length.

``anchors`` picks the places at which windows are compared. Of the ``reach``
cores that start in a window's first ``reach`` tokens, the one with the smallest
hash is the window's anchor, so equal windows have equal anchors at equal
distances, and a text has an anchor only every ``reach / 2`` tokens or so.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
SLICE_BYTES = 1 << 19
LONGEST_SUMMED = 256
LOW_32 = np.uint64(0xFFFFFFFF)

_powers = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[int(base)] = known
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Sums:
    """Running sums over token values, from which window hashes are read."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def every(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` tokens."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the windows [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


class Slice(NamedTuple):
    """Rows of an Arrow batch, their UTF-8 bytes end to end, and where each begins."""
    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows, whose contents lie between ``offsets``, into runs of at most ``size``; a larger row is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each; null texts are empty."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    for first, last in runs(offsets, size):
        yield Slice(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])


class Words(NamedTuple):
    """Words of a slice: their bytes' ranges, hashes, and the first word of each row."""
    begin: np.ndarray
    end: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def split_words(data: np.ndarray, starts: np.ndarray) -> Words:
    """Words are runs of bytes other than space and the controls 9 to 13; they end with their row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = True
    closes[cuts] = True
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
    values = Sums(BYTE_VALUES[data]).at(begin, end) if len(begin) else np.zeros(0, np.uint64)
    # Sums modulo 2**64 cannot tell some patterns of a thousand letters and more apart.
    for i in np.flatnonzero(end - begin > LONGEST_SUMMED):
        values[i] = xxhash.xxh3_64_intdigest(data[begin[i]:end[i]].tobytes())
    return Words(begin, end, values, np.searchsorted(begin, starts))


class Anchors(NamedTuple):
    """One row for each run of windows with the same anchor.

    ``row`` is the document's place in the slice and ``at`` the anchor's place in
    the document. The run's windows start ``lead`` to ``trail`` tokens before the
    anchor. ``core`` is the hash of the tokens from the anchor on that all these
    windows share, ``block`` the hash of all tokens that the run's windows cover.
    """
    row: np.ndarray
    at: np.ndarray
    lead: np.ndarray
    trail: np.ndarray
    core: np.ndarray
    block: np.ndarray


def anchors(values: np.ndarray, starts: np.ndarray, window: int, reach: int) -> Anchors:
    """Anchors of all windows of ``window`` tokens that lie within one document."""
    core_length = window - reach + 1
    sums = Sums(values)
    core = sums.every(core_length)
    counts = np.maximum(np.diff(starts) - window + 1, 0)
    if not counts.sum():
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    least = (core & ~LOW_32) | np.arange(len(core), dtype=np.uint64)
    span = 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    row = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    place = np.arange(len(row)) + np.repeat(starts[:-1] - begins, counts)
    anchor = (least[place] & LOW_32).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    last = np.r_[new[1:], len(row)] - 1
    anchor, row, first, last = anchor[new], row[new], place[new], place[last]
    return Anchors(row, anchor - starts[row], anchor - first, anchor - last, core[anchor],
                   sums.at(first, last + window))
