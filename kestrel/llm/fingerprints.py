"""Fingerprints of byte and word sequences, computed with numpy over whole Arrow batches.

A fingerprint is a polynomial hash modulo 2**64 with random per-byte weights. It is read off
prefix sums, so the hash of any stretch of any length costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Symbols handled at once, few enough for the CPU cache; longer texts are cut into overlapping slices.
SLICE = 1 << 16

#: Space, and tab to carriage return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(20240229).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(max(n, SLICE + 4096), base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))


class Hasher:
    """Hashes of stretches [start, stop) of one sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        _Powers.upto(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _Powers.down[:len(symbols)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * _Powers.up[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of one length."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * _Powers.up[:n]


def byte_symbols(data: np.ndarray, table: int = 0) -> np.ndarray:
    return _WEIGHTS[table][data]


@dataclass
class Words:
    """Word boundaries in a byte array; `first` has each text's first word, and the total last."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS) -> Words:
    """Maximal runs of non-separator bytes; no word crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, end to end, and each text's offsets; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, limit: int = SLICE) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose texts hold at most `limit` bytes together (a longer text stands alone)."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop
        row = stop


@dataclass
class Units:
    """Runs of window starts that share their rarest phrase.

    Any two equal windows have the same rarest phrase at the same place, so comparing the units
    of one phrase with each other finds every repeated window. `start` counts symbols from the
    beginning of the unit's text; `windows` is the number of window starts it holds.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    phrase: np.ndarray
    content: np.ndarray


def units(symbols: np.ndarray, offsets: np.ndarray, window: int, phrase: int) -> Units:
    """Cut the texts given by `offsets` into units; texts shorter than one window have none."""
    found = []
    for lo in range(0, max(len(symbols) - window + 1, 0), SLICE):
        found.append(_units(symbols[lo:lo + SLICE + window - 1], lo, offsets, window, phrase))
    if not found:
        none = np.zeros(0, np.int64)
        return Units(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    return Units(*(np.concatenate(parts) for parts in zip(*found)))


def _units(symbols, lo, offsets, window, phrase):
    hashed = Hasher(symbols)
    grams = hashed.windows(phrase)
    # the upper half ranks a phrase, the lower half holds its place: the leftmost smallest wins
    rank = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - phrase + 1, 1
    while width < span:
        step = min(width, span - width)
        rank = np.minimum(rank[:-step], rank[step:])
        width += step
    anchor = (rank & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for edge in offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, lo + len(symbols), "left")] - lo:
        inside[max(edge - window + 1, 0):edge] = False
    new = np.empty(len(anchor), bool)
    new[:1] = True
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:])
    new[1:] |= inside[1:] & ~inside[:-1]
    cuts = np.flatnonzero(new | ~inside)
    sizes = np.diff(np.append(cuts, len(anchor)))
    keep = inside[cuts]
    start, sizes = cuts[keep], sizes[keep]
    row = np.searchsorted(offsets, start + lo, "right") - 1
    return row, start + lo - offsets[row], sizes, mix(grams[anchor[start]]), mix(hashed(start, start + sizes + window - 1))
