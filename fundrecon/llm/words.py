"""Words of UTF-8 text as 64-bit hashes, computed for whole Arrow columns at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_AS_GIVEN = np.arange(256, dtype=np.uint8)
_LOWER = _AS_GIVEN.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of digits, letters and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 20


class Words(NamedTuple):
    """hashes: one per word; rows: index of each row's first word, and the total at the end."""

    hashes: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``count`` of each."""
    size = max(_PIECE, 1 << (count - 1).bit_length())
    if size not in _POWERS:
        _POWERS[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS[size]


def hash_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, *, lower: bool = True) -> Words:
    """Hash every word of each row, A-Z lowered if asked; equal words have equal hashes everywhere.

    ``data`` and ``bounds`` are a column's bytes and row boundaries; ``word_bytes`` tells for
    each byte value whether it belongs to words. A word's hash is a polynomial over its bytes,
    taken from running sums, so no step loops over words.
    """
    found, firsts = [], []
    letters = _LOWER if lower else _AS_GIVEN
    at = 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data) and word_bytes[data[end - 1]] and word_bytes[data[end]]:
            ahead = np.flatnonzero(~word_bytes[data[end:end + _PIECE]])
            end = end + int(ahead[0]) if len(ahead) else min(end + _PIECE, len(data))
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = word_bytes[piece]
        cuts = bounds[(bounds > at) & (bounds < end)] - at
        joined = inside[1:-2] & inside[2:-1]
        joined[cuts - 1] = False
        first = inside[1:-1].copy()
        first[1:] &= ~joined
        last = inside[1:-1].copy()
        last[:-1] &= ~joined
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverse = _tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((letters[piece].astype(np.uint64) + np.uint64(1)) * powers[:len(piece)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        firsts.append(starts + at)
        at = end
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    begins = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
    return Words(hashes, np.searchsorted(begins, bounds, "left"))
