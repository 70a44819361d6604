"""Texts as small-integer symbols, one per code point."""

from __future__ import annotations

import numpy as np

CODE_POINTS = 0x110000


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row boundaries to code points and row boundaries."""
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, starts[bounds]


def squeezed(symbols: np.ndarray, rows: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Drop every ``gap`` that begins a row or follows another one."""
    keep = symbols != gap
    after = np.ones(len(symbols), bool)
    after[1:] = keep[:-1]
    after[rows[:-1][rows[:-1] < len(symbols)]] = False
    keep |= after
    places = np.zeros(len(symbols) + 1, np.int64)
    np.cumsum(keep, out=places[1:])
    return symbols[keep], places[rows]
