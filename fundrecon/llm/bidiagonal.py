"""Singular values and right singular vectors of a small matrix, by way of its bidiagonal form."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
#: Neighbouring eigenvalues closer than this share of their size need vectors made orthogonal to each other.
_CLOSE = 1e-3


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides: diagonal, superdiagonal, and the right factor.

    ``matrix @ right`` has the columns of the bidiagonal matrix up to a rotation from the left.
    """
    a = matrix.astype(float).copy()
    size = a.shape[1]
    a = np.vstack([a, np.zeros((max(0, size - len(a)), size))])
    right = np.eye(size)
    for k in range(size):
        _reflect(a[k:, k:], a[k:, k].copy())
        if k < size - 2:
            mirror = _reflect(a[k:, k + 1:].T, a[k, k + 1:].copy())
            right[:, k + 1:] -= np.outer(right[:, k + 1:] @ mirror, 2 * mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()[:size - 1], right


def _reflect(block: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Reflect the rows of ``block`` (in place) so that ``column`` falls on its first axis."""
    largest = np.abs(column).max(initial=0)
    if largest == 0:
        return column
    mirror = column / largest
    mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
    mirror /= np.linalg.norm(mirror)
    block -= np.outer(2 * mirror, mirror @ block)
    return mirror


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform with a shift; nothing if the shift exceeds the least eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        pivot = d + e[k]
        ratio = q[k + 1] / pivot if pivot > _TINY else 0.0
        new_q.append(pivot)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, each to high relative accuracy.

    Shifted differential qd transforms drive the last off-diagonal entry to zero, which reveals
    the least value; shifts stay below it, so no subtraction spoils small values.
    """
    found, open_parts = [], [(np.square(diagonal).tolist(), np.square(above).tolist(), 0.0)]
    while open_parts:
        q, e, moved = open_parts.pop()
        share = 0.9
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS ** 2 * (moved + min(q[k], q[k + 1]))
                        or e[k] <= _TINY), None)
            if cut is not None:
                open_parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if 1.5 * q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            total, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
            least = 2 * product / (total + max(0.0, total * total - 4 * product) ** 0.5) if total else 0.0
            shift = share * least
            done = _step(q, e, shift)
            if done is None:
                share /= 4
                done, shift = _step(q, e, 0.0), 0.0
            else:
                share = min(1 - 1e-3, share * 1.5 + 0.05)
            q, e = done
            moved += shift
        found += [value + moved for value in q]
    return np.sort(np.array(found))[::-1]


def _factors(d: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, ...]:
    """Factor the matrix less ``value`` from the top and from the bottom; their meeting gives the twist."""
    size, pivot = len(d), _EPS * max(value, d.max()) * _EPS
    top, bottom = np.zeros(size), np.zeros(size)
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s = -value
    for k in range(size - 1):
        top[k] = s
        meet = s + d[k]
        down[k] = d[k] * low[k] / (meet if abs(meet) > pivot else pivot)
        s = down[k] * low[k] * s - value
    top[-1] = s
    p = d[-1] - value
    for k in range(size - 2, -1, -1):
        bottom[k + 1] = p
        meet = d[k] * low[k] ** 2 + p
        ratio = d[k] / (meet if abs(meet) > pivot else pivot)
        up[k] = low[k] * ratio
        p = p * ratio - value
    bottom[0] = p
    return down, up, top + bottom + value


def _twisted(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down) + 1)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, len(down)):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A bidiagonal matrix's right singular vectors for the given squared singular values, as columns.

    Each comes from the twisted factorisation whose twist lies where the vector is largest. Values
    that lie close together take other twists until their vectors span as many directions.
    """
    floor = _EPS * max(np.abs(diagonal).max(initial=0), _TINY)
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    d, low = diagonal ** 2, above / diagonal[:-1]
    vectors: list[np.ndarray] = []
    cluster = 0
    for index, value in enumerate(values):
        if index and values[index - 1] - value > _CLOSE * values[index - 1]:
            cluster = index
        down, up, meeting = _factors(d, low, value)
        best, most = None, 0.0
        for twist in np.argsort(np.abs(meeting)):
            z = _twisted(down, up, int(twist))
            left = 1.0
            for _ in range(2):
                for other in vectors[cluster:]:
                    z = z - (other @ z) * other
                length = float(np.linalg.norm(z))
                left *= length
                z = z / max(length, _TINY)
            if left > most:
                best, most = z, left
            if left > 0.1:
                break
        vectors.append(best if best is not None else z)
    return np.array(vectors).reshape(len(values), len(diagonal)).T
