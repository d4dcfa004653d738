"""Rolling hashes of token sequences, and anchors that equal passages share.

Hashes are polynomials modulo 2**64 over values that are well mixed
themselves, so a prefix sum gives the hash of any stretch in one subtraction.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random-looking value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse to the powers 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][: n + 1], _powers[1][: n + 1]


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    power, inverse = _power(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values."""
    starts = np.arange(max(len(values) - width + 1, 0))
    return stretches(values, starts, starts + width)


def words(text: bytes, fold_case: bool = False) -> np.ndarray:
    """Hash of every word; words end at ASCII white space.  ``fold_case``
    lower-cases A to Z first."""
    data = np.frombuffer(text, np.uint8)
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(solid))
    return stretches(BYTE_VALUES[_LOWER[data] if fold_case else data], edges[::2], edges[1::2])


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def anchors(values: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``width`` values, and every anchor's place.

    A window's anchor is the smallest hash of ``gram`` consecutive values in
    it.  Equal windows have equal anchors, at places of their own, so a window
    whose anchor is found nowhere else is itself found nowhere else.  Only a
    few in a hundred places are anchors.  Returns the anchor hash by window
    start, and the anchor hashes by place (one for each place).
    """
    if len(values) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams, span = windows(values, gram), width - gram + 1
    low = _slide(grams, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    highest = _slide(np.concatenate([edge, low, edge]), span, np.maximum)
    return low, grams[highest == grams]
