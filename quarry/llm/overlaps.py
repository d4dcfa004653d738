"""How many members sets share, for many pairs of sets at once."""

from __future__ import annotations

import numpy as np


def overlaps(one: list[np.ndarray], other: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """Members that each set of ``one`` shares with each of ``other``, as a
    product of membership matrices over the values that both sides hold."""
    flat = [np.concatenate(side) for side in (one, other)]
    values = np.intersect1d(*flat)
    entries = []
    for side, held in zip((one, other), flat):
        place = np.minimum(np.searchsorted(values, held), max(len(values) - 1, 0))
        row = np.repeat(np.arange(len(side)), list(map(len, side)))
        known = values[place] == held if len(values) else np.zeros(len(held), bool)
        order = np.argsort(place[known], kind="stable")
        entries.append((row[known][order], place[known][order]))
    shared = np.zeros((len(one), len(other)), np.float32)
    for begin in range(0, len(values), width):
        sides = []
        for rows, (row, place) in zip((len(one), len(other)), entries):
            first, last = np.searchsorted(place, [begin, begin + width])
            has = np.zeros((rows, width), np.float32)
            has[row[first:last], place[first:last] - begin] = 1
            sides.append(has)
        shared += sides[0] @ sides[1].T
    return shared
