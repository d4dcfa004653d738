"""Suffix sorting in numpy, as far as a fixed width needs it."""

from __future__ import annotations

import numpy as np


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of every suffix of a byte array by its first ``width`` bytes.

    Suffixes with equal beginnings share a rank.  The order starts from the
    first eight bytes; every round then sorts each group of equals by the rank
    of what follows, which doubles the compared length.  A suffix that is alone
    in its group has its final place and takes no further part.
    """
    n = len(data)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = data
    first = min(8, width)
    key = np.zeros(n, np.uint64)
    for i in range(first):
        key = (key << np.uint64(8)) | padded[i : i + n]
    ranks = np.zeros(n + width, np.int64)
    members, compared = np.arange(n), first
    places = np.zeros(n, np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        members, key = members[order], key[order]
        fresh = np.ones(len(members), bool)
        fresh[1:] = key[1:] != key[:-1]
        # A group's rank is the place of its first member, counted from 1; it
        # starts where the old group starts, plus the members sorted before.
        begin = np.maximum.accumulate(np.where(fresh, np.arange(len(members)), 0))
        if compared == first:
            places = np.arange(n)
        ranks[members] = places[begin] + 1
        sizes = np.diff(np.append(np.flatnonzero(fresh), len(members)))
        shared = np.repeat(sizes > 1, sizes)
        if compared >= width or not shared.any():
            return ranks[:n]
        members, places = members[shared], places[shared]
        step = min(compared, width - compared)
        key = ranks[members] * np.int64(n + 2) + ranks[members + step]
        compared += step


def earlier_elsewhere(segments: list[bytes], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each segment the starts of windows that a segment with a smaller
    owner holds too, found in one suffix order over all segments."""
    lengths = np.array([len(s) for s in segments])
    begins = np.cumsum(lengths) - lengths
    ranks = suffix_ranks(np.frombuffer(b"".join(segments), np.uint8), width)
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    inside = np.flatnonzero(place <= np.repeat(lengths, lengths) - width)
    owner = np.repeat(owners, lengths)[inside]
    order = np.argsort(ranks[inside], kind="stable")
    group = np.flatnonzero(np.diff(ranks[inside][order], prepend=-1))
    smallest = np.repeat(np.minimum.reduceat(owner[order], group), np.diff(np.append(group, len(order))))
    found = np.sort(inside[order[smallest < owner[order]]])
    cuts = np.searchsorted(found, begins[1:])
    return [part - begin for part, begin in zip(np.split(found, cuts), begins)]
