"""Interning of byte strings in an open-addressed table of numpy arrays.

Strings are spans of one byte buffer.  Their XXH64 hashes are computed for all
spans of a length at once; the table compares bytes as well as hashes, so two
strings never share an entry.
"""

from __future__ import annotations

import numpy as np
import xxhash

# The multipliers of XXH64.
P1, P2, P3, P4, P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)

# Longer strings are rare and handled one by one.
LONG = 256

# Bytes that a buffer must have after its last string.
PADDING = 8


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(x: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(x + lane * P2, 31) * P1


def _lanes(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each place on, as little-endian integers."""
    every = np.ndarray((len(data) - width + 1,), f"V{width}", data, strides=(1,))
    return every[at].view(f"<u{width}").astype(np.uint64, copy=False)


def _hash_spans(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """XXH64 with seed 0 of the ``length`` bytes from each place on."""
    place = 0
    if length >= 32:
        with np.errstate(over="ignore"):
            lanes = [np.full(len(at), seed, np.uint64) for seed in (P1 + P2, P2, np.uint64(0), np.uint64(0) - P1)]
        while length - place >= 32:
            lanes = [_round(lane, _lanes(data, at + place + 8 * i, 8)) for i, lane in enumerate(lanes)]
            place += 32
        value = sum(_rotate(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
        for lane in lanes:
            value = (value ^ _round(np.zeros_like(lane), lane)) * P1 + P4
    else:
        value = np.full(len(at), P5, np.uint64)
    value += np.uint64(length)
    while length - place >= 8:
        value = _rotate(value ^ _round(np.zeros_like(value), _lanes(data, at + place, 8)), 27) * P1 + P4
        place += 8
    if length - place >= 4:
        value = _rotate(value ^ (_lanes(data, at + place, 4) * P1), 23) * P2 + P3
        place += 4
    while place < length:
        value = _rotate(value ^ (data[at + place] * P5), 11) * P1
        place += 1
    value = (value ^ (value >> np.uint64(33))) * P2
    value = (value ^ (value >> np.uint64(29))) * P3
    return value ^ (value >> np.uint64(32))


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of every span of ``data``."""
    out = np.empty(len(starts), np.uint64)
    short = np.minimum(lengths, LONG + 1).astype(np.uint16)
    order = np.argsort(short, kind="stable")
    cuts = np.flatnonzero(np.diff(short[order], prepend=0, append=0))
    for begin, end in zip(cuts, cuts[1:]):
        rows = order[begin:end]
        if (length := int(short[rows[0]])) <= LONG:
            out[rows] = _hash_spans(data, starts[rows], length)
        else:
            out[rows] = [xxhash.xxh64_intdigest(data[s : s + n]) for s, n in zip(starts[rows], lengths[rows])]
    return out


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans from ``a`` and from ``b`` on hold the same bytes."""
    same = a == b
    rows = np.flatnonzero(~same)
    long = rows[lengths[rows] > LONG]
    same[long] = [np.array_equal(data[x : x + n], data[y : y + n]) for x, y, n in zip(a[long], b[long], lengths[long])]
    rows, place = rows[lengths[rows] <= LONG], 0
    while len(rows):
        differ = _lanes(data, a[rows] + place, 8) ^ _lanes(data, b[rows] + place, 8)
        left = lengths[rows] - place
        # Bytes past the end of a span do not count.
        differ <<= (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        same[rows[(differ == 0) & (left <= 8)]] = True
        rows, place = rows[(differ == 0) & (left > 8)], place + 8
    return same


def intern(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table slot of every span, and the table: in each slot the number of
    a span that holds the slot's string, or -1.

    Spans must not be empty, and ``data`` must go on for ``PADDING`` bytes
    after the last.
    """
    keys = xxhash64(data, starts, lengths)
    size = 1 << max(2 * len(starts), 1).bit_length()
    table = np.full(size, -1, np.int32)
    slots = (keys & np.uint64(size - 1)).astype(np.int32)
    rest = np.arange(len(starts), dtype=np.int32)
    while len(rest):
        wanted = slots[rest]
        free = table[wanted] < 0
        # Of several strings that want a free slot, one gets it.
        table[wanted[free]] = rest[free]
        holder = table[wanted]
        found = (keys[holder] == keys[rest]) & (lengths[holder] == lengths[rest])
        found[found] = _equal(data, starts[holder[found]], starts[rest[found]], lengths[rest[found]])
        rest = rest[~found]
        slots[rest] = (slots[rest] + 1) & (size - 1)
    return slots, table
