"""CRC-32 of many strings at once, and of strings joined to each other."""

from __future__ import annotations

from zlib import crc32

import numpy as np

_POLYNOMIAL = np.uint32(0xEDB88320)
_ONES = np.uint32(0xFFFFFFFF)

# Longer strings are rare and handled one by one.
_LONG = 256

# The checksum register after each byte value has passed through it.
_BYTE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _BYTE = (_BYTE >> np.uint32(1)) ^ (_POLYNOMIAL * (_BYTE & np.uint32(1)))


def _through(step: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Apply a linear step, given by its effect on each byte of a value."""
    return step[0][value & 255] ^ step[1][(value >> 8) & 255] ^ step[2][(value >> 16) & 255] ^ step[3][value >> 24]


# What 1, 2, 4, 8, ... zero bytes do to a register.
_bytes_of = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
_ZEROS = [_BYTE[_bytes_of & 255] ^ (_bytes_of >> np.uint32(8))]
while len(_ZEROS) < 40:
    _ZEROS.append(_through(_ZEROS[-1], _ZEROS[-1]))


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data``."""
    out = np.full(len(starts), _ONES, np.uint32)
    rows, place = np.flatnonzero(lengths <= _LONG), 0
    while len(rows := rows[lengths[rows] > place]):
        out[rows] = _BYTE[(out[rows] ^ data[starts[rows] + place]) & 255] ^ (out[rows] >> np.uint32(8))
        place += 1
    out ^= _ONES
    for row in np.flatnonzero(lengths > _LONG):
        out[row] = crc32(data[starts[row] : starts[row] + lengths[row]])
    return out


def joined(first: np.ndarray, second: np.ndarray, second_lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of first strings followed by second ones, from their own."""
    moved = first.copy()
    for bit in range(int(second_lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero((second_lengths >> bit) & 1)
        moved[rows] = _through(_ZEROS[bit], moved[rows])
    return moved ^ second
