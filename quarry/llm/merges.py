"""Byte-pair merging over padded numpy matrices.

Pieces of similar length are laid out as the rows of one matrix.  In every
round each row merges its leftmost pair of minimum rank; pairs are looked up
in a hash table held in numpy arrays, the merged row is compacted, and rows
with nothing left to merge leave the matrix.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

# Rank of a pair that does not merge.
NO_MERGE = np.int32(2**31 - 1)

# Longest piece, in bytes, that is laid out in a matrix.  A row of n bytes
# takes up to n rounds over n cells, so longer pieces are merged with a heap.
MATRIX_WIDTH = 128


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged
    pair's rank, with all lookups of a call done at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> None:
        keys = self._key(left, right)
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, np.uint64(2**64 - 1))
        self.ranks = np.full(1 << bits, NO_MERGE, np.int32)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[slot[todo]] == np.uint64(2**64 - 1)
            placed = todo[free]
            _, first = np.unique(slot[placed], return_index=True)
            placed = placed[first]
            self.keys[slot[placed]] = keys[placed]
            self.ranks[slot[placed]] = rank[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            taken = todo[self.keys[slot[todo]] != keys[todo]]
            slot[taken] = (slot[taken] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every pair, ``NO_MERGE`` where there is none."""
        keys = self._key(left, right)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NO_MERGE)
        todo = np.flatnonzero((found != keys) & (found != np.uint64(2**64 - 1)))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & self.mask
            found = self.keys[slot[todo]]
            hit = found == keys[todo]
            out[todo[hit]] = self.ranks[slot[todo[hit]]]
            todo = todo[~hit & (found != np.uint64(2**64 - 1))]
        return out


class ByteMerger:
    """Merges byte strings by a rank table in which a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (left, right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        left, right, rank = (np.array(x, np.int32) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int32)] * 3
        self.pairs = PairTable(left, right, rank)

    def encode(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids (int32) of every piece; an empty piece has none."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = np.array([whole], np.int32)
            elif len(piece) > MATRIX_WIDTH:
                out[i] = self._merge_long(piece)
            elif piece:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, members in buckets.items():
            for i, ids in zip(members, self._merge_rows([pieces[i] for i in members], width)):
                out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        length = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.byte_ids[raw]
        ids[np.arange(width) >= length[:, None]] = -1
        rank = np.full((len(pieces), width), NO_MERGE, np.int32)
        inside = ids[:, 1:] >= 0
        rank[:, :-1][inside] = self.pairs.lookup(ids[:, :-1][inside], ids[:, 1:][inside])
        done = np.full((len(pieces), width), -1, np.int32)
        rows = np.arange(len(pieces))
        while len(rows):
            at = rank.argmin(1)
            line = np.arange(len(rows))
            merged = rank[line, at]
            ended = merged == NO_MERGE
            if ended.any():
                done[rows[ended], : ids.shape[1]] = ids[ended]
                keep = ~ended
                rows, ids, rank, at, merged = rows[keep], ids[keep], rank[keep], at[keep], merged[keep]
                line = np.arange(len(rows))
                if not len(rows):
                    break
            ids[line, at] = merged
            # Drop the cell right of the merged one; the row moves up by one.
            kept = np.ones(ids.shape, bool)
            kept[line, at + 1] = False
            ids = ids[kept].reshape(len(rows), -1)
            rank = rank[kept].reshape(len(rows), -1)
            self._rank_again(ids, rank, line, at)
            has_left = at > 0
            self._rank_again(ids, rank, line[has_left], at[has_left] - 1)
        return [row[row >= 0] for row in done]

    def _rank_again(self, ids: np.ndarray, rank: np.ndarray, line: np.ndarray, at: np.ndarray) -> None:
        after = np.minimum(at + 1, ids.shape[1] - 1)
        right = np.where(at + 1 < ids.shape[1], ids[line, after], -1)
        found = self.pairs.lookup(ids[line, at], np.maximum(right, 0))
        rank[line, at] = np.where(right >= 0, found, NO_MERGE)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap of candidate pairs."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))

        def pair(i: int) -> int | None:
            return self.ranks.get(parts[i] + parts[after[i]]) if after[i] < len(parts) else None

        heap = [(rank, i) for i in range(len(parts)) if (rank := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] is None or pair(i) != rank:
                continue
            gone = after[i]
            parts[i] += parts[gone]
            parts[gone] = None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for j in (i, before[i]):
                if j >= 0 and (rank := pair(j)) is not None:
                    heapq.heappush(heap, (rank, j))
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)
