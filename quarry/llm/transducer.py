"""A BPE vocabulary compiled into a deterministic token-counting transducer.

The transducer reads a word symbol by symbol; each transition carries the
number of tokens by which the count of the word read so far grows (it may
shrink, when a longer token replaces several shorter ones).

It rests on two facts about merge-rank BPE.  A token sequence is the encoding
of its text exactly if every two neighbours are the encoding of theirs, and
the encoding of a prefix is therefore fixed by its last token and the encoding
before that token.  So the future depends only on the places where a token
still under way may have begun: what has been read since, the token that ended
there, and how many tokens were counted since.  These facts make up a state.
States are compiled when first reached.
"""

from __future__ import annotations

from functools import lru_cache

# States held before the table starts anew, which bounds a worker's memory.
MAX_STATES = 60_000


class State(dict):
    """Transitions by symbol, each ``(next state, emitted tokens)``."""

    __slots__ = ("open",)

    def __init__(self, open_tokens: tuple[tuple[str, str | None, int], ...]) -> None:
        self.open = open_tokens


class TokenTransducer:
    """``merges`` lists the pairs of symbol strings in rank order; single
    characters are the symbols."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.rank = {left + right: i for i, (left, right) in enumerate(merges)}
        self.pair_rank = {pair: i for i, pair in enumerate(merges)}
        self.halves = {left + right: (left, right) for left, right in merges}
        self.prefixes = {token[:i] for token in self.rank for i in range(1, len(token))}
        self.neighbours = lru_cache(maxsize=200_000)(self._neighbours)
        self.reachable = lru_cache(maxsize=None)(self._reachable)
        self._restart()

    def _restart(self) -> None:
        self.start = State((("", None, 0),))
        self.states = {self.start.open: self.start}

    def count(self, word: str) -> int:
        """Number of tokens of a word given as a string of symbols."""
        if len(self.states) > MAX_STATES:
            self._restart()
        state, total = self.start, 0
        for symbol in word:
            step = state.get(symbol)
            if step is None:
                step = self._compile(state, symbol)
            state, emitted = step
            total += emitted
        return total

    def _compile(self, state: State, symbol: str) -> tuple[State, int]:
        under_way, ended = [], None
        for read, last, since in state.open:
            grown = read + symbol
            if ended is None and self._is_token(grown) and (last is None or self.neighbours(last, grown)):
                ended = grown, since
            if grown in self.prefixes:
                under_way.append((grown, last, since))
        token, since = ended
        emitted = 1 - since
        key = (*((read, last, count + emitted) for read, last, count in under_way), ("", token, 0))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = State(key)
        state[symbol] = step = (target, emitted)
        return step

    def _is_token(self, text: str) -> bool:
        return len(text) == 1 or (text in self.rank and self.reachable(text))

    def _reachable(self, token: str) -> bool:
        """Whether merging the token's own symbols gives the token."""
        left, right = self.halves[token]
        return self._is_token(left) and self._is_token(right) and self._neighbours(left, right, self.rank[token])

    def _neighbours(self, left: str, right: str, below: float = float("inf")) -> bool:
        """Whether no merge of rank under ``below`` crosses from ``left`` to
        ``right``: undo the merges on both sides of the border, latest first,
        and look for a crossing pair that would have merged earlier."""
        while True:
            crossing = self.pair_rank.get((left, right))
            if crossing is not None and crossing < below:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                below, left = left_rank, self.halves[left][1]
            else:
                # Of equal pairs the leftmost merges first, so a tie crosses.
                below, right = right_rank + 1, self.halves[right][0]
