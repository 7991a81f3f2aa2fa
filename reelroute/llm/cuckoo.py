"""A cuckoo filter over 128-bit keys: membership in two bytes a key, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Moves after which an insertion gives up, and the share of slots that a new filter fills.
MAX_MOVES, FILL = 200, 0.5


class CuckooFilter:
    """Buckets of four 16-bit marks; a key may lie in either of two buckets.

    A filter that runs full says "maybe" to every key from then on, which is never wrong for a
    reader that checks the exact table afterwards.
    """

    def __init__(self, buckets: np.ndarray, full: bool = False):
        self.buckets, self.full = buckets, full

    @classmethod
    def sized(cls, n_keys: int) -> CuckooFilter:
        """An empty filter with room for n_keys and as many again."""
        n = 1 << max(0, int(np.ceil(np.log2(max(1, n_keys) / (SLOTS * FILL)))))
        return cls(np.zeros((n, SLOTS), np.uint16))

    @classmethod
    def loaded(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content[1:], "<u2").reshape(-1, SLOTS).copy(), content[0] == 1)

    def dumped(self) -> bytes:
        return bytes([self.full]) + self.buckets.astype("<u2").tobytes()

    def _places(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark and the two buckets of each key, from two halves of its hash."""
        marks = (low.view(np.uint64) >> np.uint64(48)).astype(np.int64)
        marks[marks == 0] = 1
        first = high.view(np.uint64).astype(np.int64) & (len(self.buckets) - 1)
        return marks, first, first ^ self._step(marks)

    def _step(self, mark):
        return mark * 0x5BD1E995 & (len(self.buckets) - 1)

    def insert(self, high: np.ndarray, low: np.ndarray) -> None:
        """Add each key once; inserting a key again adds a second mark."""
        rng = np.random.default_rng(len(high))
        for mark, one, other in zip(*(a.tolist() for a in self._places(high, low)), strict=True):
            at = one if (self.buckets[one] == 0).any() else other
            for _ in range(MAX_MOVES):
                free = np.flatnonzero(self.buckets[at] == 0)
                if len(free):
                    self.buckets[at, free[0]] = mark
                    break
                slot = rng.integers(SLOTS)
                mark, self.buckets[at, slot] = int(self.buckets[at, slot]), mark
                at ^= self._step(mark)
            else:
                self.full = True

    def delete(self, high: np.ndarray, low: np.ndarray) -> None:
        """Take out one mark of each key; the keys must have been inserted."""
        for mark, one, other in zip(*(a.tolist() for a in self._places(high, low)), strict=True):
            for at in (one, other):
                found = np.flatnonzero(self.buckets[at] == mark)
                if len(found):
                    self.buckets[at, found[0]] = 0
                    break

    def may_hold(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """False only for keys that are certainly not in the filter."""
        if self.full:
            return np.ones(len(high), bool)
        marks, one, other = self._places(high, low)
        return ((self.buckets[one] == marks[:, None]) | (self.buckets[other] == marks[:, None])).any(axis=1)
