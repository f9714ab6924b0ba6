"""Counting quotient filters: exact counters of packed keys in a fraction of the keys' size.

A key is a pair of whole numbers of ``half`` bits.  An invertible scrambling
spreads all keys evenly.  The first bits of a scrambled key, its quotient, say
where an entry stands and are not stored; the remainder is stored in full.  So
no two keys share a counter, keys can be read back, and filters of different
parts of the data merge in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from vintage.llm.arrays import mix64

#: Leading bits of a scrambled key that pick its run inside one filter.
RUN_BITS = 10
_ROUNDS = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_LARGE = 255

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FilterLayout:
    """How keys of 2 x ``half`` bits (16 to 62 each) are dealt to 2 ^ ``shard_bits`` filters.

    A filter is four byte strings: the length of each run, the remainders, the
    counters up to 254, and the larger counters in order.
    """

    half: int
    shard_bits: int

    def __post_init__(self):
        if not (16 <= self.half <= 62 and 0 <= self.shard_bits <= self.half - RUN_BITS):
            raise ValueError(f"no layout for {self}")

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.half) - 1)

    @property
    def _rest_bits(self) -> int:
        return self.half - self.shard_bits - RUN_BITS

    def scramble(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for salt in _ROUNDS:
            high, low = low, high ^ (mix64(low + salt) & self._mask)
        return high, low

    def unscramble(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for salt in _ROUNDS[::-1]:
            high, low = low ^ (mix64(high + salt) & self._mask), high
        return high, low

    def _order(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What sorts the keys, and where in that order each different key begins."""
        if 2 * self.half <= 64:
            order = np.argsort((high << np.uint64(self.half)) | low, kind="stable")
        else:
            order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(high)]
        return order, np.flatnonzero(new)

    def count(self, high: np.ndarray, low: np.ndarray) -> Iterator[tuple[int, tuple[bytes, bytes, bytes, bytes]]]:
        """The filter of each shard that holds some of the keys."""
        high, low = self.scramble(high, low)
        order, firsts = self._order(high, low)
        high, low, counts = high[order[firsts]], low[order[firsts]], np.diff(firsts, append=len(order))
        quotients = (high >> np.uint64(self._rest_bits)).astype(np.int64)
        rest = high & np.uint64((1 << self._rest_bits) - 1)
        words = np.stack([low | (rest << np.uint64(self.half)), rest >> np.uint64(64 - self.half)], 1)
        remainders = words.astype("<u8").view(np.uint8)[:, : -(-(self.half + self._rest_bits) // 8)]
        shards = quotients >> RUN_BITS
        edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            runs = np.bincount(quotients[a:b] & ((1 << RUN_BITS) - 1), minlength=1 << RUN_BITS).astype("<u4")
            some = counts[a:b]
            parts = runs, remainders[a:b], np.minimum(some, _LARGE).astype(np.uint8), some[some >= _LARGE].astype("<i8")
            yield int(shards[a]), tuple(p.tobytes() for p in parts)

    def entries(self, shard: int, parts: tuple[bytes, bytes, bytes, bytes]) -> Entries:
        """Scrambled keys and counters of a filter, in order."""
        runs, remainders, small, large = parts
        counts = np.frombuffer(small, np.uint8).astype(np.int64)
        counts[counts == _LARGE] = np.frombuffer(large, "<i8")
        words = np.zeros((len(counts), 16), np.uint8)
        if len(counts):
            packed = np.frombuffer(remainders, np.uint8).reshape(len(counts), -1)
            words[:, : packed.shape[1]] = packed
        below, above = words.view("<u8").T
        rest = (below >> np.uint64(self.half)) | (above << np.uint64(64 - self.half))
        places = np.repeat(np.arange(1 << RUN_BITS), np.frombuffer(runs, "<u4")) + (shard << RUN_BITS)
        return (places.astype(np.uint64) << np.uint64(self._rest_bits)) | rest, below & self._mask, counts

    def merge(self, shard: int, filters: Iterable[tuple[bytes, bytes, bytes, bytes]], least: int) -> tuple[Entries, list[Entries]]:
        """Entries that count ``least`` or more in all ``filters`` together, as plain keys.

        Also returns, for each filter, those of them that it holds.
        """
        parts = [self.entries(shard, f) for f in filters]
        high, low, counts = (np.concatenate(c) for c in zip(*parts))
        order, firsts = self._order(high, low)  # a stable sort merges the ordered filters
        totals = np.add.reduceat(counts[order], firsts) if len(firsts) else counts
        owner = np.empty(len(order), np.int64)
        owner[order] = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(order)))
        high, low = self.unscramble(high[order[firsts]], low[order[firsts]])

        def kept(numbers: np.ndarray) -> Entries:
            numbers = numbers[totals[numbers] >= least]
            return high[numbers], low[numbers], totals[numbers]

        borders = np.cumsum([len(p[0]) for p in parts])[:-1]
        return kept(np.arange(len(firsts))), [kept(numbers) for numbers in np.split(owner, borders)]
