"""Text columns as flat byte arrays, for the numpy steps that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that all output bits depend on all input bits."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX[0]
    values ^= values >> np.uint64(33)
    values *= _MIX[1]
    values ^= values >> np.uint64(33)
    return values


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows holding about ``slice_bytes`` bytes each.

    Yields (first row, offsets, bytes): row ``first + i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``.  A null is an empty text, and a text
    longer than ``slice_bytes`` comes whole in a slice of its own.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``starts[i] .. starts[i] + lengths[i]``, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_BYTE_HASHES[ord("A") : ord("Z") + 1] = _BYTE_HASHES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def _powers(count: int, base: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """The words of a slice of texts: maximal runs of bytes that ``letters`` marks.

    ``begins`` and ``ends`` are their positions and ``counts`` the words of each
    text; a word never crosses into the next text.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, letters: np.ndarray):
        inside = letters[data]
        before = np.append(False, inside[:-1])[: len(inside)]
        after = np.append(inside[1:], False)[: len(inside)]
        filled = np.diff(offsets) > 0
        before[offsets[:-1][filled]] = False
        after[offsets[1:][filled] - 1] = False
        self.begins = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.counts = np.diff(np.searchsorted(self.begins, offsets))
        self._sums = np.append(np.uint64(0), np.cumsum(_BYTE_HASHES[data] * _powers(len(data), _BASE), dtype=np.uint64))
        self._shifts = _powers(len(data), pow(_BASE, -1, 1 << 64))[self.begins]

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` bytes, with A-Z as a-z."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.begins + longest)
        return mix64((self._sums[ends] - self._sums[self.begins]) * self._shifts)
