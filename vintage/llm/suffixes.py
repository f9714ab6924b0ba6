"""Suffix arrays by two-stage sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, sorted by their first ``depth`` bytes.

    Only suffixes smaller than their successor are compared directly.  Every
    other suffix is its first byte followed by a suffix that is placed already,
    so one scan over the buckets of first bytes, from small to large, puts the
    rest in order.  Suffixes that agree in ``depth`` bytes stand together.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    changes = np.flatnonzero(text[:-1] != text[1:])
    run_lengths = np.diff(np.concatenate([[-1], changes, [size - 1]]))
    smaller = np.repeat(np.append(text[changes] < text[changes + 1], False), run_lengths)

    raw = text.tobytes()
    direct = np.flatnonzero(smaller)
    keys = [raw[i : i + depth] for i in direct.tolist()]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys

    order = np.empty(size, np.int64)
    ends = np.cumsum(np.bincount(text, minlength=256))
    begins = np.append(0, ends[:-1])
    front = begins.copy()
    direct_ends = np.cumsum(np.bincount(text[direct], minlength=256))
    order[front[text[-1]]] = size - 1
    front[text[-1]] += 1
    for letter in np.unique(text).tolist():
        fresh = order[begins[letter] : front[letter]]
        while len(fresh):  # runs of one letter: a longer run follows the shorter one
            fresh = fresh[fresh > 0] - 1
            fresh = fresh[text[fresh] == letter]
            order[front[letter] : front[letter] + len(fresh)] = fresh
            front[letter] += len(fresh)
        order[front[letter] : ends[letter]] = direct[
            direct_ends[letter] - (ends[letter] - front[letter]) : direct_ends[letter]
        ]
        bucket = order[begins[letter] : ends[letter]]
        before = bucket[bucket > 0] - 1
        before = before[text[before] > letter]
        before = before[np.argsort(text[before], kind="stable")]
        counts = np.bincount(text[before], minlength=256)
        offsets = front - (np.cumsum(counts) - counts)
        order[offsets[text[before]] + np.arange(len(before))] = before
        front += counts
    return order


def common_prefixes(text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, up to ``limit`` or a little more."""
    padded = np.concatenate([text, np.zeros(limit + 16, np.uint8)])
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    lengths = np.zeros(len(left), np.int64)
    open_ = np.arange(len(left))
    for step in range(0, limit, 8):
        differ = words[left[open_] + step] ^ words[right[open_] + step]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        lengths[open_[ended]] = step + (np.log2(lowest.astype(np.float64)).astype(np.int64) >> 3)
        open_ = open_[~ended]
        if not len(open_):
            break
    lengths[open_] = limit
    return lengths
