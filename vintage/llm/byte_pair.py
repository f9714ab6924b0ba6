"""Byte-level BPE encoding and decoding of whole text columns.

A text is split by a pattern and every piece is merged on its own.  Distinct
pieces of similar length are the rows of one padded matrix; in each round every
row merges its leftmost pair of lowest rank, found by a hashed pair table, and
closes the gap.  A piece's ids are then gathered for all of its occurrences.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.llm.arrays import ragged_positions, text_slices

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Longer pieces merge through a heap: a matrix row would need a round for each merge.
LONGEST_ROW = 256
#: Distinct pieces whose ids a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000

_NONE = np.iinfo(np.int32).max
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in rank order: one base64 token and its rank a line."""
    ranks = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[int(rank)] = base64.b64decode(token)
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[r] for r in range(len(ranks))]


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; built once in each Python worker."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.rank = {token: r for r, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self._build_pairs(tokens)
        self._forget()

    def _build_pairs(self, tokens: list[bytes]) -> None:
        """Hash table from a pair of ids to the rank of the token that both spell together."""
        pairs = [
            (left << 32 | right, r)
            for r, token in enumerate(tokens)
            for cut in range(1, len(token))
            if (left := self.rank.get(token[:cut])) is not None
            and (right := self.rank.get(token[cut:])) is not None
        ]
        keys = np.array([k for k, _ in pairs], np.uint64)
        values = np.array([v for _, v in pairs], np.int32)
        self.bits = max(4, int(len(pairs) * 2).bit_length())
        size = 1 << self.bits
        self.pair_keys = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        self.pair_ranks = np.full(size, _NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.pair_ranks[slots] == _NONE
            slot, first = np.unique(slots[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            self.pair_keys[slot], self.pair_ranks[slot] = keys[chosen], values[chosen]
            left = np.ones(len(keys), bool)
            left[chosen] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) % size

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, or the largest integer where the two do not merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self._slots(keys)
        out = self.pair_ranks[slots]
        open_ = np.flatnonzero((self.pair_keys[slots] != keys) & (out != _NONE))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.pair_ranks)
            out[open_] = self.pair_ranks[slots[open_]]
            open_ = open_[(self.pair_keys[slots[open_]] != keys[open_]) & (out[open_] != _NONE)]
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of pieces of similar length, all merged in step."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        inside = np.arange(width + 1) < lengths[:, None]
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width + 1), _NONE, np.int32)
        paired = inside[:, 1:] & inside[:, :-1]
        ranks[:, :-1][paired] = self.pair_rank(ids[:, :-1][paired], ids[:, 1:][paired])
        out: list = [None] * len(pieces)
        rows = np.arange(len(pieces))
        columns = np.arange(width + 1)
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            if (ended := lowest == _NONE).any():
                for i in np.flatnonzero(ended):
                    out[rows[i]] = ids[i, : lengths[i]].copy()
                going = ~ended
                rows, ids, ranks, lengths = rows[going], ids[going], ranks[going], lengths[going]
                at, lowest = at[going], lowest[going]
                if not len(rows):
                    break
                keep = int(lengths.max()) + 1
                ids, ranks, columns = ids[:, :keep], ranks[:, :keep], columns[:keep]
            each = np.arange(len(rows))
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            ids = np.take_along_axis(ids, source, 1)
            ranks = np.take_along_axis(ranks, source, 1)
            ids[each, at] = lowest
            lengths = lengths - 1
            ids[each, lengths] = -1
            ranks[each, lengths - 1] = _NONE
            after = np.flatnonzero(at + 1 < lengths)
            ranks[after, at[after]] = self.pair_rank(ids[after, at[after]], ids[after, at[after] + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pair_rank(
                ids[before, at[before] - 1], ids[before, at[before]]
            )
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: the same merges in the same order, taken from a heap."""
        rank, end = self.rank, len(piece)
        right = list(range(1, end + 1))
        left = list(range(-1, end))
        stop = list(range(1, end + 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and stop[i] < end:
                merged = rank.get(piece[i : stop[right[i]]])
                if merged is not None:
                    heapq.heappush(heap, (merged, i, stop[right[i]]))

        for i in range(end - 1):
            offer(i)
        while heap:
            _, i, reach = heapq.heappop(heap)
            if stop[i] >= end or stop[i] < 0 or stop[right[i]] != reach:
                continue
            gone = right[i]
            stop[i], right[i] = reach, right[gone]
            stop[gone] = -1
            if reach < end:
                left[reach] = i
            offer(left[i])
            offer(i)
        ids, i = [], 0
        while i < end:
            ids.append(rank[piece[i : stop[i]]])
            i = stop[i]
        return np.array(ids, np.int32)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids = np.zeros(0, np.int32)
        self.known_starts = np.zeros(0, np.int64)
        self.known_lengths = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that were not seen before, in matrices of similar length."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        encoded: list = [None] * len(raw)
        classes: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if len(piece) > LONGEST_ROW:
                encoded[i] = self._merge_long(piece)
            else:
                classes.setdefault((len(piece) + 3) // 4 if len(piece) <= 32 else len(piece).bit_length() + 8, []).append(i)
        for members in classes.values():
            for i, ids in zip(members, self._merge_rows([raw[i] for i in members])):
                encoded[i] = ids
        lengths = np.array([len(ids) for ids in encoded], np.int64)
        starts = len(self.known_ids) + np.cumsum(lengths) - lengths
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.known_ids = np.concatenate([self.known_ids, *encoded])
        self.known_starts = np.concatenate([self.known_starts, starts])
        self.known_lengths = np.concatenate([self.known_lengths, lengths])

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        at = np.fromiter(
            (self.known[p] for pieces in split for p in pieces), np.int64, sum(map(len, split))
        )
        lengths = self.known_lengths[at]
        ids = self.known_ids[ragged_positions(self.known_starts[at], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        borders = np.concatenate([[0], np.cumsum([len(pieces) for pieces in split])]).astype(np.int64)
        return ids, np.diff(ends[borders])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.token_lengths[ids]
        return self.token_bytes[ragged_positions(self.token_starts[ids], lengths)].tobytes()


_ENCODERS: dict[str, BytePairEncoder] = {}


def _encoder(tokens: list[bytes], pattern: str) -> BytePairEncoder:
    key = hashlib.md5(b"\0".join(tokens) + pattern.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BytePairEncoder(tokens, pattern)
    return _ENCODERS[key]


def encode_column(
    docs: DataFrame,
    tokens: list[bytes],
    text_column: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    with_ids: bool = True,
    with_digests: bool = False,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode a text column; one row per input row, nothing is shuffled.

    Returns the ``keep`` columns and ``n_tokens``, with ``ids`` (array of int)
    if ``with_ids``.  ``with_digests`` adds the SHA-256 of the ids as
    little-endian unsigned 32-bit integers, and of the bytes that the ids decode
    to.  A null or empty text has no ids.  Other columns are ignored.
    """
    fields = [docs.schema[c] for c in keep] + [T.StructField("n_tokens", T.LongType())]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType(), False)))
    if with_digests:
        fields += [T.StructField(c, T.StringType()) for c in ("ids_sha256", "decoded_sha256")]
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            column = batch.column(len(keep))
            for first, offsets, _ in text_slices(column):
                texts = column.slice(first, len(offsets) - 1).fill_null("").to_pylist()
                ids, counts = encoder.encode_texts(texts)
                ends = np.concatenate([[0], np.cumsum(counts)])
                out = [batch.column(i).slice(first, len(texts)) for i in range(len(keep))]
                out.append(pa.array(counts, pa.int64()))
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))
                if with_digests:
                    parts = [ids[a:b] for a, b in zip(ends, ends[1:])]
                    out.append(pa.array([hashlib.sha256(p.astype("<u4").tobytes()).hexdigest() for p in parts]))
                    out.append(pa.array([hashlib.sha256(encoder.decode(p)).hexdigest() for p in parts]))
                yield pa.RecordBatch.from_arrays(out, names=[f.name for f in fields])

    columns = [F.col(f"`{c}`") for c in keep] + [F.col(f"`{text_column}`").cast("string").alias("__text")]
    return docs.select(*columns).mapInArrow(encode, T.StructType(fields))
