"""Find and remove every passage that occurs more than once in a corpus.

A passage is any string of ``min_bytes`` bytes.  Comparing all suffixes of a
large corpus with each other would move it many times over, so the work is
dealt by content first:

1. Every window of ``min_bytes`` bytes has an anchor, the short string in it
   with the lowest hash.  Neighbouring windows with one anchor form a block, so
   equal windows always lie in blocks with equal anchors.
2. Blocks that are equal as a whole are repeated and need no sorting.  Where
   different blocks share an anchor, one copy of each goes to a suffix array,
   and the common prefixes of neighbours show which windows occur twice.
3. An anchor with very many different blocks is split over several suffix
   arrays.  What repeats across them is settled by digests: neighbouring windows
   share a core, and only where a core occurs in several parts are the digests of
   its distinct windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.arrays import mix64, ragged_positions, text_slices
from vintage.llm.storage import stored
from vintage.llm.suffixes import common_prefixes, suffix_array

ANCHOR_BYTES = 32
#: Different blocks of one anchor that are sorted together.
BLOCKS_TOGETHER = 1024
#: Bytes in one suffix array, reached by joining the blocks of several anchors.
ARRAY_BYTES = 1 << 18
#: Neighbouring windows that share one core.
CORE_WINDOWS = 32

_PLACE_BITS = np.uint64(31)
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each position on."""
    grams, width = _BYTE_HASHES[data], 1
    factor = 0x9E3779B97F4A7C15
    while width < ANCHOR_BYTES:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        factor = factor * factor % (1 << 64)
        width *= 2
    return mix64(grams)


def _window_blocks(
    offsets: np.ndarray, data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor hash of each block of the texts in a slice."""
    sizes = np.diff(offsets)
    long_enough = sizes >= min_bytes
    windows = ragged_positions(offsets[:-1][long_enough], sizes[long_enough] - min_bytes + 1)
    if not len(windows):
        return windows, windows, np.zeros(0, np.uint64)
    grams = _anchor_hashes(data)
    places = np.arange(len(grams), dtype=np.uint64)
    lowest, width, span = (grams >> _PLACE_BITS << _PLACE_BITS) | places, 1, min_bytes - ANCHOR_BYTES + 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchors = (lowest[windows] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(windows)) - 1
    return windows[first], windows[last], grams[anchors[first]]


def _blocks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """One row per text with its blocks; a run of equal blocks in a text is one entry.

    For each entry: ``anchor`` and ``block``, the hashes of the anchor and of the
    block's bytes; ``start``, its first window; ``unit``, the windows of one
    block; ``span``, the windows of the whole run.
    """
    names = ("anchor", "block", "start", "unit", "span")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                first, last, anchors = _window_blocks(offsets, data, min_bytes)
                if not len(first):
                    continue
                raw = memoryview(data)
                contents = np.array(
                    [xxhash.xxh3_64_intdigest(raw[a : b + min_bytes]) for a, b in zip(first.tolist(), last.tolist())],
                    np.uint64,
                )
                texts = np.searchsorted(offsets, first, side="right") - 1
                same = (anchors[1:] == anchors[:-1]) & (contents[1:] == contents[:-1]) & (texts[1:] == texts[:-1])
                head = np.flatnonzero(np.append(True, ~same))
                tail = np.append(head[1:], len(first)) - 1
                first, texts = first[head], texts[head]
                columns = [
                    anchors[head].view(np.int64),
                    contents[head].view(np.int64),
                    (first - offsets[texts]).astype(np.int32),
                    (last[head] - first + 1).astype(np.int32),
                    (last[tail] - first + 1).astype(np.int32),
                ]
                some, counts = np.unique(texts, return_counts=True)
                borders = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + some))]
                    + [pa.ListArray.from_arrays(borders, pa.array(c)) for c in columns],
                    names=["text_key", *names],
                )

    return docs.select("text_key", "text").mapInArrow(
        cut,
        "text_key long, anchor array<long>, block array<long>, start array<int>, unit array<int>, span array<int>",
    )


def _sort_windows(min_bytes: int):
    """Task code: suffix arrays over groups of blocks.

    Returns ranges of windows that repeat (``core`` null).  Where an anchor is
    split into parts, also one row for each core with its distinct ``windows``;
    ``waiting`` marks those for which no second copy was found in this part.
    """
    window_type = pa.struct([("offset", pa.int32()), ("digest", pa.binary()), ("waiting", pa.bool_())])

    def cores(text, anchors, bases, units, owner, offset, waiting) -> tuple[np.ndarray, list[bytes], pa.ListArray]:
        """Owner, digest and windows of each core; windows of one core stand side by side.

        Cores are laid out from the anchor, so equal windows have equal cores.
        """
        grams, lead = _anchor_hashes(text), np.zeros(len(units), np.int64)
        for i in np.unique(owner).tolist():
            common = grams[bases[i] + units[i] - 1 : bases[i] + min_bytes - ANCHOR_BYTES + 1]
            lead[i] = units[i] - 1 + np.argmax(common == anchors[i])
        cell = (lead[owner] - offset) // CORE_WINDOWS
        head = np.flatnonzero(np.append(True, (np.diff(cell) != 0) | (np.diff(owner) != 0)))
        raw = text.tobytes()
        begin = bases[owner[head]] + lead[owner[head]] - CORE_WINDOWS * cell[head]
        windows = pa.StructArray.from_arrays(
            [
                pa.array(offset, pa.int32()),
                pa.array([xxhash.xxh3_128_digest(raw[i : i + min_bytes]) for i in (bases[owner] + offset).tolist()], pa.binary()),
                pa.array(waiting),
            ],
            fields=list(window_type),
        )
        return (
            owner[head],
            [xxhash.xxh3_128_digest(raw[i : i + min_bytes - CORE_WINDOWS + 1]) for i in begin.tolist()],
            pa.ListArray.from_arrays(pa.array(np.append(head, len(owner)), pa.int32()), windows),
        )

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        anchors, blocks, parts, part, copied, bodies = zip(*rows)
        anchors = np.array(anchors, np.int64)
        sizes = np.array([len(b) for b in bodies])
        bases = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(bodies), np.uint8)
        units = sizes - min_bytes + 1
        whole = np.repeat(np.array(copied, bool), units)
        owner = np.repeat(np.arange(len(rows)), units)
        places = np.full(len(text), -1, np.int64)
        places[ragged_positions(bases, units)] = np.arange(len(owner))

        order = suffix_array(text, min_bytes)
        order = order[places[order] >= 0]
        equal = common_prefixes(text, order[:-1], order[1:], min_bytes) >= min_bytes
        window = places[order]
        repeated = np.zeros(len(owner), bool)
        repeated[window[:-1][equal]] = True
        repeated[window[1:][equal]] = True

        found = np.flatnonzero(repeated & ~whole)
        head = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(owner[found]) != 0))) if len(found) else found
        tail = np.append(head[1:], len(found)) - 1 if len(found) else head
        begins = np.cumsum(units) - units
        out_owner = owner[found[head]]
        out_start = found[head] - begins[out_owner]
        out_count = found[tail] - found[head] + 1
        ranges, core_digests = len(head), []
        windows = pa.nulls(ranges, pa.list_(window_type))

        split = np.array(parts) > 1
        if split.any():
            classes = window[np.append(True, ~equal)]
            classes = np.sort(classes[split[owner[classes]]])
            core_owner, core_digests, core_windows = cores(
                text,
                anchors.view(np.uint64),
                bases,
                units,
                owner[classes],
                classes - begins[owner[classes]],
                ~repeated[classes] & ~whole[classes],
            )
            out_owner = np.append(out_owner, core_owner)
            windows = pa.concat_arrays([windows, core_windows])
        none = pa.nulls(len(core_digests), pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(anchors[out_owner]),
                pa.array(np.array(blocks, np.int64)[out_owner]),
                pa.concat_arrays([pa.array(out_start, pa.int32()), none]),
                pa.concat_arrays([pa.array(out_count, pa.int32()), none]),
                pa.array([None] * ranges + core_digests, pa.binary()),
                pa.array(np.array(part, np.int64)[out_owner], pa.int64()),
                windows,
            ],
            names=["anchor", "block", "offset", "count", "core", "part", "windows"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes, group = [], 0, None
        for batch in batches:
            for anchor, block, parts, part, copied, body in zip(*(c.to_pylist() for c in batch.columns)):
                if held_bytes >= ARRAY_BYTES and group != (anchor, part):
                    yield judge(held)
                    held, held_bytes = [], 0
                group = (anchor, part)
                held.append((anchor, block, parts, part, copied, body))
                held_bytes += len(body)
        if held:
            yield judge(held)

    return run


def repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Which bytes of each text lie in a passage that also starts elsewhere.

    ``docs`` has ``text_key`` (a long that identifies the row's content) and
    ``text``.  Returns ``text_key`` and ``spans``, an array of (start, end) byte
    offsets that may overlap, only for texts that have any.
    """
    if min_bytes < 2 * ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * ANCHOR_BYTES}")
    docs = docs.select("text_key", F.col("text").cast("string").alias("text"))
    blocks = stored(_blocks(docs, min_bytes)).select(
        "text_key", F.inline(F.arrays_zip("anchor", "block", "start", "unit", "span"))
    )
    copies = F.when(F.col("span") > F.col("unit"), 2).otherwise(1)
    shared = blocks.groupBy("anchor").agg(F.sum(copies).alias("n")).where("n > 1").select("anchor")
    blocks = stored(blocks.join(shared, "anchor"))

    distinct = blocks.groupBy("anchor", "block").agg(
        F.sum(copies).alias("copies"), F.min(F.struct("text_key", "start", "unit")).alias("at")
    )
    kinds = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    distinct = stored(distinct.join(kinds, "anchor"))
    sample = distinct.where("kinds > 1").select(
        "anchor",
        "block",
        F.ceil(F.col("kinds") / BLOCKS_TOGETHER).cast("int").alias("parts"),
        (F.col("copies") > 1).alias("copied"),
        "at.*",
    )
    bodies = (
        docs.join(sample.hint("shuffle_hash"), "text_key")
        .select(
            "anchor",
            "block",
            "parts",
            F.pmod("block", "parts").alias("part"),
            "copied",
            F.expr(f"substring(cast(text as binary), start + 1, unit + {min_bytes - 1})").alias("body"),
        )
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )
    judged = stored(
        bodies.mapInArrow(
            _sort_windows(min_bytes),
            "anchor long, block long, offset int, count int, core binary, part long, "
            "windows array<struct<offset: int, digest: binary, waiting: boolean>>",
        )
    )
    cores = judged.where("core is not null")
    across = cores.groupBy("core").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    windows = stored(cores.join(across.select("core"), "core").select("anchor", "block", F.inline("windows")))
    again = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    late = windows.where("waiting").join(again, "digest")
    parts = judged.where("core is null").select("anchor", "block", "offset", "count").unionByName(
        late.select("anchor", "block", "offset", F.lit(1).alias("count"))
    )
    whole = distinct.where("copies > 1").select(
        "anchor", "block", F.lit(0).alias("offset"), F.lit(None).cast("int").alias("count")
    )
    begin = F.col("start") + F.col("offset")
    return (
        blocks.join(whole.unionByName(parts), ["anchor", "block"])
        .select("text_key", begin.alias("from"), (begin + F.coalesce("count", "span") + (min_bytes - 1)).alias("to"))
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    )


def _cut_spans(whole_characters: bool):
    """Task code: the bytes of each text that no span covers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            span_offsets = np.asarray(spans.offsets)
            begins, ends = (np.asarray(c) for c in spans.values.flatten())
            for row, offsets, data in text_slices(batch.column(1)):
                rows = len(offsets) - 1
                mine = slice(span_offsets[row], span_offsets[row + rows])
                base = np.repeat(offsets[:-1], np.diff(span_offsets[row : row + rows + 1]))
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, base + begins[mine], 1)
                np.add.at(change, base + ends[mine], -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters and gone.any():
                    letters = np.flatnonzero((data & 0xC0) != 0x80)
                    letters = np.unique(np.concatenate([[0], letters]))
                    gone = np.repeat(np.logical_and.reduceat(gone, letters), np.diff(np.append(letters, len(data))))
                removed = np.append(0, np.cumsum(gone))[offsets]
                rises = gone & ~np.append(False, gone[:-1])
                rises[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), rows, [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone].tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, rows),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(removed)),
                        pa.array(np.diff(np.append(0, np.cumsum(rises))[offsets])),
                        kept.cast(pa.binary()),
                    ],
                    names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return cut


def remove_repeated_text(
    docs: DataFrame, min_bytes: int = 400, text_column: str = "text", whole_characters: bool = True
) -> DataFrame:
    """Cut out every passage of ``min_bytes`` or more bytes that also starts elsewhere.

    All copies go, those within one text included; overlaps count, and passages
    are judged on the input, not on what is left.  Returns ``row`` (a struct of
    all other columns of ``docs``), ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept`` (binary).  With ``whole_characters`` a character goes
    only if all of its bytes do, so ``kept`` stays valid text.

    A null text counts as empty; repeated rows are copies of each other.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    keyed = docs.select(F.struct(*others).alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("row", "text"))
    spans = repeated_spans(keyed, min_bytes)
    none = F.array().cast("array<struct<from:int,to:int>>")
    return (
        keyed.join(spans.hint("shuffle_hash"), "text_key", "left")
        .select("row", "text", F.coalesce("spans", none).alias("spans"))
        .mapInArrow(
            _cut_spans(whole_characters),
            f"row {keyed.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary",
        )
    )
