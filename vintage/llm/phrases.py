"""Collocations: word sequences that stand together far more often than their parts would by themselves.

Texts are split once into blocks of word numbers.  Only words, then pairs, that
are frequent everywhere can be part of a frequent phrase, so each step counts
what the step before left, in counting quotient filters that Spark merges by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.arrays import text_slices
from vintage.llm.counting_filter import FilterLayout
from vintage.llm.storage import WorkTables, stored

LONGEST = 4
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Words for each shard of the filters.
SHARD_WORDS = 1 << 21
#: Frequent words are numbered in so many groups at once.
NUMBER_GROUPS = 1024
#: Groups that share the work on one very common word or language.
SALTS = 16

_LETTERS = np.ones(256, bool)
_LETTERS[list(b" \t.,;:!?\n\x0b\x0c\r")] = False
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def split_words(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a slice of texts, and which of them open a piece.

    Blanks and tabs part words; ``.,;:!?``, line ends and the end of a text part pieces.
    """
    inside = _LETTERS[data]
    filled = np.diff(offsets) > 0
    before, after = np.append(False, inside)[:-1], np.append(inside, False)[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    begins, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    piece = np.cumsum(_BREAKS[data])[begins] + np.searchsorted(offsets, begins, side="right")
    borders = np.append(0, np.cumsum(ends - begins))
    buffers = [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(_LOWER[data[inside]])]
    words = pa.Array.from_buffers(pa.large_string(), len(begins), buffers).dictionary_encode()
    return words, np.diff(piece, prepend=-1) > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as a block: its different words, how often each occurs, and its words in order.

    The order is kept as twice a word's place among the different ones, plus 1 where a piece opens.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in batch.column(0).unique():
            texts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
            for _, offsets, data in text_slices(texts, BLOCK_BYTES):
                words, opens = split_words(offsets, data)
                places = words.indices.to_numpy()
                if not len(places):
                    continue
                uses = np.bincount(places, minlength=len(words.dictionary))
                order = (places.astype("<i4") << 1) | opens
                lists = [pa.ListArray.from_arrays([0, len(uses)], c) for c in (words.dictionary.cast(pa.string()), uses)]
                row = [pa.array([number]), pa.array([lang.as_py()]), *lists, pa.array([order.tobytes()])]
                yield pa.RecordBatch.from_arrays(row, names=["block", "lang", "words", "uses", "tokens"])
                number += 1


_FILTER_PARTS = "runs", "remainders", "counts", "large"
_FILTERS = "lang string, shard int, block long, " + ", ".join(f"{p} binary" for p in _FILTER_PARTS)
_ENTRIES = "lang string, block long, high binary, low binary, counts binary"
_TOKENS = "block long, lang string, tokens binary"


def _table(rows: list[tuple], columns: str) -> pa.Table:
    """Rows as an Arrow table with the columns of a schema in words, also without any row."""
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(schema), schema.types)], schema=schema)


def _numbered(tokens: pa.Table, words: pa.Table) -> pa.Table:
    """The word order of one block with the words' common numbers, 0 for rare ones."""
    rows = []
    for block, lang, order in zip(*(tokens.column(c).to_pylist() for c in ("block", "lang", "tokens"))):
        order = np.frombuffer(order, "<i4")
        numbers = np.zeros(int(order.max() >> 1) + 1, np.int64)
        numbers[words.column("place").to_numpy()] = words.column("id").to_numpy()
        rows.append((block, lang, ((numbers[order >> 1] << 1) | (order & 1)).astype("<u4").tobytes()))
    return _table(rows, _TOKENS)


def _read_tokens(tokens: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of a block, and whether each word and the next make a pair of frequent words."""
    packed = np.frombuffer(tokens, "<u4")
    words = (packed >> 1).astype(np.uint64)
    pairs = np.zeros(len(words), bool)
    pairs[:-1] = (words[:-1] > 0) & (words[1:] > 0) & ((packed[1:] & 1) == 0)
    return words, pairs


def _filter_rows(layout: FilterLayout, lang: str, block: int, high: np.ndarray, low: np.ndarray) -> list[tuple]:
    return [(lang, shard, block, *parts) for shard, parts in layout.count(high, low)]


def _count_pairs(tokens: DataFrame, layout: FilterLayout) -> DataFrame:
    """Filters of the pairs of neighbouring words of each block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, packed in zip(*batch.columns):  # one block at a time leaves the batch
                words, pairs = _read_tokens(packed.as_buffer())
                first = np.flatnonzero(pairs)
                yield from _table(_filter_rows(layout, lang.as_py(), block.as_py(), words[first], words[first + 1]), _FILTERS).to_batches()

    return tokens.select("block", "lang", "tokens").mapInArrow(count, _FILTERS)


def _count_longer(tokens: DataFrame, pairs: DataFrame, layout: FilterLayout) -> DataFrame:
    """Filters of the phrases of 3 and 4 words of each block whose neighbouring ``pairs`` are all frequent.

    ``layout.half`` holds two words; a phrase of 3 has 0 as its last.
    """
    width = np.uint64(layout.half // 2)

    def count(blocks: pa.Table, held: pa.Table) -> pa.Table:
        frequent = [
            (np.frombuffer(a, "<u8") << width) | np.frombuffer(b, "<u8")
            for a, b in zip(held.column("high").to_pylist(), held.column("low").to_pylist())
        ]
        rows = []
        for block, lang, packed in zip(*(blocks.column(c).to_pylist() for c in ("block", "lang", "tokens"))):
            words, found = _read_tokens(packed)
            both = (words << width) | np.append(words[1:], np.uint64(0))
            found &= np.isin(both, np.concatenate(frequent)) if frequent else False
            three = found & np.append(found[1:], False)
            four = three & np.append(found[2:], [False] * min(2, len(found)))
            three, four = np.flatnonzero(three), np.flatnonzero(four)
            high = np.concatenate([both[three], both[four]])
            low = np.concatenate([words[three + 2] << width, both[four + 2]])
            rows += _filter_rows(layout, lang, block, high, low)
        return _table(rows, _FILTERS)

    return tokens.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(count, _FILTERS)


def _merged(filters: DataFrame, layout: FilterLayout, least: int, by_block: bool) -> DataFrame:
    """Keys that count ``least`` or more in all filters of a language: rows without ``block``.

    With ``by_block``, rows with ``block`` also tell each block which of them it holds.
    A shard has one filter of each block, and one entry of each key there, so
    its size follows from ``SHARD_WORDS`` however often a key occurs.
    """

    def merge(table: pa.Table) -> pa.Table:
        lang, shard = table.column("lang")[0].as_py(), table.column("shard")[0].as_py()
        parts = zip(*(table.column(p).to_pylist() for p in _FILTER_PARTS))
        total, held = layout.merge(shard, parts, least)
        found = [(None, total)] + (list(zip(table.column("block").to_pylist(), held)) if by_block else [])
        return _table([(lang, block, *(c.tobytes() for c in entries)) for block, entries in found if len(entries[0])], _ENTRIES)

    return filters.groupBy("lang", "shard").applyInArrow(merge, _ENTRIES)


def _phrases(entries: DataFrame, width: int, words: int) -> DataFrame:
    """One row for each key: its word numbers as ``ids`` and its count ``a``."""
    mask = np.uint64((1 << width) - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, high, low, counts in zip(*(c.to_pylist() for c in batch.columns)):
                high, low = np.frombuffer(high, "<u8"), np.frombuffer(low, "<u8")
                halves = (high, low) if words == 2 else (high >> np.uint64(width), high & mask, low >> np.uint64(width), low & mask)
                ids = np.stack(halves, 1).astype(np.int64)
                sizes = (ids > 0).sum(1)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids[ids > 0])
                langs = pa.array([lang] * len(ids), pa.string())
                yield pa.RecordBatch.from_arrays([langs, lists, pa.array(np.frombuffer(counts, "<i8"))], names=["lang", "ids", "a"])

    return entries.where("block is null").select("lang", "high", "low", "counts").mapInArrow(read, "lang string, ids array<long>, a long")


def frequent_phrases(docs: DataFrame, work: WorkTables, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of 1 to 4 words that occur ``least`` times or more in a language.

    ``docs`` has ``lang`` and ``text``.  Returns the phrases (``lang``, ``ids``,
    ``a``), the words of the numbers (``id``, ``word``) and the number of all
    words (``lang``, ``n``).  The tables live as long as ``work``.
    """
    blocks = work.write(docs.select("lang", "text").mapInArrow(_blocks, "block long, lang string, words array<string>, uses array<long>, tokens binary"))
    sizes = work.write(blocks.groupBy("lang").agg(F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n")))
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "uses")).alias("place", "use"))
    listed = listed.select("block", "lang", "place", F.col("use.words").alias("word"), F.col("use.uses").alias("uses"))
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBER_GROUPS))
    words = listed.groupBy("lang", "word").agg(F.sum("uses").alias("a")).where(F.col("a") >= least).withColumn("group", group)
    place = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word"))
    words = work.write(words.select("lang", "word", "a", ((place - 1) * NUMBER_GROUPS + F.col("group") + 1).alias("id")))

    total, last = sizes.agg(F.sum("n")).first()[0] or 0, words.agg(F.max("id")).first()[0] or 0
    width, shard_bits = max(16, last.bit_length()), (total // SHARD_WORDS).bit_length()
    numbers = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).select("block", "place", "id").toDF("block", "place", "id")
    tokens = blocks.select("block", "lang", "tokens").groupBy("block").cogroup(numbers.groupBy("block"))
    tokens = work.write(tokens.applyInArrow(_numbered, _TOKENS))

    layout = FilterLayout(max(width, shard_bits + 10), shard_bits)
    pairs = work.write(_merged(_count_pairs(tokens, layout), layout, least, by_block=True))
    layout = FilterLayout(2 * width, shard_bits)
    held = pairs.where("block is not null").select("block", "high", "low")
    longer = _merged(_count_longer(tokens, held, layout), layout, least, by_block=False)
    single = words.select("lang", F.array(F.col("id").cast("long")).alias("ids"), "a")
    phrases = single.union(_phrases(pairs, width, 2)).union(_phrases(longer, width, 4))
    return work.write(phrases), words.select("id", "word"), sizes


def _best(rows: DataFrame, order: list, place, limit: int) -> DataFrame:
    """Rows of each language whose ``place`` in ``order`` is at most ``limit``.

    Parts of a language are cut first, so no task sorts all of a common one.
    """
    for keys in (["lang", "salt"], ["lang"]):
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SALTS)))
        rows = rows.withColumn("rank", place().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= limit)
    return rows.drop("salt")


def collocations(
    docs: DataFrame, least: int = 30, limit: int = 2000, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The ``limit`` firmest phrases of 2 to 4 words of each language.

    A-Z count as a-z, and phrases don't cross ``.,;:!?`` or line ends.  ``a`` is
    how often a phrase occurs, at least ``least`` times.  It is cut in two where
    that gives the lowest ``score``, 2,000,000 a / (l + r) rounded down, ``l``
    and ``r`` being how often its parts occur; ``n`` is the number of all words.
    A phrase inside a longer one that occurs 80 % as often gives way to it.
    Ties go to the more frequent phrase, then to the alphabet.  A null language
    is ``und``; null and empty texts have no words.
    """
    work = WorkTables(docs.sparkSession)
    lang = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")).alias("lang")
    phrases, words, sizes = frequent_phrases(docs.select(lang, F.col(f"`{text_column}`").cast("string").alias("text")), work, least)
    longer = phrases.where(F.size("ids") > 1)

    starts = F.explode(F.sequence(F.lit(1), F.size("ids")))
    inner = longer.where(F.size("ids") > 2).select("ids", "a", starts.alias("start"))
    inner = inner.select("ids", "a", "start", F.explode(F.sequence(F.lit(2), F.size("ids") - 1)).alias("length"))
    inner = inner.where("start + length <= size(ids) + 1").select(F.slice("ids", F.col("start"), F.col("length")).alias("ids"), "a")
    around = inner.groupBy("ids").agg(F.max("a").alias("around"))
    kept = longer.join(around, "ids", "left").where("around is null or 100 * around < 80 * a").drop("around")

    salts = F.when(F.size("ids") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    counts = phrases.select(F.col("ids").alias("part"), F.explode(salts).alias("salt"), F.col("a").alias("times"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    sides = {"l": F.slice("ids", F.lit(1), F.col("k")), "r": F.slice("ids", F.col("k") + 1, F.size("ids"))}
    for name, part in sides.items():
        salt = F.when(F.size("part") == 1, F.pmod(F.hash("ids"), F.lit(SALTS))).otherwise(0)
        cuts = cuts.withColumn("part", part).withColumn("salt", salt).join(counts.withColumnRenamed("times", name), ["part", "salt"]).drop("part", "salt")
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "ids", "a").agg(cut).select("lang", "ids", "a", "cut.score", "cut.l", "cut.r")

    order = [F.desc("score"), F.desc("a")]
    best = _best(scored, order, F.rank, limit).drop("rank")
    spelt = best.select("ids", F.posexplode("ids").alias("place", "id")).join(words, "id")
    spelt = spelt.groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelt = spelt.select("ids", F.concat_ws(" ", F.transform("words", lambda w: w["word"])).alias("phrase"))
    best = _best(best.join(spelt, "ids"), [*order, F.asc("phrase")], F.row_number, limit)
    result = stored(best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
    work.drop()
    return result
