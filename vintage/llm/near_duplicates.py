"""Group documents whose sets of word shingles are nearly equal.

Signatures are SuperMinHash: every shingle visits the slots of the signature in
an order of its own and leaves a rank that grows from visit to visit, so the
ranks of one shingle never collide and a set is finished as soon as all slots
are taken.  Equal bands of a signature propose links, which are confirmed on the
full sets; union-find joins confirmed links into groups.  A band is four slots of
16 bits side by side, so the bands of two texts also show how many slots agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.arrays import Words, mix64, ragged_positions, text_slices
from vintage.llm.groups import connected_groups
from vintage.llm.storage import WorkTables, stored

BANDS = 32
BAND_SLOTS = 4
SLOTS = BANDS * BAND_SLOTS
#: Members of one bucket that are compared with each other in one task.
BLOCK = 1024
#: Shingles that these members have together, so that long texts fit as well.
BLOCK_SHINGLES = 1 << 21

_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
_ODD = [np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in a slice, sorted, and their number in each text.

    Words are runs of bytes without ASCII white space, A-Z lower-cased.  A text
    with fewer than ``words`` words has one shingle, its whole word sequence; a
    text without words has none.
    """
    texts = len(offsets) - 1
    found = Words(offsets, data, _NOT_SPACE)
    if not len(found.begins):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    hashes, counts = found.hashes(), found.counts
    first = np.cumsum(counts) - counts
    taken = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    at = ragged_positions(first, taken)
    owner = np.repeat(np.arange(texts), taken)
    stop = (first + counts)[owner]
    shingles = np.zeros(len(at), np.uint64)
    for k in range(words):
        present = at + k < stop
        word = hashes[np.minimum(at + k, len(hashes) - 1)]
        shingles = np.where(present, mix64((shingles + word) * _ODD[k % 4] + np.uint64(k + 1)), shingles)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
    return shingles[new], np.bincount(owner[new], minlength=texts)


def super_minhash(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One signature row for each set; a row of an empty set is all ones."""
    signatures = np.full((len(counts), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = signatures.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    orders = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(shingles), 1))
    for visit in range(SLOTS):
        if not len(shingles):
            break
        draw = mix64(shingles + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        rows = np.arange(len(shingles))
        chosen = visit + ((draw >> np.uint64(40)) * np.uint64(SLOTS - visit) >> np.uint64(24)).astype(np.int64)
        slot = orders[rows, chosen]
        orders[rows, chosen] = orders[:, visit]
        rank = np.uint64(visit) << np.uint64(40) | draw & np.uint64((1 << 40) - 1)
        np.minimum.at(flat, owner * SLOTS + slot, rank)
        open_sets = (signatures == np.iinfo(np.uint64).max).any(axis=1)
        going = open_sets[owner]
        if not going.all():
            shingles, owner, orders = shingles[going], owner[going], orders[going]
    return signatures


def _signature_rows(words: int):
    """Task code: for each text its shingle count, a digest of the set, and the signature's bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1), 1 << 19):
                shingles, counts = shingle_sets(offsets, data, words)
                signatures = super_minhash(shingles, counts)
                bands = signatures.astype(np.uint16).view(np.uint64)
                ends = np.cumsum(counts)
                sets = [
                    xxhash.xxh3_128_digest(shingles[end - n : end].tobytes()) if n else None
                    for n, end in zip(counts.tolist(), ends.tolist())
                ]
                borders = pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(counts)),
                        pa.array(counts, pa.int64()),
                        pa.array(sets, pa.binary()),
                        pa.ListArray.from_arrays(borders, pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    names=["id", "n_shingles", "node", "bands"],
                )

    return sign


def _confirm(words: int, similarity_percent: int):
    """Task code: keep the pairs of texts whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leader_set = None, None
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            leaders = batch.column(0).to_pylist()
            texts = batch.column(2)
            for row, offsets, data in text_slices(batch.column(3)):
                shingles, counts = shingle_sets(offsets, data, words)
                ends = np.cumsum(counts)
                for i, (n, end) in enumerate(zip(counts.tolist(), ends.tolist()), row):
                    if leaders[i] != leader:
                        _, own, raw = next(text_slices(texts.slice(i, 1)))
                        leader, leader_set = leaders[i], shingle_sets(own, raw, words)[0]
                    member = shingles[end - n : end]
                    if 100 * min(n, len(leader_set)) < similarity_percent * max(n, len(leader_set)):
                        continue
                    at = np.searchsorted(leader_set, member)
                    same = int((leader_set[np.minimum(at, len(leader_set) - 1)] == member).sum())
                    kept[i] = 100 * same >= similarity_percent * (n + len(leader_set) - same)
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(kept)) for c in batch.columns[:2]], names=["a", "b"]
            )

    return confirm


def _close_members(batch: pa.RecordBatch, similarity_percent: int) -> Iterator[tuple]:
    """Members of a bucket with the close ones that no group joins to them yet.

    Yields (row of the batch, member, close others).  The slots
    that agree fall 6.5 standard deviations short of the similarity for fewer than
    one pair in ten million, about as many as share no band at all.
    """
    share = similarity_percent / 100
    least = share * SLOTS - 6.5 * (share * (1 - share) * SLOTS) ** 0.5
    names = ("same_block", "firsts", "seconds")
    for row, (same_block, firsts, seconds) in enumerate(zip(*(batch.column(n).to_pylist() for n in names))):
        a_bands, b_bands = (np.array([m["bands"] for m in side], np.int64) for side in (firsts, seconds))
        roots = {r: k for k, r in enumerate({m["root"] for m in firsts + seconds})}
        a_root, b_root = (np.array([roots[m["root"]] for m in side]) for side in (firsts, seconds))
        for i, member in enumerate(firsts):
            start = i + 1 if same_block else 0
            others = start + np.flatnonzero(b_root[start:] != a_root[i])
            slots = (b_bands[others].view(np.uint16) == a_bands[i].view(np.uint16)).sum(axis=1)
            close = slots >= least
            if close.any():
                yield row, member, [seconds[k] for k in others[close]]


def _open_members(similarity_percent: int):
    """Task code: for each bucket the members still to be compared, each with its partners.

    A pair that meets in several buckets is left to the first band that it shares.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands, parts = batch.column("band").to_pylist(), batch.column("part").to_pylist()
            partners: dict[tuple, list] = {}
            for row, member, others in _close_members(batch, similarity_percent):
                own = np.array(member["bands"], np.int64)
                first = (np.array([m["bands"] for m in others], np.int64) == own).argmax(axis=1)
                here = [m["node"] for m, band in zip(others, own[first].tolist()) if band == bands[row]]
                if here:
                    partners.setdefault((parts[row], member["node"]), []).extend(here)
                    for node in here:
                        partners.setdefault((parts[row], node), [])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part for part, _ in partners], pa.int64()),
                    pa.array([node for _, node in partners], pa.binary()),
                    pa.array(list(partners.values()), pa.list_(pa.binary())),
                ],
                names=["part", "node", "partners"],
            )

    return choose


def _compare_members(words: int, similarity_percent: int):
    """Task code: confirm members and partners that come together, on their full sets.

    Of the links in one block only those come out that join two groups of texts,
    so there are fewer links than texts.
    """

    def compare(nodes: list[bytes], partners: list[list[bytes]], sets: list[np.ndarray]) -> list[tuple]:
        counts = np.array([len(s) for s in sets])
        begins = np.cumsum(counts) - counts
        kinds, codes = np.unique(np.concatenate(sets), return_inverse=True)
        place = {node: i for i, node in enumerate(nodes)}
        mine, links = np.zeros(len(kinds), bool), []
        group = np.arange(len(nodes))
        for i, others in enumerate(partners):
            if others:
                own = codes[begins[i] : begins[i] + counts[i]]
                mine[own] = True
                same = np.add.reduceat(mine[codes], begins, dtype=np.int64)
                mine[own] = False
                linked = 100 * same >= similarity_percent * (counts + counts[i] - same)
                for other in others:
                    k = place[other]
                    if linked[k] and group[k] != group[i]:
                        group[group == group[k]] = group[i]
                        links.append((nodes[i], other))
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = ([], [], []), None

        def links() -> pa.RecordBatch:
            found = compare(*held) if held[0] else []
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], names=["a", "b"]
            )

        for batch in batches:
            parts, nodes, partners = (batch.column(k).to_pylist() for k in range(3))
            for row, offsets, data in text_slices(batch.column(3)):
                shingles, counts = shingle_sets(offsets, data, words)
                for i, shingle_set in enumerate(np.split(shingles, np.cumsum(counts)[:-1]), row):
                    if parts[i] != current:
                        yield links()
                        held, current = ([], [], []), parts[i]
                    for column, value in zip(held, (nodes[i], partners[i], shingle_set.copy())):
                        column.append(value)
        yield links()

    return run


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity_percent: int = 80,
) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``similarity_percent``.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (smallest id that links lead to, itself included) and
    ``kept`` (whether the row has that id).  A text without words links with
    nothing, and neither does a row whose id is null (its ``component_id`` is null
    and it is kept).  Rows that repeat an id are one group if their texts link.

    Equal sets are merged first and compared once.  In each bucket of equal bands
    every set is compared with one leader.  Where a bucket still holds several
    groups, the texts that are close to one of another group come together in
    blocks of bounded size, and only links that join groups leave a block.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(_signature_rows(words), f"id {id_type}, n_shingles long, node binary, bands array<long>")
    )
    work = WorkTables(docs.sparkSession)
    # One row for each distinct set: its smallest id finds the text again.
    nodes = work.write(
        signed.where("node is not null and id is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.min("bands").alias("bands"), F.min("n_shingles").alias("size"))
    )
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = work.write(buckets.join(leaders.select("band", "a"), "band"))  # most bands belong to one text alone
    stars = shared.where("a <> node").select("a", F.col("node").alias("b")).distinct()

    bodies = (
        texts.where("id is not null")
        .join(nodes.select("node", "id").hint("shuffle_hash"), "id")
        .select("node", "text")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        members = bodies.join(pairs.hint("shuffle_hash"), F.col("b") == F.col("node")).select("a", "b", F.col("text").alias("b_text"))
        both = members.join(bodies, F.col("a") == F.col("node")).select("a", "b", F.col("text").alias("a_text"), "b_text")
        return work.write(both.mapInArrow(_confirm(words, similarity_percent), "a binary, b binary"))

    links = confirmed(work.write(stars))
    groups = connected_groups(links)

    in_buckets = work.write(
        shared.select("band", "node")
        .join(groups, "node", "left")
        .join(nodes.select("node", "size"), "node")
        .select("node", "size", "band", F.coalesce("root", "node").alias("root"))
    )
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    mixed = (
        in_buckets.groupBy("band")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), blocks.alias("blocks"))
        .where("low <> high")
        .select("band", "blocks")
    )
    parts = (
        in_buckets.drop("size")
        .join(mixed, "band")
        .join(nodes.select("node", "bands"), "node")  # few are left to carry their bands along
        .select("band", "blocks", F.pmod(F.hash("node"), "blocks").alias("block"), F.struct("node", "root", "bands").alias("member"))
        .groupBy("band", "blocks", "block")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
    other = F.sequence("block", F.col("blocks") - 1)
    firsts = parts.select("band", "block", F.explode(other).alias("other"), F.col("members").alias("firsts"))
    seconds = parts.select("band", F.col("block").alias("other"), F.col("members").alias("seconds"))
    left_over = work.write(
        firsts.join(seconds, ["band", "other"])
        .select(
            "band",
            F.xxhash64("band", "block", "other").alias("part"),
            (F.col("block") == F.col("other")).alias("same_block"),
            "firsts",
            "seconds",
        )
        .mapInArrow(_open_members(similarity_percent), "part long, node binary, partners array<binary>")
    )
    late = work.write(
        bodies.join(left_over.hint("shuffle_hash"), "node")
        .select("part", "node", "partners", "text")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_compare_members(words, similarity_percent), "a binary, b binary")
    )
    if not late.isEmpty():
        groups = connected_groups(late.union(groups))
    work.drop()

    rooted = signed.select("id", "n_shingles", "node").join(groups, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.where("root is not null and id is not null").groupBy("root").agg(F.min("id").alias("low"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("low", "id"))
    return rooted.join(smallest, "root", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
