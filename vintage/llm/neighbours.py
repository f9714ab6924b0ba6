"""Approximate nearest neighbours by inner product on a neighbour graph (NN-descent).

The graph starts from exact neighbours inside small blocks of vectors that fall
on the same side of random planes.  Then every node introduces its neighbours to
each other, through a join on the node they share, and each keeps the best it
has met.  A query walks the finished graph greedily.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.storage import stored
from vintage.llm.vectors import SHARD_ROWS, Search, best_per_query, matrix, search_in_shards

LINKS = 36
ROUNDS = 2
STARTS = 3
BLOCK_ROWS = 2048
INTRODUCED = 5
#: Nodes a search keeps in view, and how many of them it follows at a time.
WIDTH = 360
STEP = 32


def _block_links(table: pa.Table) -> pa.Table:
    """The nearest neighbours of each vector inside one block."""
    ids, points = np.asarray(table["node"]), matrix(table["vector"], "f4")
    k = min(LINKS * 2 // 3, len(ids) - 1)
    if k < 1:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "score": pa.array([], pa.float32())})
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return pa.table(
        {"a": np.repeat(ids, k), "b": ids[near.ravel()], "score": np.take_along_axis(scores, near, 1).ravel()}
    )


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours of one node, the closest few for each of them."""
    for batch in batches:
        lists = batch.column(0)
        sizes = np.diff(np.asarray(lists.offsets))
        members = lists.flatten()
        ids, worst = np.asarray(members.field("a")), np.asarray(members.field("worst"))
        raw = b"".join(members.field("half").to_pylist())
        points = np.frombuffer(raw, np.float16).reshape(len(ids), -1).astype(np.float32) if len(ids) else np.zeros((0, 1), "f4")
        begins = np.cumsum(sizes) - sizes
        for first in range(0, len(sizes), 512):
            own = slice(first, first + 512)
            place = begins[own][:, None] + np.arange(LINKS)
            there = np.arange(LINKS) < sizes[own][:, None]
            place = np.where(there, place, 0)
            near = points[place]
            scores = near @ near.transpose(0, 2, 1)
            scores[~(there[:, :, None] & there[:, None, :])] = -np.inf
            scores[:, np.arange(LINKS), np.arange(LINKS)] = -np.inf
            best = np.argpartition(-scores, INTRODUCED, axis=2)[:, :, :INTRODUCED]
            value = np.take_along_axis(scores, best, 2)
            a = np.broadcast_to(place[:, :, None], best.shape)
            b = np.take_along_axis(np.broadcast_to(place[:, None, :], scores.shape), best, 2)
            new = value > worst[a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[a[new]]), pa.array(ids[b[new]]), pa.array(value[new])], names=["a", "b", "score"]
            )


def _best_links(links: DataFrame) -> DataFrame:
    """Links in both directions, the best ``LINKS`` of each node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"))
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    once = both.groupBy("a", "b").agg(F.max("score").alias("score"))
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LINKS)


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b``, ``score`` among nodes (``node``, ``shard``, ``vector``) of one shard."""
    largest = nodes.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
    planes = max(0, int(np.ceil(np.log2(largest / BLOCK_ROWS))))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            codes = np.zeros((len(vectors), STARTS), np.int64)
            widths = np.diff(np.asarray(vectors.offsets))
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                points = matrix(vectors.take(pa.array(own)), "f4")
                normals = np.random.default_rng(width).normal(size=(STARTS, width, planes)).astype("f4")
                bits = np.einsum("nd,sdp->nsp", points, normals) > 0
                codes[own] = bits @ (1 << np.arange(planes)) if planes else 0
            half = [v.tobytes() for v in np.split(np.asarray(vectors.flatten()).astype("f2"), np.cumsum(widths)[:-1])]
            borders = pa.array(np.arange(len(codes) + 1) * STARTS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(half, pa.binary()), pa.ListArray.from_arrays(borders, pa.array(codes.ravel()))],
                names=["node", "half", "codes"],
            )

    coded = stored(nodes.select("node", "vector").mapInArrow(sides, "node long, half binary, codes array<long>"))
    dealt = nodes.join(coded.select("node", F.posexplode("codes").alias("start", "code")), "node")
    keys = ["shard", F.size("vector").alias("width"), "start", "code"]
    crowded = dealt.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK_ROWS)).alias("parts"))
    blocks = dealt.withColumn("width", F.size("vector")).join(crowded, ["shard", "width", "start", "code"])
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("node", "start"), "parts"))
    links = blocks.groupBy("shard", "width", "start", "code", "part").applyInArrow(_block_links, "a long, b long, score float")
    links = stored(_best_links(links))
    for _ in range(ROUNDS if planes else 0):
        worst = links.groupBy("a").agg(F.when(F.count(F.lit(1)) == LINKS, F.min("score")).otherwise(float("-inf")).cast("float").alias("worst"))
        known = coded.select(F.col("node").alias("a"), "half").join(worst, "a")
        meet = links.select("a", "b", "score").join(known, "a")
        order = Window.partitionBy("b").orderBy(F.desc("score"), "a")
        at_node = (
            meet.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= LINKS)
            .groupBy("b")
            .agg(F.collect_list(F.struct("a", "worst", "half")).alias("members"))
            .select("members")
        )
        met = at_node.mapInArrow(_introduce, "a long, b long, score float")
        links = stored(_best_links(links.select("a", "b", "score").unionByName(met)))
    return links.select("a", "b", "score")


def _walk(k: int):
    """Task code: greedy search of one shard's graph for batches of queries."""

    def index(held: pa.Table) -> Search:
        ids = np.asarray(held["id"])
        order = np.argsort(ids)
        ids = ids[order]
        exact = matrix(held["vector"], "f8")[order]
        points = exact.astype("f4")
        lists = pa.concat_arrays(held["near"].chunks).take(pa.array(order))
        sizes = np.diff(np.asarray(lists.offsets))
        near = np.full((len(ids), LINKS), -1, np.int32)
        near[np.arange(LINKS) < sizes[:, None]] = np.searchsorted(ids, np.asarray(lists.flatten()))
        entries = np.unique(np.linspace(0, len(ids) - 1, 2 * WIDTH).astype(np.int64))

        def search(query_ids: np.ndarray, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            out = []
            for query_id, query in zip(query_ids.tolist(), matrix(vectors, "f8")):
                small = query.astype("f4")
                seen = np.zeros(len(ids) + 1, bool)
                seen[-1] = True
                seen[entries] = True
                view, scores = entries, points[entries] @ small
                followed = np.zeros(len(view), bool)
                while True:
                    if len(view) > WIDTH:
                        best = np.argpartition(-scores, WIDTH - 1)[:WIDTH]
                        view, scores, followed = view[best], scores[best], followed[best]
                    open_ = np.flatnonzero(~followed)
                    if not len(open_):
                        break
                    if len(open_) > STEP:
                        open_ = open_[np.argpartition(-scores[open_], STEP - 1)[:STEP]]
                    followed[open_] = True
                    fresh = near[view[open_]].ravel()
                    fresh = np.unique(fresh[~seen[fresh]])
                    seen[fresh] = True
                    view = np.append(view, fresh)
                    scores = np.append(scores, points[fresh] @ small)
                    followed = np.append(followed, np.zeros(len(fresh), bool))
                final = exact[view] @ query
                best = np.lexsort((ids[view], -final))[: k + 1]
                out.append((np.full(len(best), query_id), ids[view[best]], final[best]))
            return tuple(np.concatenate(c) for c in zip(*out))

        return search

    return index


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query.

    Both inputs have ``id`` (long) and ``vector``; zero vectors take no part.  A
    candidate with the query's own id is left out.  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score`` in double precision, ties to the smaller
    id.  Equal vectors are one node of the graph and come back as separate rows, and so
    do rows that repeat an id.

    Above ``SHARD_ROWS`` distinct vectors the graph falls into shards that are
    built together; a query searches each of them.
    """

    def used(df: DataFrame) -> DataFrame:
        return df.where(F.exists("vector", lambda x: x != 0)).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))

    queries, candidates = used(queries), used(candidates)
    first = Window.partitionBy("vector").orderBy("id")
    copies = stored(candidates.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1))
    copies = copies.withColumn("node", F.min("id").over(Window.partitionBy("vector")))
    copies = stored(copies)
    nodes = copies.where("copy = 1")
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    nodes = nodes.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    near = neighbour_graph(nodes).groupBy("a").agg(F.collect_list("b").alias("near"))
    graph = nodes.join(near, nodes.node == near.a, "left").select(
        F.col("node").alias("id"), "shard", "vector", F.coalesce("near", F.array().cast("array<long>")).alias("near")
    )
    found = search_in_shards(queries, stored(graph), shards, _walk(k), "double")
    found = found.withColumnRenamed("id", "node").join(copies.select("node", "id"), "node")
    return best_per_query(found.where("id <> query_id").select("query_id", "id", "score"), k)
