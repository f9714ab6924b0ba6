"""Vector columns: which rows count, and how queries meet all candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 16

#: Takes ids and vectors of queries; returns query ids, candidate ids and scores.
Search = Callable[[np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows whose vector has only finite components."""

    def number(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", number)
    )


def matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    values = np.asarray(column.flatten()).astype(kind, copy=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)


def search_in_shards(
    queries: DataFrame,
    candidates: DataFrame,
    shards: int,
    index: Callable[[pa.Table], Search],
    score_type: str,
) -> DataFrame:
    """Stream every query past every shard of candidates.

    Both inputs have ``id`` and ``vector``; ``candidates`` also has ``shard``, a
    number from 0 below ``shards``.  Only vectors of equal length meet.  A task
    gathers one shard, calls ``index`` on it once, and gives the search that it
    returns one batch of queries after the other, so queries take no memory.

    Queries are sent to each shard and candidates to one place only.  While there
    are fewer shards than cores, each shard is copied so that all cores have work;
    larger tables have no copies.
    """
    lanes = max(1, queries.sparkSession.sparkContext.defaultParallelism // shards)

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    width = F.size("vector")
    held = candidates.withColumns({"width": width, "asks": F.lit(0), "lane": everywhere(lanes)})
    lane = F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int")
    asked = queries.select("id", "vector", width.alias("width"), F.lit(1).alias("asks"), lane.alias("lane"), everywhere(shards).alias("shard"))
    met = held.unionByName(asked, allowMissingColumns=True)
    placed = met.repartitionById(shards * lanes, F.col("shard") * lanes + F.col("lane"))
    kinds = (pa.int64(), pa.int64(), pa.float64() if score_type == "double" else pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.RecordBatch] = []
        held_width, search = None, None
        for batch in batches:
            kind = np.asarray(batch["width"]) * 2 + np.asarray(batch["asks"])
            borders = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for first, last in zip(borders, borders[1:]):
                if first == last:
                    continue
                part, (width, asks) = batch.slice(first, last - first), divmod(int(kind[first]), 2)
                if width != held_width:
                    gathered, held_width, search = [], width, None
                if not asks:
                    gathered.append(part)
                    continue
                if search is None and gathered:
                    search, gathered = index(pa.Table.from_batches(gathered)), []
                if search is not None:
                    found = search(np.asarray(part["id"]), part["vector"])
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], names=["query_id", "id", "score"])

    return placed.sortWithinPartitions("width", "asks").mapInArrow(run, f"query_id long, id long, score {score_type}")


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
