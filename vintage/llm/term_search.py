"""Exact top-k search by inner product over integer term weights (MaxScore).

A vector's positions are terms and its values their weights.  For each query the
terms are ordered by the most that they can add to a score.  The terms at the end
that together cannot lift a candidate past the current k-th score are not
essential: only the others are traversed for all candidates, and the rest is
looked up while a candidate can still get in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.vectors import SHARD_ROWS, Search, best_per_query, matrix, search_in_shards

#: Non-essential terms that are looked up between two checks of the bound.
PROBED_TOGETHER = 4
FIRST_SCORED = 256
#: Sums of whole numbers up to here are exact in double precision, which is faster.
EXACT_BELOW = 2.0**53


def max_score(
    query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that reach the k-th best score, ties included.

    ``postings`` has a row of weights for each term; ``low`` and ``high`` are the
    least and greatest weight in each row.  ``allowed`` lists the candidates.
    """
    most = np.maximum(query * low, query * high)
    first = allowed[:FIRST_SCORED]
    sample = query @ postings[:, first]
    none = -np.inf if sample.dtype.kind == "f" else np.iinfo(sample.dtype).min
    least = np.partition(sample, len(sample) - k)[len(sample) - k] if len(sample) >= k else none

    terms = np.argsort(-(most - np.minimum(query * low, query * high)), kind="stable")
    rest = np.append(np.cumsum(most[terms][::-1])[::-1], most.dtype.type(0))
    essential = int(np.argmax(rest < max(least, 0))) if (rest < max(least, 0)).any() else len(terms)
    scores = (query[terms[:essential]] @ postings[terms[:essential]])[allowed]
    alive = scores + rest[essential] >= least
    candidates, scores = allowed[alive], scores[alive]
    for at in range(essential, len(terms), PROBED_TOGETHER):
        probed = terms[at : at + PROBED_TOGETHER]
        scores = scores + query[probed] @ postings[np.ix_(probed, candidates)]
        alive = scores + rest[min(at + PROBED_TOGETHER, len(terms))] >= least
        candidates, scores = candidates[alive], scores[alive]
    if len(scores) > k:
        alive = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        candidates, scores = candidates[alive], scores[alive]
    return candidates, scores


def _index_shard(k: int):
    """Task code: postings of one shard, and the search that batches of queries run on them."""

    def index(held: pa.Table) -> Search:
        ids = np.asarray(held["id"])
        ids_order = np.argsort(ids, kind="stable")
        ids = ids[ids_order]
        whole = np.ascontiguousarray(matrix(held["vector"], "i8")[ids_order].T)
        whole_range = whole.min(axis=1), whole.max(axis=1)
        fast = whole.astype("f8")
        fast_range = fast.min(axis=1), fast.max(axis=1)
        largest = np.maximum(np.abs(fast_range[0]), np.abs(fast_range[1]))
        everyone = np.arange(len(ids))

        def search(query_ids: np.ndarray, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            out = [(np.zeros(0, np.int64),) * 3]
            for query_id, query in zip(query_ids.tolist(), matrix(vectors, "i8")):
                own = np.searchsorted(ids, [query_id, query_id + 1])
                allowed = np.delete(everyone, slice(*own)) if own[0] < own[1] else everyone
                if not len(allowed):
                    continue
                if np.abs(query.astype("f8")) @ largest < EXACT_BELOW:
                    found, scores = max_score(query.astype("f8"), fast, *fast_range, allowed, k)
                else:
                    found, scores = max_score(query, whole, *whole_range, allowed, k)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[found[best]], scores[best].astype(np.int64)))
            return tuple(np.concatenate(c) for c in zip(*out))

        return search

    return index


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Both inputs have ``id`` (long) and ``vector`` (array of longs); sums of the
    products' sizes must fit a long.  A candidate with the query's own id is left
    out.  Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties to the
    smaller id; fewer rows where there are fewer candidates.  A candidate id that
    occurs in several rows takes a rank for each of them.
    """
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    sharded = candidates.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return best_per_query(search_in_shards(queries, sharded, shards, _index_shard(k), "long"), k)
