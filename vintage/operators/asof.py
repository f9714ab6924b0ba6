"""As-of merge: each question meets the last row known at its time.

Questions and known rows are sorted together by key and time, and the last known
row is carried along.  Rows are dealt to tasks in ranges of that order, so the
history of one key may span any number of tasks; only the row carried across
each border between ranges passes from one to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintage.sources.storage import stored


def as_of_merge(
    asked: DataFrame, known: DataFrame, keys: Sequence[str], at: str, since: str, name: str = "known"
) -> DataFrame:
    """``asked`` with the struct ``name``: the row of ``known`` with equal ``keys``
    and the latest ``since`` that is not after ``at``, or null.

    Null keys are equal.  ``since`` must not repeat within a key.  No key's rows
    ever gather in one task, however many questions or known rows it has.
    """
    row, found = F.struct(*[F.col(f"`{c}`") for c in asked.columns]), F.struct(*[F.col(f"`{c}`") for c in known.columns])
    questions = asked.select(*keys, F.col(at).alias("_time"), F.lit(1).alias("_asks"), row.alias("_row"))
    answers = known.select(*keys, F.col(since).alias("_time"), F.lit(0).alias("_asks"), found.alias("_found"))
    together = questions.unionByName(answers, allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in (*keys, "_time", "_asks")]
    # Stored once: the ranges and what is carried between them must fit together.
    ranges = stored(together.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))

    carried = _carried(ranges, keys, order)
    local = Window.partitionBy("_range", *keys).orderBy("_time", "_asks")
    merged = ranges.withColumn("_last", F.last("_found", ignorenulls=True).over(local)).where("_asks = 1")
    same = F.col("_range") == F.col("_into")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_key.{key}"))
    # One row for each range, so its size is bounded by the number of partitions.
    merged = merged.join(F.broadcast(carried), same, "left")
    return merged.select("_row.*", F.coalesce("_last", "_carried").alias(name))


def _carried(ranges: DataFrame, keys: Sequence[str], order: list) -> DataFrame:
    """For each range whose first key began in an earlier one: that key and its last known row before."""
    key = F.struct(*keys)
    place = F.struct("_time", "_asks")
    ends = ranges.groupBy("_range").agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_key"),
        F.max_by("_found", F.when(F.col("_found").isNotNull(), F.struct(key, place))).alias("_latest"),
    )
    # The latest known row of a range belongs to its last key, or else that key has none there.
    latest = F.when(F.struct(*[F.col(f"_latest.{k}") for k in keys]).eqNullSafe(F.col("_key")), F.col("_latest"))
    so_far = Window.partitionBy("_key").orderBy("_range")
    ends = ends.withColumn("_carried", F.last(latest, ignorenulls=True).over(so_far))
    before = Window.orderBy("_range")  # as many rows as there are ranges
    steps = ends.select(
        F.col("_range").alias("_into"), "_first", F.lag("_key").over(before).alias("_key"), F.lag("_carried").over(before).alias("_carried")
    )
    return steps.where(F.col("_first").eqNullSafe(F.col("_key")) & F.col("_carried").isNotNull()).drop("_first")
