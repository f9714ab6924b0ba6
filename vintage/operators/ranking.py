"""Exact global ranking without funnelling every row through one task.

A window with no partition key sorts all rows in a single task.  Instead the
rows are range-partitioned and sorted by the ranking order; each row's position
inside its partition comes from ``monotonically_increasing_id`` (partition
index in the high bits, row index in the low bits), and a per-partition row
count - one small row per partition - gives each partition its offset.
The sorted rows are stored once, and both the counts and the ranks come from that
copy: sorting twice could draw the partition borders differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.sources.storage import stored

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: 1-based position of each row in ``order``."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = stored(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_mid", F.monotonically_increasing_id()
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
