"""Exact order statistics without buffering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.operators.ranking import global_rank


def exact_median(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """(groups..., median) of the non-null ``value`` per group; the mean of the
    two middle values for an even count.

    Rows are ranked over one global order (groups, value) by range
    partitioning; each group's first rank and size come from a small
    aggregate, and only the one or two middle rows of each group are kept and
    averaged.  No group is ever gathered in one task.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*groups, value)
    order = [F.col(c).asc_nulls_first() for c in groups] + [F.col(value).asc()]
    ranked = global_rank(vals, order, "_r")
    bounds = ranked.groupBy(*groups).agg(
        F.min("_r").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    pos = F.col("_r") - F.col("_start") + 1
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.join(bounds, [*groups], "inner").filter((pos == lo) | (pos == hi))
    return middle.groupBy(*groups).agg(F.avg(value).alias("median"))
