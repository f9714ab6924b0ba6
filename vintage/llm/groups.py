"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.storage import WorkTables, stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one comparable type.  Union-find
    without a central table: each round points all larger neighbours of a node
    at the smallest one, then all smaller neighbours likewise, until every link
    leads straight to a root.  Rounds grow with the logarithm of the longest path.
    """
    rounds = WorkTables(links.sparkSession)
    links = rounds.write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        after = rounds.write(smaller.distinct())
        roots = after.select("b").distinct()
        if after.join(roots.withColumnRenamed("b", "a"), "a", "left_semi").isEmpty() and (
            after.groupBy("a").count().where("count > 1").isEmpty()
        ):
            groups = stored(after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b")))
            rounds.drop()
            return groups
        links = after
