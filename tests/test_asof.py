"""The as-of merge against a search through all known rows, with one very long history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vintage.operators.asof import as_of_merge
from vintage.operators.lookups import as_of_join


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, which adaptive execution would merge."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_merge_as_a_search(spark, many_ranges):
    rng = random.Random(8)
    keys = [("hot", None)] * 30 + [("a", 1), ("a", None), (None, None), ("none", 2), ("z", 0)]
    known = sorted({(*rng.choice(keys), rng.randint(0, 900)) for _ in range(1500)} - {("none", 2, t) for t in range(901)}, key=str)
    asked = [(i, *rng.choice(keys), rng.choice([None, *range(-5, 905)])) for i in range(1500)]
    history = spark.createDataFrame([(*k, f"{i}") for i, k in enumerate(known)], "k string, n int, t int, v string").repartition(3)
    got = as_of_merge(spark.createDataFrame(asked, "id int, k string, n int, at int"), history, ["k", "n"], "at", "t")
    got = {r.id: r.known and (r.known.t, r.known.v) for r in got.collect()}
    for i, k, n, at in asked:
        times = [(t, str(j)) for j, (a, b, t) in enumerate(known) if (a, b) == (k, n) and at is not None and t <= at]
        assert got[i] == max(times, default=None)
    assert len(got) == len(asked)


def test_no_task_holds_a_long_history(spark, many_ranges):
    """A million versions of one fact and its probes spread over all ranges."""
    day = F.date_add(F.lit(dt.date(1000, 1, 1)), F.col("id").cast("int"))
    fact = [F.lit("AAAAAA").alias("ticker"), F.lit("revenue").alias("metric"), F.lit(None).cast("date").alias("period_start"),
            F.lit(dt.date(2020, 12, 31)).alias("period_end")]
    versions = spark.range(1_000_000).select(
        *fact, F.lit("1").alias("cik"), F.col("id").cast("double").alias("value"), F.col("id").cast("int").alias("version_number"),
        day.alias("valid_from"), F.date_add(day, 1).alias("valid_to"), F.lit(False).alias("is_scale_error"),
    )
    probes = spark.range(0, 1_000_000, 50_000).select(F.col("id").alias("probe_id"), *fact, day.alias("as_of_date"))
    merged = as_of_merge(probes, versions, ["ticker", "metric"], "as_of_date", "valid_from").withColumn("task", F.spark_partition_id())
    assert merged.select("task").distinct().count() > 3
    got = as_of_join(probes, versions).select("probe_id", "value").collect()
    assert len(got) == 20 and all(r.value == r.probe_id for r in got)
