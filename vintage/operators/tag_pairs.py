"""Which tags carry the same value when one filing reports both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings

POINT = ["cik", "accession_number", "form", "filed_date", "unit", "period_end"]


def tag_equivalence(
    raw: DataFrame, concept_map: DataFrame, tasks: int, tolerance: float = 0.0001, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per mapped tag and other tag: points where a filing gives both, and how often the values agree.

    A point is one filing, unit and period; its value for a tag is the greatest
    among its rows.  Pairs start from mapped tags, so two unmapped tags never
    meet, and a point that no mapped tag touches is never paired.  Pairs are
    counted per company before they are counted in all.  Rows are dealt to ``tasks``
    tasks, which hold theirs in memory.
    """
    core = raw.filter(
        (F.col("taxonomy") == settings.taxonomy) & F.col("form").isin(*settings.forms) & F.col("value").isNotNull()
    )
    # Inside a struct a missing start equals another one.  A company's filings of one year name the same pairs of
    # tags again and again, so rows are dealt by both, once, and pairs are counted where they meet.
    rows = core.select(*POINT, F.struct("period_start").alias("start"), F.left("filed_date", F.lit(4)).alias("year"), "concept", "value")
    point = [*POINT, "start", "year"]
    values = rows.repartition(tasks, "cik", "year").groupBy(*point, "concept").agg(F.max("value").alias("value"))
    points = values.groupBy(*point).agg(F.collect_list(F.struct("concept", "value")).alias("tags"))
    metrics = concept_map.groupBy("source_concept", "unit").agg(F.min("metric").alias("metric"))
    mapped = points.select("cik", "unit", "tags", F.inline("tags").alias("source_concept", "mapped_value")).join(
        F.broadcast(metrics), ["source_concept", "unit"]
    )
    a, b = F.col("mapped_value"), F.col("value")
    equal = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    pairs = mapped.select("metric", "source_concept", "mapped_value", "unit", "cik", F.inline("tags")).filter(
        F.col("concept") != F.col("source_concept")
    )
    by_company = pairs.groupBy("metric", "source_concept", "concept", "unit", "cik").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(equal).alias("equal_points")
    )
    total = by_company.groupBy("metric", "source_concept", F.col("concept").alias("other_concept"), "unit").agg(
        F.sum("points").alias("points"), F.sum("equal_points").alias("equal_points"), F.count(F.lit(1)).alias("companies")
    )
    others = metrics.select(F.col("source_concept").alias("other_concept"), "unit", F.col("metric").alias("other_metric"))
    return total.join(others, ["other_concept", "unit"], "left").select(
        "metric", "source_concept", "other_concept", "unit", "other_metric", "points", "equal_points", "companies",
        (F.col("equal_points") / F.col("points")).alias("share_equal"),
    )
