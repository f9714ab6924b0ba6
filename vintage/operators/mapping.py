"""Map staged tags to standard metrics and classify each period's grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.functions import date_text, surrogate_key
from vintage.operators.staging import STAGED_COLUMNS, fact_id

FACT = ["cik", "metric", "period_start", "period_end"]

MAPPED_COLUMNS = ["metric_fact_id", *STAGED_COLUMNS, "metric", "concept_priority", "period_grain"]


def metric_fact_id() -> Column:
    """md5 of cik|metric|start or empty|end|accession."""
    return surrogate_key("cik", "metric", date_text("period_start"), date_text("period_end"), "accession_number")


def map_concepts(staged: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Inner join on (concept, unit); adds metric and concept_priority."""
    cmap = (
        concept_map.select(
            F.col("source_concept").alias("concept"),
            "unit",
            "metric",
            F.col("priority").alias("concept_priority"),
        ).distinct()
    )
    return staged.join(F.broadcast(cmap), ["concept", "unit"], "inner")


def classify_period_grain(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """period_grain by first match: instant, quarter, annual (needs ``is_annual``),
    trailing_twelve_months, otherwise year_to_date."""
    q_lo, q_hi = settings.quarter_days
    y_lo, y_hi = settings.year_days
    days = F.col("duration_days")
    grain = (
        F.when(F.col("period_start").isNull(), F.lit("instant"))
        .when(days.between(q_lo, q_hi), F.lit("quarter"))
        .when(days.between(y_lo, y_hi) & F.col("is_annual"), F.lit("annual"))
        .when(days.between(y_lo, y_hi), F.lit("trailing_twelve_months"))
        .otherwise(F.lit("year_to_date"))
    )
    return df.withColumn("period_grain", grain)


def map_facts(
    staged: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS, dealt: bool = False
) -> DataFrame:
    """Mapped facts: one tag per filing and fact, with metric and grain.

    ``is_annual`` (some report of the fact came in a 10-K or its amendment) is
    judged over all joined rows before the priority pick, so a fact confirmed by
    any annual report counts as annual for its whole history.  Both windows key
    on the fact, so one shuffle by company and period end serves them.  ``fact_id``
    is computed again behind it, as hashes are the costliest part of a row to move.
    Rows that are ``dealt`` so already stay where they are.
    """
    joined = map_concepts(staged.drop("fact_id"), concept_map)
    joined = joined if dealt else joined.repartition("cik", "period_end")
    joined = joined.withColumn("fact_id", fact_id())
    # The date leads, as dates sort much faster than texts with a common beginning.
    fact = ["period_end", "cik", "metric", "period_start"]
    annual = F.max(F.col("form").startswith("10-K")).over(Window.partitionBy(*fact))
    pick = Window.partitionBy(*fact, "accession_number").orderBy(
        F.col("concept_priority").asc(), F.col("concept").asc(), F.col("fact_id").asc()
    )
    picked = (
        # In this order both windows share one sort.
        joined.withColumn("_rn", F.row_number().over(pick))
        .withColumn("is_annual", annual)
        .filter("_rn = 1")
        .drop("_rn")
    )
    graded = classify_period_grain(picked, settings).drop("is_annual")
    return graded.select(
        metric_fact_id().alias("metric_fact_id"), *staged.columns, "metric", "concept_priority", "period_grain"
    )
