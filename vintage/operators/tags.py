"""Tag discovery and tag usage: which tags companies report, which of them the
tag map covers, and which it should cover next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators.staging import mapped_pairs


def discover_tags(
    flat: DataFrame,
    concept_map: DataFrame,
    pattern: str,
    since: str = "2020-01-01",
    tickers: list[str] | None = None,
) -> DataFrame:
    """Tags whose name matches ``pattern`` (case ignored), with the latest annual
    value each ticker reported under each tag and unit.

    Per (ticker, concept, unit), among 10-K and 10-K/A rows, the row with the
    greatest period end (then filed date, accession, value) is kept when its
    period ends on or after ``since``.
    """
    rows = flat.filter(F.col("concept").rlike(f"(?i){pattern}"))
    if tickers is not None:
        rows = rows.filter(F.col("ticker").isin(*tickers))
    annual = rows.filter(F.col("form").startswith("10-K"))
    latest = annual.groupBy("ticker", "concept", "unit").agg(
        F.max_by(
            F.struct("period_start", "period_end", "value"),
            F.struct("period_end", "filed_date", "accession_number", "value"),
        ).alias("x")
    )
    kept = latest.filter(F.col("x.period_end") >= F.lit(since))
    metric = (
        concept_map.groupBy(F.col("source_concept").alias("concept")).agg(
            F.min("metric").alias("metric")
        )
    )
    joined = kept.join(metric, "concept", "left")
    ps, pe, value, unit = F.col("x.period_start"), F.col("x.period_end"), F.col("x.value"), F.col("unit")
    period = F.when(ps.isNull(), pe).otherwise(F.concat(F.substring(ps, 1, 7), F.lit(".."), pe))
    scaled = F.when(unit == "USD", value / F.lit(1e9)).otherwise(value / F.lit(1e6))
    suffix = (
        F.when(unit == "USD", F.lit("B")).when(unit == "shares", F.lit("M sh")).otherwise(unit)
    )
    return joined.select(
        "ticker", "concept", "unit", F.coalesce("metric", F.lit("-")).alias("metric"),
        period.alias("period"), value.alias("value"), scaled.alias("scaled_value"),
        suffix.alias("suffix"),
    ).orderBy("ticker", "concept")


def concept_usage(concept_map: DataFrame, staged: DataFrame) -> DataFrame:
    """Per tag-map row: staged reports, companies and filing-date range.
    Unused tags stay with zero counts."""
    usage = staged.groupBy("concept", "unit").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("cik").alias("companies"),
        F.min("filed_date").alias("first_filed"),
        F.max("filed_date").alias("last_filed"),
    )
    cm = concept_map.select("metric", "source_concept", "unit", "priority")
    joined = cm.join(
        usage,
        (cm["source_concept"] == usage["concept"]) & (cm["unit"] == usage["unit"]),
        "left",
    )
    return joined.select(
        cm["metric"], cm["source_concept"], cm["unit"], cm["priority"],
        F.coalesce(usage["reports"], F.lit(0)).alias("reports"),
        F.coalesce(usage["companies"], F.lit(0)).alias("companies"),
        usage["first_filed"], usage["last_filed"],
    )


def unmapped_concept_census(
    raw: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Core-taxonomy tags of accepted forms that no metric maps, ranked by how
    many companies report them.

    Reports are dealt by tag and company before they are counted.  A task that
    counted what it read would hold nearly every company's tags at once."""
    rows = raw.filter(
        (F.col("taxonomy") == settings.taxonomy) & F.col("form").isin(*settings.forms)
    ).join(mapped_pairs(concept_map), ["concept", "unit"], "left_anti")
    dealt = rows.select("concept", "unit", "ticker", "filed_date").repartition("concept", "unit", "ticker")
    by_company = dealt.groupBy("concept", "unit", "ticker").agg(
        F.count(F.lit(1)).alias("reports"), F.max("filed_date").alias("last_filed")
    )
    return (
        by_company.groupBy("concept", "unit")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("ticker").alias("companies"),
            F.max("last_filed").alias("last_filed"),
        )
        .orderBy(F.desc("companies"), F.desc("reports"), F.asc("concept"), F.asc("unit"))
    )
