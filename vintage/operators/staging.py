"""Staging: filter, re-key, type and de-duplicate raw reported values.

raw rows -> wanted rows (core taxonomy, accepted forms, mapped tags)
         -> re-keyed to the ticker's current registrant
         -> typed (bad rows quarantined with a reason)
         -> one row per filing, tag, unit and period
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.functions import date_text, strict_date, surrogate_key

STAGED_COLUMNS = [
    "fact_id",
    "ticker",
    "cik",
    "filer_cik",
    "entity_name",
    "concept",
    "unit",
    "period_start",
    "period_end",
    "value",
    "accession_number",
    "fiscal_year",
    "fiscal_period",
    "form",
    "filed_date",
    "frame",
    "loaded_at",
    "period_type",
    "duration_days",
    "is_amendment",
]

# Reasons a raw row cannot be typed.
REASONS = "bad_period_start", "bad_period_end", "bad_filed_date", "null_value"


def mapped_pairs(concept_map: DataFrame) -> DataFrame:
    """Distinct (concept, unit) pairs that some metric maps."""
    return concept_map.select(
        F.col("source_concept").alias("concept"), F.col("unit")
    ).distinct()


def filter_wanted_facts(
    raw: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rows of the core taxonomy, accepted forms and a mapped (concept, unit) pair."""
    pairs = mapped_pairs(concept_map)
    return raw.filter(
        (F.col("taxonomy") == settings.taxonomy) & F.col("form").isin(*settings.forms)
    ).join(pairs, ["concept", "unit"], "left_semi")


def current_cik_map(wanted: DataFrame, predecessors: DataFrame) -> DataFrame:
    """(ticker, current_cik): the greatest cik of the ticker's rows whose
    (ticker, cik) pair is not a listed predecessor.  Tickers whose every pair is
    listed have no row here and keep each row's own cik."""
    listed = predecessors.select("ticker", "cik").distinct()
    return (
        wanted.select("ticker", "cik")
        .distinct()
        .join(listed, ["ticker", "cik"], "left_anti")
        .groupBy("ticker")
        .agg(F.max("cik").alias("current_cik"))
    )


def resolve_current_cik(wanted: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Re-key every row to its ticker's current registrant, keeping the registrant
    that really filed as ``filer_cik``.  Predecessor history then joins the
    successor's facts.

    The map has one short row per company, so it is sent to every task instead of
    dealing all values by ticker."""
    current = current_cik_map(wanted, predecessors)
    return (
        wanted.join(F.broadcast(current), "ticker", "left")
        .withColumn("filer_cik", F.col("cik"))
        .withColumn("cik", F.coalesce(F.col("current_cik"), F.col("cik")))
        .drop("current_cik")
    )


def typing_problems(raw: DataFrame) -> Column:
    """Array of the reasons a raw row cannot be typed; empty when it can."""
    checks = [
        (F.col("period_start").isNotNull() & strict_date("period_start").isNull(), REASONS[0]),
        (strict_date("period_end").isNull(), REASONS[1]),
        (strict_date("filed_date").isNull(), REASONS[2]),
        (F.col("value").isNull(), REASONS[3]),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]),
        lambda r: r.isNotNull(),
    )


def invalid_rows(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken typing rule, with ``reason``."""
    return raw.select("*", F.explode(typing_problems(raw)).alias("reason"))


def typable() -> Column:
    """Whether a raw row can be typed: one plain condition, much cheaper than the list of reasons."""
    return (
        (F.col("period_start").isNull() | strict_date("period_start").isNotNull())
        & strict_date("period_end").isNotNull()
        & strict_date("filed_date").isNotNull()
        & F.col("value").isNotNull()
    )


def type_facts(raw: DataFrame) -> DataFrame:
    """Rows that pass typing, with dates cast.  ``taxonomy`` is dropped."""
    return (
        raw.filter(typable())
        .withColumn("period_start", strict_date("period_start"))
        .withColumn("period_end", strict_date("period_end"))
        .withColumn("filed_date", strict_date("filed_date"))
        .drop("taxonomy")
    )


def dedupe_filing_facts(typed: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (cik, concept, unit, period_start, period_end, accession_number);
    rows with ``rejected`` set all stay and displace none.

    Rows are dealt by company and period end, which is coarser than that key: what
    one filing says of one period stays together and compresses well, while a
    company with a large share of all rows still spreads over many tasks.  The result
    stays dealt so, to ``tasks`` tasks if given.

    The smallest frame wins (a missing frame last), then the smallest ticker,
    value, filed date and load time; the remaining columns only make the choice
    deterministic.  Window partitions treat null starts as equal.
    """
    # The date leads, as dates sort much faster than texts with a common beginning.
    key = ["period_end", "cik", "period_start", "concept", "unit", "accession_number"]
    refused = F.col("rejected").isNotNull()
    w = Window.partitionBy(*key).orderBy(
        refused,
        F.col("frame").asc_nulls_last(),
        F.col("ticker").asc_nulls_last(),
        F.col("value").asc_nulls_last(),
        F.col("filed_date").asc_nulls_last(),
        F.col("loaded_at").asc_nulls_last(),
        F.col("form").asc_nulls_last(),
        F.col("filer_cik").asc_nulls_last(),
        F.col("entity_name").asc_nulls_last(),
        F.col("fiscal_year").asc_nulls_last(),
        F.col("fiscal_period").asc_nulls_last(),
    )
    dealt = typed.repartition(*filter(None, [tasks]), "cik", "period_end")
    return dealt.withColumn("_rn", F.row_number().over(w)).filter(refused | (F.col("_rn") == 1)).drop("_rn")


def fact_id() -> Column:
    """md5 of cik|tag|unit|start or empty|end|accession."""
    return surrogate_key(
        "cik", "concept", "unit", date_text("period_start"), date_text("period_end"), "accession_number"
    )


def period_attributes(facts: DataFrame) -> DataFrame:
    """Adds fact_id, period_type, duration_days and is_amendment."""
    return facts.select(
        fact_id().alias("fact_id"),
        *[c for c in facts.columns],
        F.when(F.col("period_start").isNull(), F.lit("instant"))
        .otherwise(F.lit("duration"))
        .alias("period_type"),
        (F.datediff("period_end", "period_start") + 1).cast("bigint").alias("duration_days"),
        F.col("form").endswith("/A").alias("is_amendment"),
    )


def stage_facts(
    raw: DataFrame,
    concept_map: DataFrame,
    predecessors: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tasks: int | None = None,
) -> DataFrame:
    """Staged rows and quarantined ones together, so that one pass writes both.

    Quarantined rows have ``rejected``, the wanted raw row as delivered (with the
    filer's own cik) and the ``reasons`` why it can't be typed; staged rows have
    null there.  :func:`accepted_facts` and :func:`quarantined_facts` tell them apart.

    One shuffle moves the rows, for the de-duplication; they stay dealt by company
    and period end, to ``tasks`` tasks if given.
    """
    wanted = filter_wanted_facts(raw, concept_map, settings)
    resolved = resolve_current_cik(wanted, predecessors)
    delivered = [F.col("filer_cik").alias("cik") if c == "cik" else F.col(c) for c in wanted.columns]
    rejected = F.when(~typable(), F.struct(*delivered, typing_problems(resolved).alias("reasons")))
    marked = resolved.withColumn("rejected", rejected).withColumns(
        {c: strict_date(c) for c in ("period_start", "period_end", "filed_date")}
    )
    return period_attributes(dedupe_filing_facts(marked, tasks)).select(*STAGED_COLUMNS, "rejected")


def accepted_facts(staging: DataFrame) -> DataFrame:
    """The staged rows of :func:`stage_facts`."""
    return staging.filter(F.col("rejected").isNull()).select(*STAGED_COLUMNS)


def quarantined_facts(staging: DataFrame) -> DataFrame:
    """The raw rows that :func:`stage_facts` refused, once per broken rule with ``reason``."""
    refused = staging.filter(F.col("rejected").isNotNull()).select("rejected.*")
    return refused.select("*", F.explode("reasons").alias("reason")).drop("reasons")
