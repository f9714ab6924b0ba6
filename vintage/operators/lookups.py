"""Point-in-time lookups and panels over the version history and fundamentals.

A version answers for date D when ``valid_from <= D < valid_to`` (an open
``valid_to`` never ends).  Filters on stored tables are plain predicates, so
Spark pushes them into the Parquet scan; the version table is stored sorted by
ticker, metric and valid_from, so a one-company lookup skips most row groups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import COVERAGE_METRICS, DEFAULT_SETTINGS, Settings
from vintage.operators.asof import as_of_merge
from vintage.operators.mapping import metric_fact_id
from vintage.operators.quarters import flow_metrics
from vintage.operators.versions import fact_key

FACT = ["cik", "metric", "period_start", "period_end"]


def known_on(date: Column | dt.date) -> Column:
    """The version is the one known on ``date``."""
    d = F.lit(date) if isinstance(date, dt.date) else date
    return (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))


def as_of_lookup(
    versions: DataFrame, ticker: str, date: dt.date, grain: str = "annual"
) -> DataFrame:
    """Versions of one company's facts of ``grain`` known on ``date``, scale
    errors included with their flag; by metric, then period end descending."""
    return (
        versions.filter((F.col("ticker") == ticker) & (F.col("period_grain") == grain))
        .filter(known_on(date))
        .select("ticker", "metric", "period_end", "value", "version_number", "valid_from",
                "valid_to", "is_scale_error")
        .orderBy(F.asc("metric"), F.desc("period_end"))
    )


def as_of_lookup_all_filers(
    versions: DataFrame, date: dt.date, grain: str = "annual"
) -> DataFrame:
    """Every company's facts of ``grain`` as known on ``date``."""
    return (
        versions.filter(F.col("period_grain") == grain)
        .filter(known_on(date))
        .select("ticker", "cik", "metric", "period_start", "period_end", "value",
                "version_number", "valid_from", "valid_to", "is_scale_error")
    )


def as_of_join(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """For each probe (ticker, metric, period, as_of_date) the version known on
    its date, or nulls.  Every probe is kept; when versions of several
    registrants match, the greatest cik wins.

    Only versions of facts that some probe names take part.  A probe is asked once
    for each registrant with its fact, and merges with the versions in order of
    time, so a fact with a long history isn't matched version by version.
    """
    named = ["ticker", "metric", "period_start", "period_end"]
    fact = [*named, "cik"]
    question = ["probe_id", *named, "as_of_date"]

    def same(left: str, right: str) -> Column:
        return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in named])

    history = versions.select(*fact, "value", "version_number", "valid_from", "valid_to", "is_scale_error")
    history = history.alias("h").join(probes.select(*named).distinct().alias("p"), same("h", "p"), "left_semi")
    asked = probes.select(*question).alias("p").join(history.select(*fact).distinct().alias("f"), same("p", "f"), "left")
    asked = asked.select(*[f"p.{c}" for c in question], "f.cik")
    merged = as_of_merge(asked, history, fact, "as_of_date", "valid_from", "v")
    known = F.col("v.valid_to").isNull() | (F.col("as_of_date") < F.col("v.valid_to"))
    answer = F.max_by("v", F.when(F.col("v").isNotNull() & known, F.col("cik")))
    return merged.groupBy(*question).agg(answer.alias("v")).select(
        *question, "v.value", "v.version_number", "v.valid_from", "v.is_scale_error"
    )


def fact_timeline(mapped: DataFrame, versions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every report of a fact with the value known on its filing date and on the day after.

    ``replaced_same_day`` marks reports that another one of the same date with a
    greater accession number outranks.  ``opened_version`` says whether what was
    known changed with the filing date.

    Reports and versions move once, dealt as when versions are built, and hash keys
    are computed where the rows arrive.
    """
    reports = mapped.select(
        "ticker", *FACT, "filed_date", "accession_number", "form", "concept", F.col("value").alias("reported_value"),
        F.date_add("filed_date", settings.knowledge_lag_days).alias("_day"), F.lit(True).alias("_report"),
    )
    version = F.struct("version_number", "value", "previous_version_value", "is_scale_error", "valid_from")
    history = versions.select(*FACT, F.col("valid_from").alias("_day"), F.lit(False).alias("_report"), version.alias("_version"))
    together = reports.unionByName(history, allowMissingColumns=True).repartition("cik", "period_end")
    # The date leads, as dates sort much faster than texts with a common beginning; one sort serves both windows.
    fact = ["period_end", "cik", "metric", "period_start"]
    known = F.last("_version", ignorenulls=True).over(Window.partitionBy(*fact).orderBy("_day", "_report"))
    same_day = Window.partitionBy(*fact, "_day")
    merged = together.withColumn("v", known).withColumn(
        "replaced_same_day", F.max("accession_number").over(same_day) > F.col("accession_number")
    ).filter("_report")
    # A version that was not known yet on the filing date followed the one before it.
    new = F.col("v.valid_from") > F.col("filed_date")
    before = F.when(~new, F.col("v.version_number")).when(F.col("v.version_number") > 1, F.col("v.version_number") - 1)
    return merged.select(
        metric_fact_id().alias("metric_fact_id"), fact_key().alias("fact_key"), "ticker", *FACT, "filed_date", "accession_number", "form", "concept",
        "reported_value", "replaced_same_day",
        before.alias("version_before"),
        F.when(new, F.col("v.previous_version_value")).otherwise(F.col("v.value")).alias("value_before"),
        F.col("v.version_number").alias("version_after"),
        F.col("v.value").alias("value_after"),
        F.col("v.is_scale_error").alias("is_scale_error"),
        new.alias("opened_version"),
    )


def known_value_changes(versions: DataFrame, d1: dt.date, d2: dt.date) -> DataFrame:
    """Facts whose known value differs between D1 and D2, or that became known."""
    k1, k2 = known_on(d1), known_on(d2)
    relevant = versions.filter(k1 | k2)
    g = relevant.groupBy(*FACT).agg(
        F.max("ticker").alias("ticker"),
        F.max(F.when(k1, F.col("value"))).alias("value_d1"),
        F.max(F.when(k2, F.col("value"))).alias("value_d2"),
    )
    v1, v2 = F.col("value_d1"), F.col("value_d2")
    return g.filter(v2.isNotNull() & (v1.isNull() | (v1 != v2))).select(
        "ticker", *FACT, "value_d1", "value_d2",
        F.when(v1.isNull(), F.lit("new")).otherwise(F.lit("revised")).alias("change"),
    )


def current_quarterly_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Latest known quarterly values, fourth quarters filled by derivation."""
    return fundamentals.filter((F.col("period_grain") == "quarter") & F.col("is_current")).select(
        "ticker", "cik", "metric", "period_start", "period_end", "value", "valid_from",
        "is_derived",
    )


def _latest_year(fundamentals: DataFrame) -> DataFrame:
    """(cik, fiscal_year_end): greatest period end of current annual rows."""
    return (
        fundamentals.filter((F.col("period_grain") == "annual") & F.col("is_current"))
        .groupBy("cik")
        .agg(F.max("period_end").alias("fiscal_year_end"))
    )


def _current_in_latest_year(fundamentals: DataFrame) -> DataFrame:
    latest = _latest_year(fundamentals)
    cur = fundamentals.filter(
        F.col("is_current") & F.col("period_grain").isin("annual", "instant")
    )
    return cur.join(
        latest,
        (cur["cik"] == latest["cik"]) & (cur["period_end"] == latest["fiscal_year_end"]),
        "inner",
    ).select(cur["ticker"], cur["cik"], cur["metric"], cur["value"], latest["fiscal_year_end"])


def latest_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Currently known value of every metric for each company's latest fiscal year."""
    rows = _current_in_latest_year(fundamentals)
    return rows.groupBy("cik", "metric").agg(
        F.max("ticker").alias("ticker"),
        F.max("fiscal_year_end").alias("fiscal_year_end"),
        F.max("value").alias("value"),
    ).select("cik", "ticker", "fiscal_year_end", "metric", "value")


def fiscal_year_ends(fundamentals: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each company's fiscal year ends and the gap to the previous one."""
    lo, hi = settings.consecutive_year_days
    ends = (
        fundamentals.filter((F.col("period_grain") == "annual") & ~F.col("is_scale_error"))
        .groupBy("cik", F.col("period_end").alias("fiscal_year_end"))
        .agg(F.max("ticker").alias("ticker"))
    )
    w = Window.partitionBy("cik").orderBy("fiscal_year_end")
    gap = F.datediff(F.col("fiscal_year_end"), F.lag("fiscal_year_end").over(w))
    with_gap = ends.withColumn("days_since_previous", gap.cast("int"))
    return with_gap.select(
        "cik", "ticker", "fiscal_year_end", "days_since_previous",
        F.coalesce(F.col("days_since_previous").between(lo, hi), F.lit(False)).alias(
            "consecutive"
        ),
    )


def q4_coverage(
    fundamentals: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per company, USD flow metric and fiscal year end: is the fourth quarter
    reported, derived, or missing?"""
    q_lo, q_hi = settings.quarter_days
    flows = fundamentals.join(
        (flow_metrics(concept_map)), "metric", "left_semi"
    )
    annual = flows.filter(F.col("period_grain") == "annual")
    years = annual.groupBy("cik", "metric", F.col("period_end").alias("fiscal_year_end")).agg(
        F.max("ticker").alias("ticker")
    )
    days = F.datediff("period_end", "period_start") + 1
    quarters = flows.filter(F.col("period_grain") == "quarter").groupBy(
        "cik", "metric", F.col("period_end").alias("fiscal_year_end")
    ).agg(
        F.max((~F.col("is_derived") & days.between(q_lo, q_hi)).cast("int")).alias("_reported"),
        F.max(F.col("is_derived").cast("int")).alias("_derived"),
    )
    joined = years.join(quarters, ["cik", "metric", "fiscal_year_end"], "left")
    status = (
        F.when(F.col("_reported") == 1, F.lit("reported"))
        .when(F.col("_derived") == 1, F.lit("derived"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("ticker", "cik", "metric", "fiscal_year_end", status.alias("status"))


def coverage_by_company(
    fundamentals: DataFrame, companies: DataFrame, metrics: tuple[str, ...] = COVERAGE_METRICS
) -> DataFrame:
    """'ok' / 'MISSING' per core metric in each company's latest current fiscal
    year (that of the company's registrant); companies without annual data are
    kept, all 'MISSING'."""
    latest = _latest_year(fundamentals)
    base = companies.select("ticker", "cik").join(latest, "cik", "left")
    cur = fundamentals.filter(
        F.col("is_current") & F.col("period_grain").isin("annual", "instant")
    ).select("ticker", F.col("period_end").alias("fiscal_year_end"), "metric").distinct()
    have = cur.join(base.select("ticker", "fiscal_year_end"), ["ticker", "fiscal_year_end"],
                    "left_semi").groupBy("ticker").agg(
        *[F.max((F.col("metric") == m).cast("int")).alias(f"_{m}") for m in metrics]
    )
    return base.join(have, "ticker", "left").select(
        "ticker", "fiscal_year_end",
        *[
            F.when(F.col(f"_{m}") == 1, F.lit("ok")).otherwise(F.lit("MISSING")).alias(m)
            for m in metrics
        ],
    ).orderBy("ticker")


def commercial_paper_check(fundamentals: DataFrame) -> DataFrame:
    """How each company reports commercial paper against short-term borrowings
    on its current balance sheets (every balance-sheet date)."""
    cur = fundamentals.filter(
        F.col("is_current")
        & (F.col("period_grain") == "instant")
        & F.col("metric").isin("short_term_borrowings", "commercial_paper")
    )
    bal = cur.groupBy("ticker", "period_end").agg(
        F.max(F.when(F.col("metric") == "short_term_borrowings", F.col("value"))).alias("stb"),
        F.max(F.when(F.col("metric") == "commercial_paper", F.col("value"))).alias("cp"),
    )
    pattern = (
        F.when(F.col("cp").isNull(), F.lit("borrowings only"))
        .when(F.col("stb").isNull(), F.lit("commercial paper only"))
        .when(F.col("cp") > F.col("stb"), F.lit("both: paper exceeds borrowings (likely reclassified)"))
        .otherwise(F.lit("both: paper within borrowings"))
    )
    return (
        bal.groupBy("ticker", pattern.alias("pattern"))
        .agg(
            F.count(F.lit(1)).alias("balance_sheets"),
            F.min("period_end").alias("first_period"),
            F.max("period_end").alias("last_period"),
        )
        .orderBy("ticker", "pattern")
    )


def replay_known_values(
    probes: DataFrame, mapped: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Expected probe answers replayed from the reports themselves.

    For each probe, the reports of its fact filed before the probe date are
    collapsed to one per filing day (greatest accession), a run starts at every
    report that moves beyond the tolerance from the one before, and the answer
    is the value that opened the last run.  When several registrants answer,
    the greatest cik wins.  Version numbering only looks backwards, so this
    must equal the version known on the date; it is computed without the
    version table, as an independent check of it.
    """
    fact = ["cik", "metric", "period_start", "period_end"]
    with_ticker = mapped.withColumn("fact_ticker", F.max("ticker").over(Window.partitionBy(*fact)))
    reports = latest_per_day(with_ticker)
    p = probes.alias("p")
    r = reports.alias("r")
    cond = (
        (F.col("p.ticker") == F.col("r.fact_ticker"))
        & (F.col("p.metric") == F.col("r.metric"))
        & (F.col("p.period_end") == F.col("r.period_end"))
        & F.col("p.period_start").eqNullSafe(F.col("r.period_start"))
        & (F.date_add(F.col("r.filed_date"), settings.knowledge_lag_days) <= F.col("p.as_of_date"))
    )
    seen = p.join(r, cond, "left").select(
        F.col("p.probe_id").alias("probe_id"), F.col("r.cik").alias("cik"),
        F.col("r.filed_date").alias("filed_date"), F.col("r.value").alias("value"),
    )
    w = Window.partitionBy("probe_id", "cik").orderBy("filed_date")
    seen = seen.withColumn("_prev", F.lag("value").over(w))
    prev = F.col("_prev")
    scale = F.greatest(F.abs(F.col("value")), F.abs(prev))
    opens = prev.isNull() | ((scale != 0) & (F.abs(F.col("value") - prev) > F.lit(settings.restatement_tolerance) * scale))
    runs = seen.withColumn("_opens", F.when(F.col("cik").isNotNull(), opens))
    starts = runs.filter(F.col("_opens") | F.col("cik").isNull())
    answer = starts.groupBy("probe_id").agg(
        F.max_by(F.col("value"), F.struct(F.col("cik"), F.col("filed_date"))).alias("value")
    )
    return answer


def latest_per_day(mapped: DataFrame) -> DataFrame:
    """One report per fact and filing day: the greatest accession number."""
    w = Window.partitionBy("cik", "metric", "period_start", "period_end", "filed_date").orderBy(
        F.col("accession_number").desc()
    )
    return mapped.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
