"""Restatement audits over the raw report log and over the version history.

Two views by design: audits of *reports* (every mapped report against the one
before it, exact equality, rounding noise included) and audits of *versions*
(the collapsed history, where changes within tolerance are not restatements).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions import round_half_away, safe_divide
from vintage.operators.ranking import global_rank
from vintage.operators.stats import exact_median

FACT = ["cik", "metric", "period_start", "period_end"]


# ---------------------------------------------------------------------------
# Report log
# ---------------------------------------------------------------------------


def report_revisions(mapped: DataFrame, dealt: bool = False) -> DataFrame:
    """Every mapped report with the value reported before it for the same fact
    (by filing date, then accession).  No tolerance, no same-day collapse.

    Reports that are ``dealt`` by company and period end already stay where they are."""
    w = Window.partitionBy(*FACT).orderBy("filed_date", "accession_number")
    prev = F.lag("value").over(w)
    out = (mapped if dealt else mapped.repartition("cik", "period_end")).select(
        "metric_fact_id", "ticker", "cik", "metric", "period_start", "period_end",
        "filed_date", "accession_number", "form", "value", prev.alias("previous_value"),
    )
    return out.withColumn(
        "is_changed",
        F.col("previous_value").isNotNull() & (F.col("previous_value") != F.col("value")),
    )


def restatement_summary(revisions: DataFrame) -> DataFrame:
    """Headline counts: all reports, first reports, unchanged re-reports, changes."""
    p, v = F.col("previous_value"), F.col("value")
    return revisions.agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.count_if(p.isNull()).alias("first_reports"),
        F.count_if(p == v).alias("unchanged_rereports"),
        F.count_if(p != v).alias("changed_values"),
    )


def restatements_by_metric(revisions: DataFrame) -> DataFrame:
    """Per metric: changed reports and distinct tickers they touched."""
    changed = F.col("previous_value") != F.col("value")
    return (
        revisions.groupBy("metric")
        .agg(
            F.count_if(changed).alias("changed_values"),
            F.count_distinct(F.when(changed, F.col("ticker"))).alias("companies_affected"),
        )
        .orderBy(F.desc("changed_values"), F.asc("metric"))
    )


def restatements_by_metric_approx(revisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`restatements_by_metric` with a HyperLogLog++ estimate of the
    companies affected, whose state is a few kilobytes however many there are."""
    changed = F.col("previous_value") != F.col("value")
    return revisions.groupBy("metric").agg(
        F.count_if(changed).alias("changed_values"),
        F.approx_count_distinct(F.when(changed, F.col("ticker")), rsd)
        .cast("double")
        .alias("companies_affected_estimate"),
    )


def _revision_label(prev: Column, value: Column) -> Column:
    """'120.0M -> 114.0M (-5.0%)'; null when the previous value is zero."""
    p = round_half_away(prev / F.lit(1e6), 1)
    v = round_half_away(value / F.lit(1e6), 1)
    s = round_half_away(F.lit(100.0) * (value - prev) / F.abs(prev), 1)
    return F.when(
        prev != 0, F.format_string("%.1fM -> %.1fM (%+.1f%%)", p + F.lit(0.0), v + F.lit(0.0), s + F.lit(0.0))
    )


def largest_restatements(revisions: DataFrame, k: int | None = None) -> DataFrame:
    """Changed reports ranked by relative size of the change, largest first,
    with a readable before-and-after label.  ``k`` keeps the top k.

    Without ``k`` every changed report is ranked by a distributed global rank.
    With ``k`` Spark's top-k runs instead: each task keeps its k best rows and
    one task merges them, so only k rows per task move and the final numbering
    covers k rows.
    """
    changed = revisions.filter(F.col("previous_value") != F.col("value"))
    prev, value = F.col("previous_value"), F.col("value")
    keyed = changed.withColumn("_score", F.when(prev != 0, F.abs(value - prev) / F.abs(prev)))
    order = [
        F.col("_score").desc_nulls_last(), F.col("cik").asc(), F.col("metric").asc(),
        F.col("period_start").asc_nulls_first(), F.col("period_end").asc(),
        F.col("filed_date").asc(), F.col("accession_number").asc(),
    ]
    out_cols = ["rank", "ticker", "metric", "period_end", "filed_date", "form",
                _revision_label(prev, value).alias("revision")]
    if k is None:
        return global_rank(keyed, order).select(*out_cols)
    top = keyed.orderBy(*order).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")
    ).select(*out_cols)


def amendment_impact(revisions: DataFrame) -> DataFrame:
    """Per amended filing: values carried, values changed and the mean relative
    change of the changed ones."""
    amended = revisions.filter(F.col("form").endswith("/A"))
    prev, value = F.col("previous_value"), F.col("value")
    rel = F.when(F.col("is_changed") & (prev != 0), F.abs(value - prev) / F.abs(prev))
    return amended.groupBy("cik", "accession_number", "form", "filed_date").agg(
        F.max("ticker").alias("ticker"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if("is_changed").alias("changed"),
        F.avg(rel).alias("mean_rel_change"),
    ).select("ticker", "cik", "accession_number", "form", "filed_date", "reports", "changed",
             "mean_rel_change")


# ---------------------------------------------------------------------------
# Version history
# ---------------------------------------------------------------------------


_COUNTED = {"restatements": "is_restatement", "tag_switches": "is_tag_switch", "scale_errors": "is_scale_error"}


def _by_fact(versions: DataFrame, key: str, *more: Column) -> DataFrame:
    """One row per fact with its number of restatements, tag switches and scale errors.

    Every later count of facts is then a plain sum, which combines before it shuffles.
    """
    return versions.groupBy(key, "fact_key").agg(*[F.count_if(flag).alias(name) for name, flag in _COUNTED.items()], *more)


def _fact_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("restatements") > 0).alias("facts_ever_restated"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTED],
    ]


def version_summary(versions: DataFrame) -> DataFrame:
    """Per metric and in total (metric null, first): facts, facts ever restated
    and their share, restatements, tag switches and scale errors.  The total row
    is present even for an empty history."""
    facts = _by_fact(versions, "metric")
    per_metric = facts.groupBy("metric").agg(*_fact_counts())
    total = facts.agg(*_fact_counts()).select(F.lit(None).cast("string").alias("metric"), "*")
    both = total.unionByName(per_metric)
    pct = F.when(
        F.col("facts") > 0,
        round_half_away(F.lit(100.0) * F.col("facts_ever_restated") / F.col("facts"), 2),
    )
    return both.select(
        "metric", "facts", "facts_ever_restated", pct.alias("pct_facts_restated"),
        "restatements", "tag_switches", "scale_errors",
    ).orderBy(F.col("metric").asc_nulls_first())


def concept_switches(versions: DataFrame, exact: bool = True) -> DataFrame:
    """Per metric, over restatements: count, tag switches and their share, and
    the median absolute percentage change with and without a tag switch.

    Exact medians come from a distributed rank (:func:`exact_median`);
    ``exact=False`` gives ``percentile_approx`` estimates with bounded memory,
    unrounded.
    """
    r = versions.filter(F.col("is_restatement"))
    change = F.abs(F.col("change_vs_previous_pct")) * F.lit(100.0)
    sw = F.col("is_tag_switch")
    counts = [F.count(F.lit(1)).alias("restatements"), F.count_if(sw).alias("tag_switches")]
    if exact:
        medians = exact_median(
            r.select("metric", sw.alias("sw"), change.alias("change")), ["metric", "sw"], "change"
        ).groupBy("metric").agg(
            F.max(F.when(F.col("sw"), F.col("median"))).alias("_m_sw"),
            F.max(F.when(~F.col("sw"), F.col("median"))).alias("_m_same"),
        )
        grouped = r.groupBy("metric").agg(*counts).join(medians, "metric", "left").select(
            "metric", "restatements", "tag_switches",
            round_half_away("_m_sw", 2).alias("median_pct_change_tag_switch"),
            round_half_away("_m_same", 2).alias("median_pct_change_same_tag"),
        )
    else:
        grouped = r.groupBy("metric").agg(
            *counts,
            F.percentile_approx(F.when(sw, change), 0.5, 10000).cast("double").alias(
                "median_pct_change_tag_switch"
            ),
            F.percentile_approx(F.when(~sw, change), 0.5, 10000).cast("double").alias(
                "median_pct_change_same_tag"
            ),
        )
    if not exact:
        return grouped.select(
            "metric", "restatements", "tag_switches", "median_pct_change_tag_switch",
            "median_pct_change_same_tag",
        )
    pct = round_half_away(F.lit(100.0) * F.col("tag_switches") / F.col("restatements"), 1)
    return grouped.select(
        "metric", "restatements", "tag_switches", pct.alias("pct_tag_switches"),
        "median_pct_change_tag_switch", "median_pct_change_same_tag",
    ).orderBy(F.desc("tag_switches"), F.desc("restatements"), F.asc("metric"))


def flag_scale_corrections(versions: DataFrame) -> DataFrame:
    """Adds replaces_scale_error: the previous version of the fact was a scale error."""
    w = Window.partitionBy("fact_key").orderBy("version_number")
    return versions.withColumn(
        "replaces_scale_error", F.lag("is_scale_error", 1, False).over(w)
    )


def restatement_breakdown(versions: DataFrame) -> DataFrame:
    """Per metric: facts, facts restated and their share, genuine revisions, tag
    switches and scale-error corrections (a version may be both of the last)."""
    flagged = flag_scale_corrections(versions)
    rs, sw, corr = F.col("is_restatement"), F.col("is_tag_switch"), F.col("replaces_scale_error")
    grouped = flagged.groupBy("metric").agg(
        F.count_distinct("fact_key").alias("facts"),
        F.count_distinct(F.when(rs, F.col("fact_key"))).alias("facts_restated"),
        F.count_if(rs & ~sw & ~corr).alias("genuine_revisions"),
        F.count_if(rs & sw).alias("tag_switches"),
        F.count_if(rs & corr).alias("scale_error_corrections"),
    )
    share = round_half_away(safe_divide("facts_restated", "facts"), 4)
    return grouped.select(
        "metric", "facts", "facts_restated", share.alias("share_restated"),
        "genuine_revisions", "tag_switches", "scale_error_corrections",
    )


def company_restatement_rates(versions: DataFrame) -> DataFrame:
    """Per registrant: facts, facts restated and their share, restatements, tag
    switches and scale errors.  Predecessor history counts under the successor."""
    grouped = _by_fact(versions, "cik", F.max("ticker").alias("ticker")).groupBy("cik").agg(F.max("ticker").alias("ticker"), *_fact_counts())
    return grouped.select(
        "ticker", "cik", "facts", F.col("facts_ever_restated").alias("facts_restated"),
        safe_divide("facts_ever_restated", "facts").alias("share_restated"),
        "restatements", "tag_switches", "scale_errors",
    )


def restatements_by_filing_month(versions: DataFrame) -> DataFrame:
    """Monthly series of restatements by the month they became public."""
    r = versions.filter(F.col("is_restatement"))
    return r.groupBy(F.trunc("first_filed_date", "month").alias("filing_month")).agg(
        F.count(F.lit(1)).alias("restatements"),
        F.count_if("is_tag_switch").alias("tag_switches"),
        F.count_distinct("cik").alias("companies"),
        F.count_distinct("fact_key").alias("facts"),
    )


def _current_values(versions: DataFrame) -> DataFrame:
    return versions.filter("is_current").select(
        "fact_key", F.col("value").alias("current_value")
    )


def scale_error_log(versions: DataFrame) -> DataFrame:
    """Superseded versions judged scale errors, with the power of ten between
    them and the current value (positive when the old value was too small)."""
    errs = versions.filter("is_scale_error").join(_current_values(versions), "fact_key", "left")
    ratio = F.log10(F.abs(F.col("current_value")) / F.abs(F.col("value")))
    power = (F.lit(3) * F.round(ratio / 3)).cast("int")
    return errs.select(
        "version_id", "ticker", "metric", "period_start", "period_end", "version_number",
        "value", "current_value", power.alias("power"), "first_filed_date",
    )


def suspect_current_values(versions: DataFrame, distance: float = 0.5) -> DataFrame:
    """Current values off by a power of 1,000 from the usual size of their series, not corrected yet.

    A series is one company's metric and period grain; its usual size is the median
    magnitude of its current values other than 0.  ``power_of_ten`` is the nearest
    multiple of 3 to the logarithm of the ratio, which must lie within ``distance`` of it.
    A series has one value for each period, few enough for one task.
    """
    series = Window.partitionBy("cik", "metric", "period_grain")
    current = versions.filter(
        F.col("is_current") & (F.col("value") != 0) & F.col("period_grain").isin("annual", "quarter", "instant")
    )
    sized = current.withColumn("typical_value", F.median(F.abs("value")).over(series)).withColumn(
        "series_values", F.count(F.lit(1)).over(series)
    )
    ratio = F.log10(F.abs("value") / F.col("typical_value"))
    power = (3 * F.round(ratio / 3)).cast("int")
    found = sized.withColumn("power_of_ten", power).filter(
        (F.col("power_of_ten") != 0) & (F.abs(ratio - F.col("power_of_ten")) < distance)
    )
    return found.select(
        "version_id", "ticker", "cik", "metric", "period_grain", "period_start", "period_end", "accession_number", "value",
        "typical_value", "power_of_ten", (F.col("value") / F.pow(F.lit(10.0), "power_of_ten")).alias("suggested_value"),
        "series_values",
    )


def tag_switch_log(versions: DataFrame) -> DataFrame:
    """Restatements that came with a change of tag."""
    return versions.filter("is_tag_switch").select(
        "version_id", "ticker", "metric", "period_start", "period_end",
        "previous_version_concept", "concept", "previous_version_value", "value",
        "change_vs_previous_pct", "first_filed_date",
    )


def first_vs_final_values(versions: DataFrame) -> DataFrame:
    """Per fact: first published value against the value known today."""
    first = F.min_by(F.struct("value", "valid_from"), "version_number")
    final = F.max_by(F.struct("value", "valid_from"), "version_number")
    g = versions.groupBy(*FACT).agg(
        F.max("ticker").alias("ticker"),
        F.max("period_grain").alias("period_grain"),
        first.alias("_first"),
        final.alias("_final"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    fv, lv = F.col("_first.value"), F.col("_final.value")
    return g.select(
        "ticker", "cik", "metric", "period_grain", "period_start", "period_end",
        fv.alias("first_value"), lv.alias("final_value"), "versions",
        F.col("_first.valid_from").alias("first_known"),
        F.col("_final.valid_from").alias("final_known"),
        (lv != fv).alias("changed"),
        F.when(fv != 0, (lv - fv) / F.abs(fv)).alias("rel_change"),
    )


def restatement_lag(versions: DataFrame) -> DataFrame:
    """Per metric: how many days after the period end restatements became
    public (first filing of the new version): count, exact median, maximum."""
    r = versions.filter("is_restatement").select(
        "metric",
        F.datediff("first_filed_date", "period_end").cast("double").alias("days"),
    )
    stats = r.groupBy("metric").agg(
        F.count(F.lit(1)).alias("restatements"),
        F.min("days").cast("bigint").alias("min_days"),
        F.max("days").cast("bigint").alias("max_days"),
    )
    med = exact_median(r, ["metric"], "days").withColumnRenamed("median", "median_days")
    return stats.join(med, "metric", "left").select(
        "metric", "restatements", "min_days", "median_days", "max_days"
    )
