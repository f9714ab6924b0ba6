"""Derived fourth quarters and the combined fundamentals table.

Companies rarely report a fourth quarter on its own: the annual report covers
the whole year and the third-quarter report covers nine months.  A fourth
quarter is the difference of the two, known only while both inputs are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.functions import date_text, surrogate_key

DERIVED_Q4_COLUMNS = [
    "version_id",
    "fact_key",
    "version_number",
    "ticker",
    "cik",
    "metric",
    "period_grain",
    "period_start",
    "period_end",
    "value",
    "annual_version_id",
    "nine_month_version_id",
    "valid_from",
    "valid_to",
    "is_current",
    "is_restatement",
]

FUNDAMENTALS_COLUMNS = [
    "version_id",
    "fact_key",
    "version_number",
    "ticker",
    "cik",
    "metric",
    "period_grain",
    "period_start",
    "period_end",
    "value",
    "valid_from",
    "valid_to",
    "is_current",
    "is_restatement",
    "is_tag_switch",
    "is_scale_error",
    "is_derived",
]


def flow_metrics(concept_map: DataFrame) -> DataFrame:
    """Metrics measured over a period in USD: the ones a fourth quarter can be
    derived for."""
    return (
        concept_map.filter((F.col("balance_type") == "duration") & (F.col("unit") == "USD"))
        .select("metric")
        .distinct()
    )


def q4_inputs(
    versions: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """(annual, nine_month) versions of USD flow metrics, scale errors left out."""
    eligible = versions.filter(~F.col("is_scale_error")).join(
        (flow_metrics(concept_map)), "metric", "left_semi"
    )
    n_lo, n_hi = settings.nine_month_days
    cols = ["version_id", "ticker", "cik", "metric", "period_start", "period_end", "value",
            "valid_from", "valid_to"]
    annual = eligible.filter(F.col("period_grain") == "annual").select(*cols)
    days = F.datediff("period_end", "period_start") + 1
    nine = eligible.filter(
        (F.col("period_grain") == "year_to_date") & days.between(n_lo, n_hi)
    ).select(*cols)
    return annual, nine


def pair_annual_nine_month(
    annual: DataFrame, nine: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Annual and nine-month versions of one fiscal year: same cik, metric and
    start, the annual ending 80-100 days later.  The window is the overlap of
    both knowledge windows; pairs whose windows do not overlap drop."""
    g_lo, g_hi = settings.q4_gap_days
    a = annual.alias("a")
    n = nine.alias("n")
    pairs = a.join(
        n,
        (F.col("a.cik") == F.col("n.cik"))
        & (F.col("a.metric") == F.col("n.metric"))
        & (F.col("a.period_start") == F.col("n.period_start"))
        & F.datediff(F.col("a.period_end"), F.col("n.period_end")).between(g_lo, g_hi),
        "inner",
    )
    out = pairs.select(
        F.col("a.ticker").alias("ticker"),
        F.col("a.cik").alias("cik"),
        F.col("a.metric").alias("metric"),
        F.date_add(F.col("n.period_end"), 1).alias("period_start"),
        F.col("a.period_end").alias("period_end"),
        (F.col("a.value") - F.col("n.value")).alias("value"),
        F.col("a.version_id").alias("annual_version_id"),
        F.col("n.version_id").alias("nine_month_version_id"),
        F.greatest(F.col("a.valid_from"), F.col("n.valid_from")).alias("valid_from"),
        F.least(F.col("a.valid_to"), F.col("n.valid_to")).alias("valid_to"),
    )
    return out.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))


def prefer_reported_quarter(derived: DataFrame, versions: DataFrame) -> DataFrame:
    """Drop a derived quarter when that exact quarter was ever reported directly."""
    reported = versions.filter(F.col("period_grain") == "quarter").select(
        "cik", "metric", "period_start", "period_end"
    )
    return derived.join(reported, ["cik", "metric", "period_start", "period_end"], "left_anti")


def derive_q4(
    versions: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derived fourth-quarter versions, numbered by knowledge start per cik,
    metric and period end."""
    annual, nine = q4_inputs(versions, concept_map, settings)
    derived = prefer_reported_quarter(pair_annual_nine_month(annual, nine, settings), versions)
    keyed = derived.withColumn(
        "version_id", surrogate_key("annual_version_id", "nine_month_version_id")
    ).withColumn(
        "fact_key",
        surrogate_key(
            "cik", "metric", date_text("period_start"), date_text("period_end"), F.lit("q4")
        ),
    )
    w = Window.partitionBy("cik", "metric", "period_end").orderBy("valid_from", "version_id")
    numbered = keyed.withColumn("version_number", F.row_number().over(w).cast("int"))
    return numbered.select(
        "version_id",
        "fact_key",
        "version_number",
        "ticker",
        "cik",
        "metric",
        F.lit("quarter").alias("period_grain"),
        "period_start",
        "period_end",
        "value",
        "annual_version_id",
        "nine_month_version_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        (F.col("version_number") > 1).alias("is_restatement"),
    )


def build_fundamentals(versions: DataFrame, derived_q4: DataFrame) -> DataFrame:
    """Reported annual, quarterly and balance-sheet versions plus derived fourth
    quarters.  Year-to-date and trailing rows drop; scale errors stay flagged."""
    reported = versions.filter(
        F.col("period_grain").isin("annual", "quarter", "instant")
    ).select(*FUNDAMENTALS_COLUMNS[:-1], F.lit(False).alias("is_derived"))
    derived = derived_q4.select(
        *FUNDAMENTALS_COLUMNS[:14],
        F.lit(False).alias("is_tag_switch"),
        F.lit(False).alias("is_scale_error"),
        F.lit(True).alias("is_derived"),
    )
    return reported.unionByName(derived)


def reconcile_period_sums(
    versions: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Current half-year, nine-month, annual and other long amounts against the quarters that cover them.

    A period is covered if reported quarters follow each other from its first to
    its last day; others give no row.  Of several quarters with one start the longest
    counts, and derived fourth quarters don't.  A company's metric has few periods,
    so its quarters travel as one map beside its long periods.
    """
    series = ["cik", "metric"]
    flows = versions.filter(F.col("is_current") & F.col("period_start").isNotNull()).join(
        flow_metrics(concept_map), "metric", "left_semi"
    )
    quarters = flows.filter("period_grain = 'quarter'").groupBy(*series, "period_start").agg(
        F.max(F.struct("period_end", "value")).alias("quarter")
    )
    quarters = quarters.groupBy(*series).agg(
        F.map_from_entries(F.collect_list(F.struct("period_start", "quarter"))).alias("quarters")
    )
    columns = ["version_id", "ticker", *series, "period_grain", "period_start", "period_end", "value"]
    long = flows.filter("period_grain <> 'quarter'").select(*columns).join(quarters, series)

    def step(done: Column, _: Column) -> Column:
        quarter = F.try_element_at("quarters", done["next"])
        follows = quarter.isNotNull() & (quarter["period_end"] <= F.col("period_end"))
        after = F.struct(
            F.date_add(quarter["period_end"], 1).alias("next"),
            (done["quarters"] + 1).alias("quarters"),
            (done["sum"] + quarter["value"]).alias("sum"),
        )
        return F.when(follows, after).otherwise(done)

    start = F.struct(F.col("period_start").alias("next"), F.lit(0).alias("quarters"), F.lit(0.0).alias("sum"))
    most = F.floor(F.datediff("period_end", "period_start") / settings.quarter_days[0]) + 1
    covered = long.withColumn("run", F.aggregate(F.sequence(F.lit(1).cast("long"), most), start, step)).filter(
        F.col("run.next") == F.date_add("period_end", 1)
    )
    difference = F.col("value") - F.col("run.sum")
    largest = F.greatest(F.abs("value"), F.abs("run.sum"))
    return covered.select(
        *columns, "run.quarters", F.col("run.sum").alias("quarters_sum"), difference.alias("difference"),
        (F.abs(difference) <= settings.restatement_tolerance * largest).alias("agrees"),
    )
