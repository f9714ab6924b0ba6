"""Annual values known at each month-end.

Each stored version carries a knowledge window.  Instead of joining versions to
a table of dates (a range join that Spark can only run as a nested loop), each
version emits the month-ends inside its own window with ``sequence``.  The
known values of one (cik, fiscal year end) only change where a window opens or
closes, so values are pivoted once per interval between such dates and only
the pivoted rows are expanded; see :func:`build_annual_monthly`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings


def month_ends_between(lo: Column, hi: Column) -> Column:
    """Array of the month-ends d with lo <= d <= hi (empty when there are none)."""
    first_me = F.last_day(lo)
    last_me = F.when(F.last_day(hi) == hi, hi).otherwise(F.date_sub(F.trunc(hi, "month"), 1))
    months = F.sequence(F.trunc(first_me, "month"), F.trunc(last_me, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(
        first_me <= last_me, F.transform(months, lambda m: F.last_day(m))
    ).otherwise(F.array().cast("array<date>"))


def month_end_snapshots(
    versions: DataFrame, first: dt.date, horizon: dt.date
) -> DataFrame:
    """Each row once per month-end M in [first, horizon] with
    valid_from <= M < valid_to (an open window runs to the horizon)."""
    lo = F.greatest(F.col("valid_from"), F.lit(first))
    end = F.coalesce(F.date_sub(F.col("valid_to"), 1), F.lit(horizon))
    hi = F.least(end, F.lit(horizon))
    return versions.withColumn("as_of_date", F.explode(month_ends_between(lo, hi)))


def fiscal_year_values(fundamentals: DataFrame) -> DataFrame:
    """Annual amounts, plus balance-sheet values dated on one of the company's
    fiscal year ends, keyed by ``fiscal_year_end``.  Scale errors are left out."""
    clean = fundamentals.filter(~F.col("is_scale_error"))
    annual = clean.filter(F.col("period_grain") == "annual")
    year_ends = annual.select("cik", "period_end").distinct()
    balances = clean.filter(F.col("period_grain") == "instant").join(
        year_ends, ["cik", "period_end"], "left_semi"
    )
    cols = ["cik", "ticker", "metric", "value", "valid_from", "valid_to",
            F.col("period_end").alias("fiscal_year_end")]
    return annual.select(*cols).unionByName(balances.select(*cols))


def pivot_metrics(df: DataFrame, keys: list[str], metrics: tuple[str, ...]) -> DataFrame:
    """Long to wide: one column per metric holding its greatest value."""
    return df.groupBy(*keys).agg(
        F.max("ticker").alias("ticker"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics],
    )


def debt_and_income_choices(wide: DataFrame) -> DataFrame:
    """Adds short_term_debt, net_income_used/basis and total_debt/source."""
    c = F.col
    st = F.coalesce(c("short_term_borrowings"), c("commercial_paper"), F.lit(0.0))
    wide = wide.withColumn("short_term_debt", st)
    st = c("short_term_debt")
    source = (
        F.when(c("long_term_debt_incl_current").isNotNull(), F.lit("long_term_debt_incl_current"))
        .when(c("long_term_debt").isNotNull(), F.lit("noncurrent_plus_current"))
        .when(c("total_debt_reported").isNotNull(), F.lit("company_reported_total"))
        .when(c("long_term_debt_incl_leases").isNotNull(), F.lit("incl_finance_leases"))
    )
    total = (
        F.when(c("long_term_debt_incl_current").isNotNull(), c("long_term_debt_incl_current") + st)
        .when(
            c("long_term_debt").isNotNull(),
            c("long_term_debt") + F.coalesce(c("long_term_debt_current"), F.lit(0.0)) + st,
        )
        .when(c("total_debt_reported").isNotNull(), c("total_debt_reported"))
        .when(c("long_term_debt_incl_leases").isNotNull(), c("long_term_debt_incl_leases") + st)
    )
    return wide.select(
        "*",
        F.coalesce(c("net_income"), c("net_income_incl_nci")).alias("net_income_used"),
        F.when(c("net_income").isNotNull(), F.lit("net_income"))
        .when(c("net_income_incl_nci").isNotNull(), F.lit("net_income_incl_nci"))
        .alias("net_income_basis"),
        total.alias("total_debt"),
        source.alias("total_debt_source"),
    )


def knowledge_intervals(values: DataFrame, keys: list[str]) -> DataFrame:
    """Elementary intervals ``[start, end)`` between consecutive window
    boundaries (every valid_from and valid_to) of each key; the last interval
    is open.  Inside one interval the set of known values cannot change."""
    bounds = (
        values.select(*keys, F.explode(F.array("valid_from", "valid_to")).alias("start"))
        .filter(F.col("start").isNotNull())
        .distinct()
    )
    w = Window.partitionBy(*keys).orderBy("start")
    return bounds.withColumn("end", F.lead("start").over(w))


def build_annual_monthly(
    fundamentals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One wide row per (cik, month-end, fiscal year end) of the annual values
    known at that month-end.

    The known values of one (cik, fiscal year end) change only where a window
    opens or closes.  So the values are pivoted once per elementary interval
    between those dates, and only the pivoted rows are expanded to the
    month-ends inside their interval: the expansion produces output rows
    directly, with no aggregation over the expanded rows.  Everything is keyed
    by (cik, fiscal_year_end), so one company's many fiscal years spread over
    many tasks.
    """
    keys = ["cik", "fiscal_year_end"]
    values = fiscal_year_values(fundamentals).repartition(*keys)
    intervals = knowledge_intervals(values, keys)
    v = values.alias("v")
    i = intervals.alias("i")
    covered = v.join(
        i,
        (F.col("v.cik") == F.col("i.cik"))
        & (F.col("v.fiscal_year_end") == F.col("i.fiscal_year_end"))
        & (F.col("v.valid_from") <= F.col("i.start"))
        & (F.col("v.valid_to").isNull() | (F.col("i.start") < F.col("v.valid_to"))),
        "inner",
    ).select("v.*", "i.start", "i.end")
    wide = pivot_metrics(covered, [*keys, "start", "end"], settings.metrics)
    lo = F.greatest(F.col("start"), F.lit(settings.first_screen_date))
    hi = F.least(
        F.coalesce(F.date_sub(F.col("end"), 1), F.lit(settings.horizon)), F.lit(settings.horizon)
    )
    expanded = wide.withColumn("as_of_date", F.explode(month_ends_between(lo, hi)))
    out = debt_and_income_choices(expanded)
    return out.select(
        "cik", "ticker", "as_of_date", "fiscal_year_end", *settings.metrics,
        "short_term_debt", "net_income_used", "net_income_basis", "total_debt",
        "total_debt_source",
    )
