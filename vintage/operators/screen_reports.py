"""Reports on the monthly screen: one month-end, sector summaries and the
labelled dashboard exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions import round_half_away

# CSV header labels of the dashboard screen report, in column order.
SCREEN_LABELS = [
    "Ticker", "Company", "Sector", "As Of Date", "Fiscal Year End", "F-Score",
    "Signals Available", "Complete Score", "Gross Margin", "Operating Margin", "Net Margin",
    "FCF Margin", "Accruals Ratio", "Total Debt ($B)", "Debt Source", "Debt to Equity",
    "Revenue ($B)", "Net Income Basis",
]
HISTORY_LABELS = SCREEN_LABELS + ["F-Score Change", "Change Reason"]


def screen_report_columns() -> list[Column]:
    """The 18 report columns: missing sector shown as 'Unassigned', ratios to
    4 places, billions and debt to equity to 2."""
    c = F.col
    return [
        c("ticker"),
        c("company_name").alias("company"),
        F.coalesce(c("sector"), F.lit("Unassigned")).alias("sector"),
        c("as_of_date"),
        c("fiscal_year_end"),
        c("f_score"),
        c("f_score_signals_available").alias("signals_available"),
        (c("f_score_signals_available") == 9).alias("complete_score"),
        round_half_away("gross_margin", 4).alias("gross_margin"),
        round_half_away("operating_margin", 4).alias("operating_margin"),
        round_half_away("net_margin", 4).alias("net_margin"),
        round_half_away("free_cash_flow_margin", 4).alias("fcf_margin"),
        round_half_away("accruals_ratio", 4).alias("accruals_ratio"),
        round_half_away(c("total_debt") / F.lit(1e9), 2).alias("total_debt_billions"),
        c("total_debt_source").alias("debt_source"),
        round_half_away("debt_to_equity", 2).alias("debt_to_equity"),
        round_half_away(c("revenue") / F.lit(1e9), 2).alias("revenue_billions"),
        c("net_income_basis"),
    ]


def screen_latest(screen: DataFrame) -> DataFrame:
    """Formatted screen at the table-wide latest month-end."""
    latest = screen.agg(F.max("as_of_date").alias("_latest"))
    at = screen.join(latest, screen["as_of_date"] == latest["_latest"], "left_semi")
    return at.select(*screen_report_columns())


def screen_history(screen: DataFrame) -> DataFrame:
    """Formatted screen of every month-end with the change in score from the
    company's previous month-end and its reason."""
    w = Window.partitionBy("ticker").orderBy("as_of_date")
    with_prev = screen.select(
        "*", F.lag("f_score").over(w).alias("_ps"), F.lag("fiscal_year_end").over(w).alias("_py")
    )
    change = (F.col("f_score") - F.col("_ps")).cast("int")
    reason = (
        F.when(F.col("_ps").isNull() | (F.col("_ps") == F.col("f_score")), F.lit("No change"))
        .when(~F.col("_py").eqNullSafe(F.col("fiscal_year_end")), F.lit("New annual report"))
        .otherwise(F.lit("Revised data for same fiscal year"))
    )
    return with_prev.select(
        *screen_report_columns(), change.alias("f_score_change"), reason.alias("change_reason")
    )


def screen_at_date(screen: DataFrame, month_end: dt.date) -> DataFrame:
    """The screen of every company at one month-end, best scores first."""
    return (
        screen.filter(F.col("as_of_date") == F.lit(month_end))
        .select("as_of_date", "ticker", "cik", "company_name", "sector", "fiscal_year_end",
                "f_score", "f_score_signals_available", "gross_margin", "net_margin",
                "accruals_ratio", "debt_to_equity")
        .orderBy(F.desc("f_score"), F.asc("ticker"))
    )


def sector_screen_summary(screen: DataFrame) -> DataFrame:
    """Per sector and month-end: companies scored, mean score, complete scores
    and mean signals available."""
    return screen.groupBy(
        F.coalesce(F.col("sector"), F.lit("Unassigned")).alias("sector"), "as_of_date"
    ).agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("f_score").alias("mean_f_score"),
        F.count_if(F.col("f_score_signals_available") == 9).alias("complete"),
        F.avg("f_score_signals_available").alias("mean_signals_available"),
    )


def screen_changes(screen: DataFrame, min_move: int = 3) -> DataFrame:
    """Month-ends where a company's score moved by at least ``min_move`` points
    from its previous month-end, with the signals that changed value."""
    from vintage.operators.screen import SIGNALS

    w = Window.partitionBy("ticker").orderBy("as_of_date")
    prev = screen.select(
        "*",
        F.lag("as_of_date").over(w).alias("previous_date"),
        F.lag("f_score").over(w).alias("previous_f_score"),
        *[F.lag(s).over(w).alias(f"_p_{s}") for s in SIGNALS],
    )
    moved = prev.filter(
        F.col("previous_f_score").isNotNull()
        & (F.abs(F.col("f_score") - F.col("previous_f_score")) >= min_move)
    )
    flipped = F.filter(
        F.array(*[
            F.when(~F.col(s).eqNullSafe(F.col(f"_p_{s}")), F.lit(s)) for s in SIGNALS
        ]),
        lambda x: x.isNotNull(),
    )
    return moved.select(
        "ticker", "cik", "as_of_date", "previous_date", "fiscal_year_end", "previous_f_score",
        "f_score", (F.col("f_score") - F.col("previous_f_score")).cast("int").alias("change"),
        flipped.alias("changed_signals"),
    )
