"""Monthly quality screen: nine point-in-time signals (the Piotroski F-score)
plus margins, leverage and accruals of the latest fiscal year known at each
month-end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.functions import compare_signal, safe_divide

SIGNALS = [
    "f_roa_positive",
    "f_cfo_positive",
    "f_roa_improving",
    "f_cash_exceeds_earnings",
    "f_leverage_falling",
    "f_liquidity_improving",
    "f_no_dilution",
    "f_margin_improving",
    "f_turnover_improving",
]

SCREEN_COLUMNS = [
    "as_of_date", "ticker", "cik", "company_name", "sector", "fiscal_year_end",
    "days_since_fiscal_year_end", "revenue", "net_income", "net_income_basis",
    "operating_cash_flow", "total_assets", "total_debt", "total_debt_source",
    "shareholders_equity", "gross_margin", "operating_margin", "net_margin",
    "free_cash_flow_margin", "debt_to_equity", "accruals_ratio", *SIGNALS,
    "f_score", "f_score_signals_available",
]

# Fields of an earlier fiscal year that the signals compare against.
_PRIOR_FIELDS = [
    "fiscal_year_end", "revenue", "cost_of_revenue", "gross_profit", "net_income_used",
    "net_income_basis", "total_debt", "total_debt_source", "diluted_shares", "total_assets",
    "current_assets", "current_liabilities",
]


def align_fiscal_years(
    annual_monthly: DataFrame, settings: Settings = DEFAULT_SETTINGS, every_year: bool = False
) -> DataFrame:
    """Latest fiscal year per (cik, month-end), or ``every_year``, with the two before it.

    Years are ranked newest first; the prior year counts only when it ends
    350-380 days before the latest, and the year before that only when the prior
    counted and it ends 350-380 days earlier still.  ``lead`` over the ranking
    window replaces two self-joins.  Rows are dealt by company: it has at most one for
    each month and fiscal year, and they are nearly equal, so they compress well.
    """
    lo, hi = settings.consecutive_year_days
    years = annual_monthly.filter(
        F.col("revenue").isNotNull() | F.col("net_income_used").isNotNull()
    ).repartition("cik")
    w = Window.partitionBy("cik", "as_of_date").orderBy(F.col("fiscal_year_end").desc())
    prior = F.struct(*[F.col(c) for c in _PRIOR_FIELDS])
    ranked = (
        years.withColumn("_rank", F.row_number().over(w))
        .withColumn("_p1", F.lead(prior, 1).over(w))
        .withColumn("_p2", F.lead(prior, 2).over(w))
        .filter(F.lit(True) if every_year else F.col("_rank") == 1)
    )
    p1_ok = F.datediff(F.col("fiscal_year_end"), F.col("_p1.fiscal_year_end")).between(lo, hi)
    p1 = F.when(p1_ok, F.col("_p1"))
    p2_ok = p1_ok & F.datediff(
        F.col("_p1.fiscal_year_end"), F.col("_p2.fiscal_year_end")
    ).between(lo, hi)
    p2 = F.when(p2_ok, F.col("_p2"))
    return ranked.select(
        "*",
        *[p1.getField(c).alias(f"p1_{c}") for c in _PRIOR_FIELDS],
        p2.getField("total_assets").alias("p2_total_assets"),
    ).drop("_rank", "_p1", "_p2")


def _gross_margin(gp: Column, rev: Column, cost: Column) -> Column:
    return safe_divide(F.coalesce(gp, rev - cost), rev)


def score(aligned: DataFrame) -> DataFrame:
    """Ratios, the nine three-valued signals, the score and the signal count."""
    c = F.col
    ta0, ta1, ta2 = c("total_assets"), c("p1_total_assets"), c("p2_total_assets")
    roa = safe_divide(c("net_income_used"), ta1)
    prior_roa = F.when(
        c("p1_net_income_basis") == c("net_income_basis"), safe_divide(c("p1_net_income_used"), ta2)
    )
    cfo_to_assets = safe_divide(c("operating_cash_flow"), ta1)
    leverage = safe_divide(c("total_debt"), (ta0 + ta1) / 2)
    prior_leverage = F.when(
        c("p1_total_debt_source") == c("total_debt_source"),
        safe_divide(c("p1_total_debt"), (ta1 + ta2) / 2),
    )
    current_ratio = safe_divide(c("current_assets"), c("current_liabilities"))
    prior_current_ratio = safe_divide(c("p1_current_assets"), c("p1_current_liabilities"))
    gm = _gross_margin(c("gross_profit"), c("revenue"), c("cost_of_revenue"))
    prior_gm = _gross_margin(c("p1_gross_profit"), c("p1_revenue"), c("p1_cost_of_revenue"))
    turnover = safe_divide(c("revenue"), ta1)
    prior_turnover = safe_divide(c("p1_revenue"), ta2)
    signals = {
        "f_roa_positive": compare_signal(roa, ">", F.lit(0)),
        "f_cfo_positive": compare_signal(c("operating_cash_flow"), ">", F.lit(0)),
        "f_roa_improving": compare_signal(roa, ">", prior_roa),
        "f_cash_exceeds_earnings": compare_signal(cfo_to_assets, ">", roa),
        "f_leverage_falling": compare_signal(leverage, "<", prior_leverage),
        "f_liquidity_improving": compare_signal(current_ratio, ">", prior_current_ratio),
        "f_no_dilution": compare_signal(c("diluted_shares"), "<=", c("p1_diluted_shares")),
        "f_margin_improving": compare_signal(gm, ">", prior_gm),
        "f_turnover_improving": compare_signal(turnover, ">", prior_turnover),
    }
    scored = aligned.select(
        "*",
        gm.alias("gross_margin"),
        safe_divide(c("operating_income"), c("revenue")).alias("operating_margin"),
        safe_divide(c("net_income_used"), c("revenue")).alias("net_margin"),
        safe_divide(c("operating_cash_flow") - c("capex"), c("revenue")).alias(
            "free_cash_flow_margin"
        ),
        safe_divide(c("total_debt"), c("shareholders_equity")).alias("debt_to_equity"),
        safe_divide(c("net_income_used") - c("operating_cash_flow"), (ta0 + ta1) / 2).alias(
            "accruals_ratio"
        ),
        F.datediff(c("as_of_date"), c("fiscal_year_end")).cast("bigint").alias(
            "days_since_fiscal_year_end"
        ),
        *[expr.alias(name) for name, expr in signals.items()],
    )
    f_score = sum((F.coalesce(c(s), F.lit(0)) for s in SIGNALS), F.lit(0))
    available = sum((c(s).isNotNull().cast("int") for s in SIGNALS), F.lit(0))
    return scored.withColumn("f_score", f_score.cast("int")).withColumn(
        "f_score_signals_available", available.cast("int")
    )


def build_monthly_screen(
    annual_monthly: DataFrame, companies: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every company scored at every month-end it has a known fiscal year.
    There is no staleness limit: the last known year keeps being scored."""
    scored = score(align_fiscal_years(annual_monthly, settings))
    names = companies.select("ticker", "company_name", "sector")
    joined = scored.withColumnRenamed("net_income", "_reported_net_income").join(
        names, "ticker", "left"
    )
    return joined.withColumn("net_income", F.col("net_income_used")).select(*SCREEN_COLUMNS)


def hindsight_scores(annual_monthly: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The score of every fiscal year from the values known at the last month-end up to the horizon.

    Each fiscal year takes its turn as the latest one: later years are left out,
    and the two before it count under the same tests as in the screen.
    """
    after = settings.horizon + dt.timedelta(days=1)
    final = annual_monthly.filter(F.col("as_of_date") == after.replace(day=1) - dt.timedelta(days=1))
    return score(align_fiscal_years(final, settings, every_year=True)).select(
        "cik", "fiscal_year_end", F.col("f_score").alias("hindsight_f_score"),
        F.col("f_score_signals_available").alias("hindsight_signals_available"),
    )


def lookahead_bias(
    screen: DataFrame, annual_monthly: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each score as it was known, beside the one that today's revised values give the same fiscal year."""
    hindsight = hindsight_scores(annual_monthly, settings)
    copied = ["as_of_date", "ticker", "cik", "fiscal_year_end", "f_score", "f_score_signals_available"]
    return screen.select(*copied).join(hindsight, ["cik", "fiscal_year_end"], "left").select(
        *copied, "hindsight_f_score", "hindsight_signals_available",
        (F.col("hindsight_f_score") - F.col("f_score")).alias("score_bias"),
    )
