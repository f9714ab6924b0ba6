"""Report jobs over the stored warehouse tables: restatement audits,
point-in-time lookups, coverage panels, screen reports and tag usage.

Each job reads the tables it needs through :class:`WarehouseBuild`, which
builds any missing table first, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import audits, census, lookups, quarters, screen_reports, tags
from vintage.operators import screen as screen_ops
from vintage.operators import staging as staging_ops
from vintage.operators import tag_pairs, trailing
from vintage.plans.warehouse import warehouse_build
from vintage.sources.export import export_csv
from vintage.sources.storage import tasks_for
from vintage.sources.tables import Inputs

# Default parameters of the parameterised lookups.
DEFAULT_LOOKUP_TICKER = "QVMRXA"
DEFAULT_LOOKUP_DATE = dt.date(2023, 3, 1)
DEFAULT_CHANGE_DATES = (dt.date(2022, 12, 31), dt.date(2023, 12, 31))
DEFAULT_SCREEN_DATE = dt.date(2024, 12, 31)


# -- report log --------------------------------------------------------------
def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped report with the value previously reported for its fact."""
    return audits.report_revisions(warehouse_build(spark, data_dir).dealt("mapped_facts"), dealt=True)


def restatement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reports, unchanged re-reports and changed values, in one row."""
    return audits.restatement_summary(report_revisions(spark, data_dir))


def restatements_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed reports and companies affected, per metric."""
    return audits.restatements_by_metric(report_revisions(spark, data_dir))


def restatements_by_metric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed reports per metric with an estimated count of companies affected."""
    return audits.restatements_by_metric_approx(report_revisions(spark, data_dir))


def largest_restatements(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Changed reports ranked by relative size, with a before-and-after label."""
    return audits.largest_restatements(report_revisions(spark, data_dir), k)


def amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per amended filing: values carried and changed, mean relative change."""
    return audits.amendment_impact(report_revisions(spark, data_dir))


# -- version history -----------------------------------------------------------
def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_build(spark, data_dir).fact_versions()


def version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, restatements, tag switches and scale errors per metric and in total."""
    return audits.version_summary(_versions(spark, data_dir))


def concept_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restatements with and without a tag change, with median sizes of change."""
    return audits.concept_switches(_versions(spark, data_dir))


def concept_switches_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As concept_switches with approximate medians of bounded memory."""
    return audits.concept_switches(_versions(spark, data_dir), exact=False)


def company_restatement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: share of facts restated, tag switches and scale errors."""
    return audits.company_restatement_rates(_versions(spark, data_dir))


def restatements_by_filing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restatements by the month they became public."""
    return audits.restatements_by_filing_month(_versions(spark, data_dir))


def scale_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superseded versions judged to be scale errors."""
    return audits.scale_error_log(_versions(spark, data_dir))


def suspect_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values off by a power of 1,000 from the company's other periods."""
    return audits.suspect_current_values(_versions(spark, data_dir))


def tag_switch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restatements that came with a change of tag."""
    return audits.tag_switch_log(_versions(spark, data_dir))


def first_vs_final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact, the first published value against the value known today."""
    return audits.first_vs_final_values(_versions(spark, data_dir))


def restatement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from period end to the publication of restatements, per metric."""
    return audits.restatement_lag(_versions(spark, data_dir))


def restatement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: genuine revisions, tag switches and scale-error corrections."""
    return audits.restatement_breakdown(_versions(spark, data_dir)).orderBy(
        "facts_restated", ascending=False
    )


# Header labels of the restatement breakdown report, in column order.
BREAKDOWN_LABELS = [
    "Metric", "Facts", "Facts Restated", "Share Restated", "Genuine Revisions", "Tag Switches",
    "Scale Error Corrections",
]


def export_restatement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restatement breakdown as a labelled CSV report and return it."""
    b = warehouse_build(spark, data_dir)
    report = audits.restatement_breakdown(b.fact_versions())
    export_csv(
        report, b.store.path("exports/restatement_breakdown"), BREAKDOWN_LABELS,
        [report["facts_restated"].desc(), report["metric"].asc()],
    )
    return report.orderBy(report["facts_restated"].desc(), report["metric"].asc())


# -- point in time ---------------------------------------------------------------
def as_of_lookup(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_LOOKUP_TICKER,
    date: dt.date = DEFAULT_LOOKUP_DATE,
    grain: str = "annual",
) -> DataFrame:
    """One company's values of ``grain`` as public on ``date``."""
    return lookups.as_of_lookup(_versions(spark, data_dir), ticker, date, grain)


def as_of_lookup_all_filers(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_LOOKUP_DATE, grain: str = "annual"
) -> DataFrame:
    """Every company's values of ``grain`` as public on ``date``."""
    return lookups.as_of_lookup_all_filers(_versions(spark, data_dir), date, grain)


def as_of_join_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value known on each probe's date, or null."""
    probes = Inputs(spark, data_dir).knowledge_probes
    return lookups.as_of_join(probes, _versions(spark, data_dir))


def fact_timeline(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    metric: str | None = None,
    period_start: dt.date | None = None,
    period_end: dt.date | None = None,
) -> DataFrame:
    """Every report of a fact with the value known before and after it; all facts
    unless ``ticker``, ``metric`` and the period pick one."""
    b = warehouse_build(spark, data_dir)
    wanted = {"metric": metric, "period_start": period_start, "period_end": period_end}
    chosen = [F.col(c) == F.lit(v) for c, v in wanted.items() if v is not None]
    mapped, versions = b.mapped_facts(), b.fact_versions()
    for condition in chosen:
        mapped, versions = mapped.filter(condition), versions.filter(condition)
    if ticker is not None:
        companies = mapped.filter(F.col("ticker") == ticker).select("cik").distinct()
        mapped, versions = (t.join(companies, "cik", "left_semi") for t in (mapped, versions))
    return lookups.fact_timeline(mapped, versions, b.settings)


def known_value_changes(
    spark: SparkSession,
    data_dir: str,
    d1: dt.date = DEFAULT_CHANGE_DATES[0],
    d2: dt.date = DEFAULT_CHANGE_DATES[1],
) -> DataFrame:
    """Facts known with a different value, or newly known, on ``d2`` than on ``d1``."""
    return lookups.known_value_changes(_versions(spark, data_dir), d1, d2)


def _fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_build(spark, data_dir).fundamentals()


def current_quarterly_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known quarterly values, fourth quarters filled by derivation."""
    return lookups.current_quarterly_fundamentals(_fundamentals(spark, data_dir))


def trailing_twelve_months(
    spark: SparkSession, data_dir: str, horizon: dt.date | None = None
) -> DataFrame:
    """Per company, metric and month-end: the sum of the latest four quarters known then."""
    b = warehouse_build(spark, data_dir, horizon)
    return trailing.trailing_twelve_months(b.fundamentals(), b.inputs.concept_map, b.settings)


def reconcile_period_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long reported amounts against the sum of the reported quarters that cover them."""
    b = warehouse_build(spark, data_dir)
    return quarters.reconcile_period_sums(b.fact_versions(), b.inputs.concept_map, b.settings)


def latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every metric in each company's latest fiscal year."""
    return lookups.latest_fundamentals(_fundamentals(spark, data_dir))


def fiscal_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal year ends per company and the gap to the previous one."""
    return lookups.fiscal_year_ends(_fundamentals(spark, data_dir))


def q4_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each fourth quarter is reported, derived or missing."""
    b = warehouse_build(spark, data_dir)
    return lookups.q4_coverage(b.fundamentals(), b.inputs.concept_map)


def coverage_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which core metrics each company reported in its latest fiscal year."""
    b = warehouse_build(spark, data_dir)
    return lookups.coverage_by_company(b.fundamentals(), b.companies())


def commercial_paper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How commercial paper relates to short-term borrowings per company."""
    return lookups.commercial_paper_check(_fundamentals(spark, data_dir))


# -- screen ------------------------------------------------------------------------
def _screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_build(spark, data_dir).monthly_screen()


def screen_at_date(
    spark: SparkSession, data_dir: str, month_end: dt.date = DEFAULT_SCREEN_DATE
) -> DataFrame:
    """The screen of every company at one month-end, best scores first; only
    the stored partition of that year is read."""
    screen = warehouse_build(spark, data_dir).monthly_screen(year=month_end.year)
    return screen_reports.screen_at_date(screen, month_end)


def sector_screen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies scored, mean score and complete scores per sector and month-end."""
    return screen_reports.sector_screen_summary(_screen(spark, data_dir))


def screen_changes(spark: SparkSession, data_dir: str, min_move: int = 3) -> DataFrame:
    """Large month-to-month score moves with the signals that flipped."""
    return screen_reports.screen_changes(_screen(spark, data_dir), min_move)


def screen_lookahead_bias(
    spark: SparkSession, data_dir: str, horizon: dt.date | None = None
) -> DataFrame:
    """Each month-end score against the one that today's revised values give the same fiscal year."""
    b = warehouse_build(spark, data_dir, horizon)
    return screen_ops.lookahead_bias(b.monthly_screen(), b.annual_monthly(), b.settings)


def export_screen_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest month-end screen as a labelled CSV report and return it.
    Only the stored partition of the latest year is read for the rows."""
    b = warehouse_build(spark, data_dir)
    latest = b.monthly_screen().agg(F.max("as_of_date")).first()[0]
    screen = b.monthly_screen(year=latest.year) if latest is not None else b.monthly_screen()
    report = screen_reports.screen_latest(screen)
    return export_csv(
        report, b.store.path("exports/screen_latest"), screen_reports.SCREEN_LABELS,
        [report["f_score"].desc(), report["ticker"].asc()],
    )


def export_screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every month-end score with its change and reason as a CSV report."""
    b = warehouse_build(spark, data_dir)
    report = screen_reports.screen_history(b.monthly_screen())
    return export_csv(
        report, b.store.path("exports/screen_history"), screen_reports.HISTORY_LABELS,
        [report["ticker"].asc(), report["as_of_date"].asc()], one_file=False,
    )


# -- tags and staging counts -------------------------------------------------------
def concept_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, companies and filing dates of every mapped tag."""
    b = warehouse_build(spark, data_dir)
    return tags.concept_usage(b.inputs.concept_map, b.staged_facts())


def tag_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each mapped tag and another one carry the same value in one filing."""
    i = Inputs(spark, data_dir)
    return tag_pairs.tag_equivalence(i.reported_facts, i.concept_map, tasks_for(i.reported_facts))


def unmapped_concept_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core tags no metric maps, by number of reporting companies."""
    i = Inputs(spark, data_dir)
    return tags.unmapped_concept_census(i.reported_facts, i.concept_map)


def filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filing seen in the staged reports."""
    return census.filing_index(warehouse_build(spark, data_dir).staged_facts())


def duplicate_report_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, how many raw values staging removes as repeats."""
    i = Inputs(spark, data_dir)
    wanted = staging_ops.filter_wanted_facts(i.reported_facts, i.concept_map)
    typed = staging_ops.type_facts(
        staging_ops.resolve_current_cik(wanted, i.predecessor_registrants)
    )
    return census.duplicate_report_census(typed, tasks_for(i.reported_facts))
