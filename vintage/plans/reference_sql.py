"""DuckDB SQL that states what jobs return, for comparison with the Spark results.

Each ``sql/<name>.sql`` file is one query over the input tables and the tables
named in ``DEPENDS``.  :func:`reference_sql` puts the statements of those tables
first, as common table expressions.  Tables in ``STORED`` have no statement of
their own: a query over them reads them as the build stored them.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

STORED = ("mapped_facts", "fact_versions", "derived_q4", "annual_monthly", "monthly_screen")

# Stored tables each statement reads, besides the input tables.
DEPENDS: dict[str, tuple[str, ...]] = {
    "staged_facts": (),
    "fundamentals": ("fact_versions", "derived_q4"),
    "companies": ("staged_facts",),
    "calendar": (),
    "report_revisions": ("mapped_facts",),
    "restatement_summary": ("report_revisions",),
    "restatements_by_metric": ("report_revisions",),
    "largest_restatements": ("report_revisions",),
    "amendment_impact": ("report_revisions",),
    "version_summary": ("fact_versions",),
    "concept_switches": ("fact_versions",),
    "company_restatement_rates": ("fact_versions",),
    "restatements_by_filing_month": ("fact_versions",),
    "scale_error_log": ("fact_versions",),
    "suspect_current_values": ("fact_versions",),
    "tag_switch_log": ("fact_versions",),
    "first_vs_final_values": ("fact_versions",),
    "as_of_lookup": ("fact_versions",),
    "as_of_lookup_all_filers": ("fact_versions",),
    "as_of_join_probes": ("fact_versions",),
    "fact_timeline": ("mapped_facts", "fact_versions"),
    "tag_equivalence": (),
    "known_value_changes": ("fact_versions",),
    "current_quarterly_fundamentals": ("fundamentals",),
    "latest_fundamentals": ("fundamentals",),
    "fiscal_year_ends": ("fundamentals",),
    "reconcile_period_sums": ("fact_versions",),
    "q4_coverage": ("fundamentals",),
    "screen_at_date": ("monthly_screen",),
    "sector_screen_summary": ("monthly_screen",),
    "screen_latest": ("monthly_screen",),
    "concept_usage": ("staged_facts",),
    "unmapped_concept_census": (),
    "filing_index": ("staged_facts",),
    "resolve_current_cik": (),
    "invalid_reports": (),
    "duplicate_report_census": (),
    "events_value_versions": (),
    "events_as_of_lookup": ("events_value_versions",),
    "revision_alerts": ("report_revisions",),
    "daily_filing_activity": (),
    "screen_changes": ("monthly_screen",),
    "restatement_lag": ("fact_versions",),
    "check_one_current": ("fact_versions",),
    "check_versions_differ": ("fact_versions",),
    "check_accepted_values": ("staged_facts", "mapped_facts", "fundamentals"),
    "check_relationship": ("mapped_facts", "fundamentals", "companies"),
    "check_not_null": ("staged_facts", "mapped_facts", "fact_versions", "companies", "calendar",
                       "fundamentals", "monthly_screen"),
    "check_unique": ("staged_facts", "mapped_facts", "fact_versions", "fundamentals", "companies",
                     "calendar"),
}


def statement(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as fh:
        return fh.read().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, ()):
        if dep in STORED:
            continue
        _order(dep, seen)
        if dep not in seen:
            seen.append(dep)


def reference_sql(name: str) -> str:
    """Standalone statement for ``name``, with the tables it reads defined first."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{d} as (\n{statement(d)}\n)" for d in deps)
    return f"with {ctes}\nselect * from (\n{statement(name)}\n)"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def reads_stored(name: str) -> bool:
    """Whether the statement needs tables that only the build provides."""
    return any(dep in STORED or reads_stored(dep) for dep in DEPENDS.get(name, ()))
