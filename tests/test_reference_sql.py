"""Each job against a DuckDB statement of its result, row for row, on the shared test tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from compare import differences, duck_connection
from vintage.plans import events, ingest, quality, reports, warehouse
from vintage.plans.reference_sql import STORED, reference_sql
from vintage.streaming import activity, facts

JOBS = {
    "staged_facts": warehouse.build_staged_facts,
    "resolve_current_cik": warehouse.resolve_current_cik,
    "fundamentals": warehouse.build_fundamentals,
    "companies": warehouse.build_companies,
    "calendar": warehouse.build_calendar,
    "report_revisions": reports.report_revisions,
    "restatement_summary": reports.restatement_summary,
    "restatements_by_metric": reports.restatements_by_metric,
    "largest_restatements": reports.largest_restatements,
    "amendment_impact": reports.amendment_impact,
    "version_summary": reports.version_summary,
    "concept_switches": reports.concept_switches,
    "company_restatement_rates": reports.company_restatement_rates,
    "restatements_by_filing_month": reports.restatements_by_filing_month,
    "scale_error_log": reports.scale_error_log,
    "suspect_current_values": reports.suspect_current_values,
    "tag_switch_log": reports.tag_switch_log,
    "first_vs_final_values": reports.first_vs_final_values,
    "as_of_lookup": reports.as_of_lookup,
    "as_of_lookup_all_filers": reports.as_of_lookup_all_filers,
    "as_of_join_probes": reports.as_of_join_probes,
    "fact_timeline": reports.fact_timeline,
    "tag_equivalence": reports.tag_equivalence,
    "known_value_changes": reports.known_value_changes,
    "current_quarterly_fundamentals": reports.current_quarterly_fundamentals,
    "latest_fundamentals": reports.latest_fundamentals,
    "fiscal_year_ends": reports.fiscal_year_ends,
    "reconcile_period_sums": reports.reconcile_period_sums,
    "q4_coverage": reports.q4_coverage,
    "screen_at_date": reports.screen_at_date,
    "sector_screen_summary": reports.sector_screen_summary,
    "screen_latest": reports.export_screen_latest,
    "screen_changes": reports.screen_changes,
    "restatement_lag": reports.restatement_lag,
    "concept_usage": reports.concept_usage,
    "unmapped_concept_census": reports.unmapped_concept_census,
    "filing_index": reports.filing_index,
    "duplicate_report_census": reports.duplicate_report_census,
    "invalid_reports": ingest.invalid_reports,
    "events_value_versions": events.events_value_versions,
    "events_as_of_lookup": events.events_as_of_lookup,
    "revision_alerts": facts.stream_revision_alerts,
    "daily_filing_activity": activity.stream_daily_filing_activity,
    "check_unique": quality.check_unique,
    "check_not_null": quality.check_not_null,
    "check_accepted_values": quality.check_accepted_values,
    "check_relationship": quality.check_relationship,
    "check_versions_differ": quality.check_versions_differ,
    "check_one_current": quality.check_one_current,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, test_data_dir):
    path = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(spark, folder, tmp_path_factory):
    """Input tables, and the stored tables that have no statement of their own."""
    con = duck_connection(folder)
    build = warehouse.warehouse_build(spark, folder)
    copies = tmp_path_factory.mktemp("tables")
    for name in STORED:
        # Stored tables lack their surrogate keys, which the build computes on reading.
        path = f"{copies}/{name}"
        build.table(name).write.parquet(path)
        con.execute(
            f"create view {name} as select * from read_parquet('{path}/**/*.parquet', hive_partitioning = false)"
        )
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = JOBS[name](spark, folder)
    want = duck.execute(reference_sql(name)).df()
    assert differences(got, want) == []
