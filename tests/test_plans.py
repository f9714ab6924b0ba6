"""Physical plan shape of the main jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

import scenario
from vintage.operators import mapping, quarters, snapshots, staging, versions
from vintage.plans import quality, refresh, reports, warehouse
from vintage.sources import storage
from vintage.streaming import facts

BANNED = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = scenario.write_scenario(str(tmp_path_factory.mktemp("plans")))
    return warehouse.warehouse_build(spark, folder), folder


def test_version_history_has_one_shuffle(built):
    b, _ = built
    text = plan_text(versions.build_fact_versions(b.mapped_facts()))
    shuffles = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(shuffles) == 1 and "hashpartitioning(cik" in shuffles[0]


def test_mapping_windows_share_one_shuffle(built):
    b, _ = built
    text = plan_text(mapping.map_facts(b.staged_facts(), b.inputs.concept_map))
    assert sum(1 for line in text.splitlines()
               if "Arguments: hashpartitioning(cik" in line) == 1


@pytest.mark.parametrize("job", [
    "monthly_screen", "annual_monthly", "derived_q4", "fundamentals", "companies",
])
def test_no_python_or_nested_loops_in_build(built, job):
    b, _ = built
    builders = {
        "monthly_screen": lambda: warehouse.screen.build_monthly_screen(b.annual_monthly(), b.companies()),
        "annual_monthly": lambda: snapshots.build_annual_monthly(b.fundamentals()),
        "derived_q4": lambda: warehouse.quarters.derive_q4(b.fact_versions(), b.inputs.concept_map),
        "fundamentals": lambda: warehouse.quarters.build_fundamentals(b.fact_versions(), b.derived_q4()),
        "companies": lambda: warehouse.dimensions.build_companies(b.staged_facts(), b.inputs.company_universe),
    }
    text = plan_text(builders[job]())
    assert not any(word in text for word in BANNED)


@pytest.mark.parametrize("name", [
    "as_of_join_probes", "largest_restatements", "concept_switches", "coverage_by_company",
    "export_screen_history", "known_value_changes",
])
def test_no_python_or_nested_loops_in_reports(spark, built, name):
    _, folder = built
    text = plan_text(getattr(reports, name)(spark, folder))
    assert not any(word in text for word in BANNED)


def test_lookup_filters_reach_the_scan(spark, built):
    _, folder = built
    text = plan_text(reports.as_of_lookup(spark, folder))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "EqualTo(ticker" in pushed and "LessThanOrEqual(valid_from" in pushed


def test_screen_at_date_reads_one_year_partition(spark, built):
    _, folder = built
    text = plan_text(reports.screen_at_date(spark, folder, dt.date(2023, 3, 31)))
    assert "PartitionFilters: [isnotnull(as_of_year" in text and "= 2023)" in text


@pytest.mark.parametrize("name", ["staging", "mapped_facts", "fact_versions", "derived_q4", "fundamentals"])
def test_stored_tables_leave_surrogate_keys_to_their_readers(spark, built, name):
    b, _ = built
    table = b.table(name)
    keys = {"fact_id", "metric_fact_id", "version_id", "fact_key"} & set(table.columns)
    assert keys and not keys & set(spark.read.parquet(b.store.path(name)).columns)
    rebuilt = {
        "staging": lambda: staging.stage_facts(b.inputs.reported_facts, b.inputs.concept_map, b.inputs.predecessor_registrants),
        "mapped_facts": lambda: mapping.map_facts(b.staged_facts(), b.inputs.concept_map),
        "fact_versions": lambda: versions.build_fact_versions(b.mapped_facts()),
        "derived_q4": lambda: quarters.derive_q4(b.fact_versions(), b.inputs.concept_map),
        "fundamentals": lambda: quarters.build_fundamentals(b.fact_versions(), b.derived_q4()),
    }[name]()
    assert table.columns == rebuilt.columns
    assert sorted(map(str, table.collect())) == sorted(map(str, rebuilt.collect()))


def test_screen_deals_fiscal_years_by_company(built):
    b, _ = built
    text = plan_text(warehouse.screen.align_fiscal_years(b.annual_monthly()))
    shuffles = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(shuffles) == 1 and "hashpartitioning(cik" in shuffles[0] and "as_of_date" not in shuffles[0]


def test_filing_index_moves_each_row_once(spark, built):
    _, folder = built
    text = plan_text(reports.filing_index(spark, folder))
    assert "Expand" not in text and text.count("Arguments: hashpartitioning(") == 1


def test_unmapped_tags_are_dealt_by_company_before_they_are_counted(spark, built):
    _, folder = built
    text = plan_text(reports.unmapped_concept_census(spark, folder))
    dealt = [line for line in text.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(dealt) == 1 and "ticker" in dealt[0] and "Expand" not in text


def test_trailing_sums_move_quarters_once(spark, built):
    _, folder = built
    text = plan_text(reports.trailing_twelve_months(spark, folder))
    dealt = [line for line in text.splitlines() if "Arguments: hashpartitioning(cik" in line]
    assert len(dealt) == 1 and "SortMergeJoin" not in text


def test_version_history_is_sorted_once(built):
    b, _ = built
    text = plan_text(versions.build_fact_versions(b.mapped_facts()))
    assert sum(1 for line in text.splitlines() if line.endswith(") Sort")) == 1 and "Aggregate" not in text


@pytest.mark.parametrize("name", ["check_unique", "check_one_current", "check_contiguous", "check_no_overlap"])
def test_checks_move_no_hash_keys(spark, built, name):
    _, folder = built
    text = plan_text(getattr(quality, name)(spark, folder))
    dealt = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert dealt and not any(key in line for line in dealt for key in ("fact_id", "fact_key", "version_id"))


def test_timeline_moves_reports_and_versions_once_without_hash_keys(spark, built):
    _, folder = built
    text = plan_text(reports.fact_timeline(spark, folder))
    dealt = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(dealt) == 1 and "period_end" in dealt[0] and "Scan ExistingRDD" not in text


def test_tag_pairs_are_dealt_by_company_and_year(spark, built):
    _, folder = built
    text = plan_text(reports.tag_equivalence(spark, folder))
    dealt = [line for line in text.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 1 and "accession_number" not in dealt[0] and "SortMergeJoin" not in text


def test_repeats_are_dealt_before_they_are_counted(spark, built):
    _, folder = built
    text = plan_text(reports.duplicate_report_census(spark, folder))
    assert any("REPARTITION_BY_NUM" in line and "hashpartitioning(cik" in line for line in text.splitlines())


def _moves_by_company(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if re.search(r"hashpartitioning\((cik|period_end)", line)]


def test_tables_made_from_dealt_rows_move_none(spark, tmp_path):
    folder = scenario.write_scenario(str(tmp_path))
    b = warehouse.warehouse_build(spark, folder)
    staged, mapped = staging.accepted_facts(b.dealt("staging")), b.dealt("mapped_facts")
    number = "spark.sql.shuffle.partitions"
    before = spark.conf.get(number)
    spark.conf.set(number, "5")  # not the number of tasks that the rows are dealt to
    try:
        assert _moves_by_company(mapping.map_facts(staged, b.inputs.concept_map, dealt=True)) == []
        assert _moves_by_company(versions.build_fact_versions(mapped, dealt=True)) == []
        assert _moves_by_company(reports.report_revisions(spark, folder)) == []
    finally:
        spark.conf.set(number, before)


def test_a_session_that_did_not_store_the_rows_deals_them_again(spark, tmp_path):
    folder = scenario.write_scenario(str(tmp_path))
    b = warehouse.warehouse_build(spark, folder)
    expected = sorted(map(str, versions.build_fact_versions(b.mapped_facts()).collect()))
    for name in warehouse.KEPT_DEALT:
        spark.sql(f"DROP TABLE {storage._table_name(b.store.path(name))}")
    assert len(_moves_by_company(b.dealt("mapped_facts"))) == 1
    assert sorted(map(str, b.fact_versions().collect())) == expected


@pytest.mark.parametrize("job", ["refresh", "stream"])
def test_rows_of_touched_companies_are_picked_where_they_lie(spark, tmp_path, monkeypatch, job):
    """One company may have a large share of all rows, so they must not gather by ticker."""
    plans, stage = [], staging.stage_facts

    def noted(raw, *args):
        plans.append(plan_text(raw))
        return stage(raw, *args)

    monkeypatch.setattr(staging, "stage_facts", noted)
    folder = scenario.write_scenario(str(tmp_path))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        if job == "refresh":
            refresh.refresh_warehouse(spark, folder, dt.datetime(2022, 1, 1))
        else:
            facts.stream_revision_alerts(spark, folder, buckets=4)
    finally:
        spark.conf.set(threshold, before)
    picks = re.findall(r"\) (\w+)\nLeft keys \[1\]: \[ticker#\d+\]\nRight keys.*\nJoin type: LeftSemi", plans[-1])
    assert "BroadcastHashJoin" in picks and "SortMergeJoin" not in picks
