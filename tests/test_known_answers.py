"""End-to-end known answers on the invented one-company history."""

from __future__ import annotations

import datetime as dt

import pytest

import scenario
from vintage.operators import checks
from vintage.plans import quality, reports, warehouse

D = dt.date


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = scenario.write_scenario(str(tmp_path_factory.mktemp("scenario")))
    return warehouse.warehouse_build(spark, folder), folder


def test_row_counts_through_the_chain(built):
    b, _ = built
    assert b.staged_facts().count() == 35  # 38 values less the press release, an unmapped tag, a repeat
    assert b.mapped_facts().count() == 34  # one of two revenue tags in the annual report
    versions = b.fact_versions()
    assert versions.select("fact_key").distinct().count() == 30
    assert versions.count() == 33
    assert b.derived_q4().count() == 1
    assert b.fundamentals().count() == 32  # without the two nine-month facts


def test_quarantine_is_empty_and_unwanted_rows_drop(built):
    b, _ = built
    assert b.quarantine().count() == 0
    assert b.staged_facts().filter("form = '8-K' or concept = 'FinishedGoodsOnHand'").count() == 0


def test_annual_revenue_before_and_after_the_amendment(spark, built):
    _, folder = built
    for day, value in ((D(2022, 12, 15), 760e6), (D(2022, 12, 16), 748e6)):
        known = reports.as_of_lookup(spark, folder, "KELPRW", day)
        rows = known.filter("metric = 'revenue' and period_end = date'2022-06-30'").collect()
        assert [r.value for r in rows] == [value]


def test_a_reported_fourth_quarter_is_not_derived(built):
    b, _ = built
    derived = b.derived_q4().collect()
    assert [(r.metric, r.value, r.valid_from, r.valid_to) for r in derived] == [
        ("net_income", 9e6, D(2022, 9, 8), None)
    ]
    quarters = b.fundamentals().filter("period_grain = 'quarter' and period_end = date'2022-06-30'").collect()
    assert {(r.metric, r.value) for r in quarters} == {("revenue", 204e6), ("net_income", 9e6)}


def test_version_flags(built):
    b, _ = built
    v = b.fact_versions()
    assert [(r.metric, r.period_end, r.value) for r in v.filter("is_tag_switch").collect()] == [
        ("revenue", D(2021, 6, 30), 705e6)
    ]
    assert [(r.metric, r.value) for r in v.filter("is_scale_error").collect()] == [("diluted_shares", 50_000)]
    # Rounding noise confirms the first quarter instead of opening a version.
    quarter = v.filter("metric = 'revenue' and period_end = date'2021-09-30'").collect()
    assert [(r.times_reported, r.value) for r in quarter] == [(2, 180e6)]
    # The predecessor's history belongs to its successor.
    old = v.filter("metric = 'net_income' and period_end = date'2019-06-30'").collect()
    assert [(r.cik, r.value) for r in old] == [(scenario.CIK, 32e6)]


def test_screen_with_a_gap_a_loss_and_a_zero(built):
    b, _ = built
    screen = {r.as_of_date: r for r in b.monthly_screen().collect()}
    assert D(2019, 8, 31) not in screen
    # Fiscal 2020 is missing, so there are no average assets and no year to compare with.
    r = screen[D(2021, 9, 30)]
    assert (r.f_roa_positive, r.f_cfo_positive, r.f_cash_exceeds_earnings) == (None, 0, None)
    assert (r.f_score, r.f_score_signals_available) == (0, 1)
    assert (r.total_debt, r.total_debt_source) == (250e6, "long_term_debt_incl_current")
    r = screen[D(2022, 9, 30)]
    assert r.fiscal_year_end == D(2022, 6, 30)
    assert (r.f_roa_positive, r.f_cfo_positive, r.f_cash_exceeds_earnings) == (1, 1, 1)
    assert (r.f_liquidity_improving, r.f_margin_improving, r.f_no_dilution) == (1, 1, None)
    assert (r.total_debt, r.total_debt_source) == (240e6, "noncurrent_plus_current")
    assert r.gross_margin == pytest.approx(247 / 760)
    assert r.net_margin == pytest.approx(30 / 760)
    assert r.debt_to_equity == pytest.approx(240 / 500)
    assert r.accruals_ratio == pytest.approx((30 - 41) / 1050)
    # The amendment lowers revenue, and with it raises the margin.
    assert screen[D(2022, 12, 31)].gross_margin == pytest.approx(247 / 748)


def test_score_history_reasons(spark, built):
    _, folder = built
    rows = reports.export_screen_history(spark, folder).collect()
    assert [r.as_of_date for r in rows] == sorted(r.as_of_date for r in rows)
    reasons = {r.as_of_date: r.change_reason for r in rows}
    assert reasons[D(2021, 10, 31)] == "No change"
    assert reasons[D(2022, 9, 30)] == "New annual report"


def test_restatement_counts(spark, built):
    _, folder = built
    s = reports.restatement_summary(spark, folder).collect()[0]
    # Changed: two revenues, the share count, and the quarter that differs by ten dollars.
    assert (s.total_reports, s.first_reports, s.unchanged_rereports, s.changed_values) == (34, 30, 0, 4)
    total = reports.version_summary(spark, folder).collect()[0]
    assert total.metric is None
    assert (total.facts, total.facts_ever_restated, total.restatements) == (30, 3, 3)
    assert total.pct_facts_restated == pytest.approx(10.0)
    assert (total.tag_switches, total.scale_errors) == (1, 1)


def test_probes_answer_or_null(spark, built):
    _, folder = built
    got = {r.probe_id: r.value for r in reports.as_of_join_probes(spark, folder).collect()}
    assert got == {1: 760e6, 2: 748e6, 3: 1100e6, 4: None}


def test_expected_answers_that_fail_are_listed(spark, built):
    b, _ = built
    day = D(2022, 10, 1)
    rows = [  # (id, target, item, grain, period end, day, expectation, value), made up for the test
        (1, "fundamentals", "revenue", "annual", D(2022, 6, 30), day, "equals", 760e6),
        (2, "fundamentals", "revenue", "annual", D(2022, 6, 30), day, "equals", 748e6),
        (3, "fundamentals", "revenue", "annual", D(2020, 6, 30), day, "exists", None),
        (4, "fundamentals", "revenue", "annual", D(2020, 6, 30), day, "absent", None),
        (5, "fundamentals", "total_assets", "instant", D(2022, 6, 30), day, "absent", None),
        (6, "monthly_screen", "f_score", None, None, D(2021, 9, 30), "equals", 0.0),
        (7, "monthly_screen", "f_score", None, None, D(2019, 8, 31), "exists", None),
    ]
    schema = (
        "check_id long, target string, item string, period_grain string, period_end date, as_of_date date, "
        "expectation string, expected_value double, ticker string"
    )
    expected = spark.createDataFrame([(*r, "KELPRW") for r in rows], schema)
    failed = checks.check_answers(expected, b.fundamentals(), b.monthly_screen()).collect()
    assert {(r.check_id, r.problem) for r in failed} == {(2, "mismatch"), (3, "missing"), (5, "unexpected"), (7, "missing")}


def test_data_tests_pass(spark, built):
    _, folder = built
    result = {r.check: r.violations for r in quality.run_data_tests(spark, folder).collect()}
    assert len(result) == 10
    assert all(v == 0 for v in result.values()), result


def test_probe_answers_match_a_replay_of_the_reports(spark, built):
    _, folder = built
    assert quality.check_probe_answers(spark, folder).count() == 0


def test_csv_exports_have_labelled_headers(spark, built):
    import csv
    import glob

    from vintage.operators.screen_reports import HISTORY_LABELS, SCREEN_LABELS

    b, folder = built
    reports.export_screen_latest(spark, folder)
    reports.export_screen_history(spark, folder)
    reports.export_restatement_breakdown(spark, folder)
    expected = {
        "screen_latest": (SCREEN_LABELS, 1),
        "screen_history": (HISTORY_LABELS, b.monthly_screen().count()),
        "restatement_breakdown": (reports.BREAKDOWN_LABELS, 12),  # metrics with facts
    }
    for name, (labels, rows) in expected.items():
        files = glob.glob(f"{b.store.path('exports/' + name)}/*.csv")
        table = []
        for file in sorted(files):
            with open(file, newline="", encoding="utf-8") as fh:
                head, *lines = csv.reader(fh)
            assert head == list(labels)
            table += lines
        assert len(table) == rows
        if name != "restatement_breakdown":  # outer and doubled spaces of a name stay
            assert " Kelp Harbour  Foods " in table[-1]
