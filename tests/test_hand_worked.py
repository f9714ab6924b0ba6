"""Rows made up for each rule, with the answer worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintage.config import COVERAGE_METRICS, METRICS
from vintage.operators import audits, checks, dimensions, lookups, quarters, screen_reports, snapshots

D = dt.date


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# -- data checks on bad rows ---------------------------------------------------------
def test_repeated_values_are_listed_with_their_type_as_text(spark):
    t = spark.createDataFrame(
        [("a", D(2020, 1, 2)), ("a", D(2020, 1, 2)), ("b", None), (None, None), (None, D(2021, 5, 6))], "k string, d date"
    )
    assert rows_of(checks.check_unique([("t.k", t, "k"), ("t.d", t, "d")])) == {("t.k", "a", 2), ("t.d", "2020-01-02", 2)}


def test_null_counts_name_only_columns_with_nulls(spark):
    t = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, n int")
    assert rows_of(checks.check_not_null([("t", t, ["k", "n"])])) == {("t.k", 2)}


def test_values_outside_the_list_are_counted(spark):
    t = spark.createDataFrame([("10-K",), ("10-k",), ("10-k",), (None,), ("8-K",)], "form string")
    assert rows_of(checks.check_accepted_values([("t.form", t, "form", ["10-K"])])) == {("t.form", "10-k", 2), ("t.form", "8-K", 1)}


def test_children_without_a_parent_are_counted(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "metric string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
    assert rows_of(checks.check_relationship([("t.metric", child, "metric", parent, "name")])) == {("t.metric", "b", 2)}


def test_one_scan_finds_what_the_four_column_checks_find(spark, scratch):
    rows = [("a", 1, D(2020, 1, 2)), ("a", None, D(2020, 1, 2)), ("b", 7, None), ("b", 7, None), (None, 7, D(2021, 1, 1))]
    spark.createDataFrame(rows, "k string, n int, d date").write.parquet(f"{scratch}/t")
    t, parent = spark.read.parquet(f"{scratch}/t"), spark.createDataFrame([("a",)], "name string")
    unique, not_null = [("t.k", t, "k"), ("t.d", t, "d")], [("t", t, ["k", "n"])]
    accepted, related = [("t.n", t, "n", [1, 2])], [("t.k", t, "k", parent, "name")]
    together = checks.check_columns(unique, not_null, accepted, related)
    want = {("check_unique", *r) for r in rows_of(checks.check_unique(unique))}
    want |= {("check_not_null", target, None, nulls) for target, nulls in rows_of(checks.check_not_null(not_null))}
    want |= {("check_accepted_values", *r) for r in rows_of(checks.check_accepted_values(accepted))}
    want |= {("check_relationship", *r) for r in rows_of(checks.check_relationship(related))}
    assert len(want) == 7 and rows_of(together) == want
    assert together._jdf.queryExecution().optimizedPlan().toString().count("Relation [k") == 1


def test_overlapping_and_empty_windows_are_listed_but_gaps_are_not(spark):
    windows = [
        ("gap-1", "gap", D(2020, 1, 1), D(2020, 2, 1)), ("gap-2", "gap", D(2020, 3, 1), None),
        ("over-1", "over", D(2020, 1, 1), D(2020, 3, 2)), ("over-2", "over", D(2020, 3, 1), None),
        ("open-1", "open", D(2020, 1, 1), None), ("open-2", "open", D(2020, 3, 1), None),
        ("none-1", "none", D(2020, 1, 1), D(2020, 1, 1)),
    ]
    table = spark.createDataFrame(windows, "version_id string, fact_key string, valid_from date, valid_to date")
    found = checks.check_no_overlap(table.withColumn("is_derived", F.lit(False)))
    assert {r.version_id for r in found.collect()} == {"over-1", "open-1", "none-1"}


# -- debt and income -----------------------------------------------------------------
@pytest.mark.parametrize(
    "known, total, source",
    [
        ({"long_term_debt_incl_current": 70, "long_term_debt": 50, "short_term_borrowings": 9}, 79, "long_term_debt_incl_current"),
        ({"long_term_debt": 50, "long_term_debt_current": 5, "commercial_paper": 3}, 58, "noncurrent_plus_current"),
        ({"long_term_debt": 50, "short_term_borrowings": 9, "commercial_paper": 3}, 59, "noncurrent_plus_current"),
        ({"total_debt_reported": 40, "long_term_debt_incl_leases": 33, "short_term_borrowings": 9}, 40, "company_reported_total"),
        ({"long_term_debt_incl_leases": 33, "short_term_borrowings": 9}, 42, "incl_finance_leases"),
        ({"short_term_borrowings": 9}, None, None),
    ],
)
def test_total_debt_takes_the_best_known_parts(spark, known, total, source):
    row = spark.range(1).select(*[F.lit(known.get(m)).cast("double").alias(m) for m in METRICS])
    got = snapshots.debt_and_income_choices(row).first()
    assert (got.total_debt, got.total_debt_source) == (total, source)


def test_income_with_minority_interests_fills_in(spark):
    rows = spark.createDataFrame([(5.0, 8.0), (None, 8.0), (None, None)], "net_income double, net_income_incl_nci double")
    others = [F.lit(None).cast("double").alias(m) for m in METRICS if not m.startswith("net_income")]
    got = snapshots.debt_and_income_choices(rows.select("*", *others)).select("net_income_used", "net_income_basis")
    assert rows_of(got) == {(5.0, "net_income"), (8.0, "net_income_incl_nci"), (None, None)}


# -- dimensions and coverage ---------------------------------------------------------
def test_companies_take_the_name_of_their_latest_filing(spark):
    staged = spark.createDataFrame(
        [
            ("AAAAAA", "2", "Old Name", D(2020, 1, 1), "z"),
            ("AAAAAA", "2", "New Name", D(2021, 1, 1), "b"),
            ("AAAAAA", "2", "Other Name", D(2021, 1, 1), "a"),
            ("BBBBBB", "9", "Unlisted", D(2021, 1, 1), "c"),
        ],
        "ticker string, cik string, entity_name string, filed_date date, accession_number string",
    )
    universe = spark.createDataFrame([("AAAAAA", "Energy"), ("CCCCCC", "Retail")], "ticker string, sector string")
    assert rows_of(dimensions.build_companies(staged, universe)) == {
        ("AAAAAA", "2", "New Name", "Energy"), ("BBBBBB", "9", "Unlisted", None)
    }


def test_calendar_marks_month_ends_of_a_leap_year(spark):
    end = spark.createDataFrame([(D(2024, 3, 1),)], "end date")
    days = [tuple(r) for r in dimensions.build_calendar(end, D(2024, 2, 28)).orderBy("date_day").collect()]
    assert days == [
        (D(2024, 2, 28), 2024, 1, 2, False), (D(2024, 2, 29), 2024, 1, 2, True), (D(2024, 3, 1), 2024, 1, 3, False)
    ]


FUNDAMENTALS = "ticker string, cik string, metric string, period_grain string, period_end date, value double, is_current boolean"


def test_coverage_looks_at_the_latest_current_year(spark):
    last, before = D(2023, 12, 31), D(2022, 12, 31)
    facts = spark.createDataFrame(
        [
            ("AAAAAA", "1", "revenue", "annual", last, 5.0, True),
            ("AAAAAA", "1", "total_assets", "instant", last, 5.0, True),
            ("AAAAAA", "1", "net_income", "annual", before, 5.0, True),
            ("AAAAAA", "1", "gross_profit", "annual", last, 5.0, False),
            ("AAAAAA", "1", "cost_of_revenue", "quarter", last, 5.0, True),
        ],
        FUNDAMENTALS,
    )
    companies = spark.createDataFrame([("AAAAAA", "1"), ("BBBBBB", "2")], "ticker string, cik string")
    got = {r.ticker: r.asDict() for r in lookups.coverage_by_company(facts, companies).collect()}
    assert {m for m in COVERAGE_METRICS if got["AAAAAA"][m] == "ok"} == {"revenue", "total_assets"}
    assert got["AAAAAA"]["fiscal_year_end"] == last and got["BBBBBB"]["fiscal_year_end"] is None
    assert all(got["BBBBBB"][m] == "MISSING" for m in COVERAGE_METRICS)


def test_commercial_paper_patterns(spark):
    days = [D(2020, 12, 31), D(2021, 12, 31), D(2022, 12, 31), D(2023, 12, 31)]
    values = [("short_term_borrowings", 0, 9), ("short_term_borrowings", 1, 9), ("commercial_paper", 1, 9),
              ("short_term_borrowings", 2, 9), ("commercial_paper", 2, 10), ("commercial_paper", 3, 4)]
    facts = spark.createDataFrame([("AAAAAA", "1", m, "instant", days[i], float(v), True) for m, i, v in values], FUNDAMENTALS)
    assert rows_of(lookups.commercial_paper_check(facts)) == {
        ("AAAAAA", "borrowings only", 1, days[0], days[0]),
        ("AAAAAA", "both: paper within borrowings", 1, days[1], days[1]),
        ("AAAAAA", "both: paper exceeds borrowings (likely reclassified)", 1, days[2], days[2]),
        ("AAAAAA", "commercial paper only", 1, days[3], days[3]),
    }


# -- restatements --------------------------------------------------------------------
def test_changed_reports_and_companies_by_metric(spark):
    reports = spark.createDataFrame(
        [("revenue", "A", 1.0, None), ("revenue", "A", 2.0, 1.0), ("revenue", "A", 3.0, 2.0), ("revenue", "B", 3.0, 4.0),
         ("revenue", "C", 3.0, 3.0), ("capex", "A", 3.0, 3.0)],
        "metric string, ticker string, value double, previous_value double",
    )
    assert [tuple(r) for r in audits.restatements_by_metric(reports).collect()] == [("revenue", 3, 2), ("capex", 0, 0)]


def test_breakdown_of_restatements(spark):
    # Fact "a": a scale error, its correction, then a revision with another tag; fact "b" is revised once; "c" never.
    versions = spark.createDataFrame(
        [("a", 1, False, False, True), ("a", 2, True, False, False), ("a", 3, True, True, False),
         ("b", 1, False, False, False), ("b", 2, True, False, False), ("c", 1, False, False, False)],
        "fact_key string, version_number int, is_restatement boolean, is_tag_switch boolean, is_scale_error boolean",
    ).withColumn("metric", F.lit("revenue"))
    flagged = audits.flag_scale_corrections(versions).where("replaces_scale_error")
    assert rows_of(flagged.select("fact_key", "version_number")) == {("a", 2)}
    assert rows_of(audits.restatement_breakdown(versions)) == {("revenue", 3, 2, 0.6667, 1, 1, 1)}


def test_current_values_a_thousand_times_off(spark):
    # Revenue reported in thousands once; the series of one value and the zero have nothing to be off from.
    values = [("1", "revenue", v) for v in (5e6, -6e6, 7e3, 8e6, 0.0)] + [("1", "capex", 3.0), ("2", "revenue", 4e9)]
    rows = [(f"v{i}", f"{i}", *v) for i, v in enumerate(values)]
    versions = spark.createDataFrame(rows, "version_id string, accession_number string, cik string, metric string, value double").select(
        "*", F.lit("A").alias("ticker"), F.lit("annual").alias("period_grain"), F.lit(True).alias("is_current"),
        F.lit(None).cast("date").alias("period_start"), F.lit(D(2020, 12, 31)).alias("period_end"),
    )
    for factor in (1.0, 37.0):
        scaled = versions.withColumn("value", F.col("value") * factor)
        row, = audits.suspect_current_values(scaled).collect()
        assert (row.version_id, row.power_of_ten, row.series_values) == ("v2", -3, 4)
        assert row.typical_value == 5.5e6 * factor and row.suggested_value == pytest.approx(7e6 * factor)


def test_quarters_must_cover_a_period_without_a_gap(spark):
    days = [D(2020, 1, 1), D(2020, 4, 1), D(2020, 7, 1), D(2020, 10, 1), D(2021, 1, 1)]
    last = [d - dt.timedelta(days=1) for d in days]
    rows = [("quarter", days[i], last[i + 1], 10.0 + i) for i in range(4)]
    rows += [("quarter", days[0], D(2020, 3, 21), 99.0)]  # the longer quarter with this start counts
    rows += [("year_to_date", days[0], last[2], 21.0), ("annual", days[0], last[4], 46.5), ("annual", D(2020, 1, 2), last[4], 46.0),
             ("year_to_date", days[3], D(2021, 3, 31), 50.0), ("instant", None, last[4], 5.0)]
    versions = spark.createDataFrame([(f"v{i}", *r) for i, r in enumerate(rows)],
                                     "version_id string, period_grain string, period_start date, period_end date, value double")
    versions = versions.select("*", F.lit("A").alias("ticker"), F.lit("1").alias("cik"), F.lit("revenue").alias("metric"), F.lit(True).alias("is_current"))
    concept_map = spark.createDataFrame([("revenue", "duration", "USD")], "metric string, balance_type string, unit string")
    found = quarters.reconcile_period_sums(versions, concept_map).select("version_id", "quarters", "quarters_sum", "difference", "agrees")
    assert rows_of(found) == {("v5", 2, 21.0, 0.0, True), ("v6", 4, 46.0, 0.5, False)}


def test_reasons_for_a_changed_score(spark, monkeypatch):
    monkeypatch.setattr(screen_reports, "screen_report_columns", lambda: [F.col("ticker"), F.col("as_of_date")])
    months = [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 31), D(2023, 4, 30), D(2023, 5, 31)]
    scores = [(5, 2021), (5, 2022), (7, 2022), (4, 2023), (4, 2023)]
    screen = spark.createDataFrame(
        [("AAAAAA", m, s, D(y, 12, 31)) for m, (s, y) in zip(months, scores)],
        "ticker string, as_of_date date, f_score int, fiscal_year_end date",
    )
    got = {r.as_of_date: (r.f_score_change, r.change_reason) for r in screen_reports.screen_history(screen).collect()}
    same, year = "No change", "New annual report"
    assert [got[m] for m in months] == [(None, same), (0, same), (2, "Revised data for same fiscal year"), (-3, year), (0, same)]
