"""Edge cases of single operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from vintage.functions import round_half_away, strict_date
from vintage.operators import checks, snapshots, versions
from vintage.operators.mapping import classify_period_grain
from vintage.operators.ranking import global_rank
from vintage.sources import documents

D = dt.date


def test_strict_date_rejects_other_layouts(spark):
    df = spark.createDataFrame(
        [("2021-02-28",), ("2021-02-30",), ("20210228",), (" 2021-02-28",), ("2021-2-28",),
         ("2020-02-29",), (None,)],
        "s string",
    )
    got = [r.d for r in df.select(strict_date("s").alias("d")).collect()]
    assert got == [D(2021, 2, 28), None, None, None, None, D(2020, 2, 29), None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (None,)], "x double")
    got = [r.y for r in df.select(round_half_away("x", 2).alias("y")).collect()]
    assert got == [0.13, -0.13, 2.5, None]


def _series(spark, values):
    rows = [Row(k="a", t=i, v=float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([100, 100.009, 100.018, 100], [1, 1, 1, 2]),  # drift: two versions, both valued 100
        ([100, 100.011], [1, 2]),  # just over the tolerance
        ([100, 100.01], [1, 1]),  # exactly at the tolerance
        ([0, 0], [1, 1]),  # two zeros are no change
        ([0, 5], [1, 2]),
        ([5, -5], [1, 2]),  # sign flip
        ([1, 2, 1], [1, 2, 3]),  # A -> B -> A
    ],
)
def test_version_numbering(spark, values, expected):
    out = versions.number_versions(_series(spark, values), ["k"], "t", "v", 0.0001)
    assert [r.version_number for r in out.orderBy("t").collect()] == expected


@pytest.mark.parametrize(
    "value, current, flagged",
    [
        (1e3, 1e6, True),
        (1e9, 1e3, True),
        (1e12, 1.0, True),
        (1e-3, 1.0, True),
        (100.0, 1.0, False),
        (0.0, 1e6, False),
        (-1e3, 1e6, True),
        (1e6, 1e6, False),
    ],
)
def test_scale_error_rule(spark, value, current, flagged):
    df = spark.createDataFrame([(value, current)], "v double, c double")
    expr = versions.scale_error(F.col("v"), F.col("c"), F.lit(False), 0.02)
    assert df.select(expr.alias("s")).first().s is flagged


def test_current_version_is_never_a_scale_error(spark):
    df = spark.createDataFrame([(1e3, 1e6)], "v double, c double")
    expr = versions.scale_error(F.col("v"), F.col("c"), F.lit(True), 0.02)
    assert df.select(expr.alias("s")).first().s is False


@pytest.mark.parametrize(
    "days, annual, grain",
    [
        (79, False, "year_to_date"), (80, False, "quarter"), (100, False, "quarter"),
        (101, False, "year_to_date"), (349, True, "year_to_date"), (350, True, "annual"),
        (380, True, "annual"), (381, True, "year_to_date"), (365, False, "trailing_twelve_months"),
    ],
)
def test_period_grain_bands(spark, days, annual, grain):
    df = spark.createDataFrame([(D(2020, 1, 1), days, annual)],
                               "period_start date, duration_days long, is_annual boolean")
    assert classify_period_grain(df).first().period_grain == grain


def test_instant_grain(spark):
    df = spark.createDataFrame([(None, None, False)],
                               "period_start date, duration_days long, is_annual boolean")
    assert classify_period_grain(df).first().period_grain == "instant"


@pytest.mark.parametrize(
    "lo, hi, expected",
    [
        (D(2020, 1, 31), D(2020, 3, 31), [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)]),
        (D(2020, 2, 1), D(2020, 2, 28), []),  # no month-end inside
        (D(2020, 2, 29), D(2020, 2, 29), [D(2020, 2, 29)]),
        (D(2020, 3, 30), D(2020, 4, 29), [D(2020, 3, 31)]),
        (D(2020, 5, 1), D(2020, 4, 1), []),  # empty window
    ],
)
def test_month_ends_between(spark, lo, hi, expected):
    df = spark.createDataFrame([(lo, hi)], "lo date, hi date")
    got = df.select(snapshots.month_ends_between(F.col("lo"), F.col("hi")).alias("m")).first().m
    assert got == expected


def test_month_end_snapshots_match_a_range_join(spark):
    """Per-row expansion against a brute-force join to every month-end."""
    rows = []
    for i in range(60):
        vf = D(2010, 1, 1) + dt.timedelta(days=37 * i)
        vt = None if i % 5 == 0 else vf + dt.timedelta(days=(i * 13) % 400)
        rows.append((i, vf, vt))
    versions_df = spark.createDataFrame(rows, "id int, valid_from date, valid_to date")
    horizon = D(2016, 6, 15)
    got = {
        (r.id, r.as_of_date)
        for r in snapshots.month_end_snapshots(versions_df, D(2010, 1, 31), horizon).collect()
    }
    month_ends = []
    d = D(2010, 1, 31)
    while d <= horizon:
        month_ends.append(d)
        nxt = D(d.year + (d.month == 12), d.month % 12 + 1, 1)
        d = D(nxt.year + (nxt.month == 12), nxt.month % 12 + 1, 1) - dt.timedelta(days=1)
    want = {
        (i, m) for i, vf, vt in rows for m in month_ends if vf <= m and (vt is None or m < vt)
    }
    assert got == want


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("x"), F.col("id")
    ).repartition(7)
    ranked = global_rank(df, [F.col("x").desc(), F.col("id").asc()])
    got = sorted((r.x, r.rank) for r in ranked.collect())
    assert got == [(x, 5000 - x) for x in range(5000)]


def test_flatten_skips_invalid_documents(spark):
    # Bodies invented for the test, one of them cut short.
    docs = spark.createDataFrame(
        [
            ("ABC.json", '{"cik": 12, "entityName": "A", "facts": {"core-gaap": {"X": {"units": '
             '{"USD": [{"end": "2020-12-31", "val": 5, "accn": "a", "form": "10-K", "filed": '
             '"2021-02-01"}, {"start": "2020-01-01", "end": "2020-12-31", "val": 6, "accn": "a",'
             ' "form": "10-K", "filed": "2021-02-01", "frame": "CY2020"}]}}}}}', None),
            ("ABC__0000000007.json", '{"cik": "0000000007", "entityName": "B"}', None),
            ("BAD.json", '{"cik": 1, "facts": {"core-gaap": {', None),
        ],
        "file_name string, body string, landed_at timestamp_ntz",
    )
    flat = documents.flatten_documents(docs).collect()
    assert len(flat) == 2
    assert {r.cik for r in flat} == {"0000000012"}
    assert {r.ticker for r in flat} == {"ABC"}
    assert sorted(((r.period_start or ""), (r.frame or ""), r.value) for r in flat) == [
        ("", "", 5.0), ("2020-01-01", "CY2020", 6.0)]
    assert [r.file_name for r in documents.unreadable_documents(docs).collect()] == ["BAD.json"]


def test_checks_report_broken_versions(spark):
    rows = [
        ("v1", "f", 1, 10.0, None, D(2020, 1, 2), D(2020, 6, 1), False),
        ("v2", "f", 3, 10.0005, 10.0, D(2020, 6, 2), None, True),  # misnumbered, gap, tiny change
        ("v3", "g", 1, 5.0, None, D(2020, 1, 2), None, True),
        ("v4", "g", 2, 6.0, 5.0, D(2020, 2, 2), None, True),  # two current versions
    ]
    v = spark.createDataFrame(
        rows,
        "version_id string, fact_key string, version_number int, value double, "
        "previous_version_value double, valid_from date, valid_to date, is_current boolean",
    )
    assert {r.version_id for r in checks.check_versions_differ(v).collect()} == {"v2"}
    assert {(r.fact_key, r.current_versions) for r in checks.check_one_current(v).collect()} == {
        ("g", 2)}
    assert {r.version_id for r in checks.check_contiguous(v).collect()} == {"v1", "v2", "v3"}


def test_check_concept_map_finds_both_problems(spark):
    cm = spark.createDataFrame(
        [("m", "a", 1, "USD", "duration"), ("m", "b", 1, "shares", "duration"),
         ("n", "c", 1, "USD", "instant")],
        "metric string, source_concept string, priority int, unit string, balance_type string",
    )
    got = {(r.metric, r.problem) for r in checks.check_concept_map(cm).collect()}
    assert got == {("m", "mixed unit or balance type"), ("m", "duplicate priority 1")}


def test_check_expected_reports_each_kind_of_failure(spark):
    actual = spark.createDataFrame([(1, 10.0), (2, None), (3, 5.0)], "k int, v double")
    expected = spark.createDataFrame(
        [(1, 10.0, True), (2, None, True), (3, 6.0, True), (4, 1.0, True), (5, None, False),
         (1, None, False)],
        "k int, v double, must_exist boolean",
    )
    got = {(r.k, r.problem) for r in checks.check_expected(actual, expected, ["k"], ["v"]).collect()}
    assert got == {(3, "mismatch"), (4, "missing"), (1, "unexpected")}


def test_landed_json_files_round_trip(spark, test_data_dir, scratch):
    """Documents written out as files and read back flatten to the same rows."""
    import os

    table = spark.read.parquet(os.path.join(test_data_dir, "sf0.01", "filing_documents.parquet"))
    for row in table.select("file_name", "body").collect():
        with open(os.path.join(scratch, row.file_name), "w", encoding="utf-8") as fh:
            fh.write(row.body)
    landed = documents.read_landed_files(spark, scratch)
    assert sorted(r.file_name for r in landed.collect()) == sorted(
        r.file_name for r in table.select("file_name").collect())
    a = documents.flatten_documents(landed).toPandas()
    b = documents.flatten_documents(table)
    from compare import differences
    assert differences(b, a) == []


def test_mapping_table_csv_keeps_leading_zeros(spark, scratch):
    import os

    from vintage.sources.tables import PREDECESSOR_SCHEMA, read_csv_table

    path = os.path.join(scratch, "predecessors.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Invented registrants for the test; the note holds a quoted comma.
        fh.write('ticker,cik,company_name,note\n')
        fh.write('ABCDEF,0000000042,"Old Co, Inc.","moved, then ""renamed"""\n')
    rows = read_csv_table(spark, path, PREDECESSOR_SCHEMA).collect()
    assert [(r.cik, r.company_name, r.note) for r in rows] == [
        ("0000000042", "Old Co, Inc.", 'moved, then "renamed"')]


def test_chunked_numbering_matches_window_on_a_hot_series(spark):
    """One series holds most rows and spans several range chunks."""
    rows = [("hot", i, float((i * 37) % 5 // 2) * 100.0) for i in range(6000)]
    rows += [(f"k{j}", i, float(i % 3)) for j in range(20) for i in range(15)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(5)
    # Keep the eight range chunks apart; on small test data adaptive execution
    # would merge them into one and no chunk border would be crossed.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunks = df.repartitionByRange("k", "t").filter(F.col("k") == "hot").select(
            F.spark_partition_id().alias("p")).distinct().count()
        chunked = versions.number_versions_chunked(df, ["k"], "t", "v", 0.0001)
        a = sorted((r.k, r.t, r.version_number) for r in chunked.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert chunks > 3
    plain = versions.number_versions(df, ["k"], "t", "v", 0.0001)
    b = sorted((r.k, r.t, r.version_number) for r in plain.collect())
    assert a == b
    assert max(n for k, _, n in a if k == "hot") > 1000
    nxt = versions.next_version_start(
        versions.collapse_versions(chunked, ["k"], "t", ["v"]).withColumn("start", F.col("first_t")),
        ["k"], "start",
    )
    assert nxt.filter("is_current").count() == 21


def test_exact_median_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.integers(0, 50, 1001)]
    rows += [("b", float(x)) for x in rng.normal(size=400)]
    rows += [("c", 7.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    from vintage.operators.stats import exact_median

    got = {r.g: r.median for r in exact_median(df, ["g"], "x").collect()}
    for g in ("a", "b", "c"):
        want = float(np.median([x for k, x in rows if k == g and x is not None]))
        assert got[g] == pytest.approx(want)
    assert "d" not in got


def test_version_summary_of_an_empty_history_has_a_total_row(spark):
    from vintage.operators import audits

    empty = spark.createDataFrame(
        [], "metric string, fact_key string, is_restatement boolean, is_tag_switch boolean, "
            "is_scale_error boolean")
    rows = audits.version_summary(empty).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.metric is None and r.facts == 0 and r.pct_facts_restated is None
    assert (r.restatements, r.tag_switches, r.scale_errors) == (0, 0, 0)


def test_top_k_restatements_equal_the_head_of_the_full_ranking(spark):
    from vintage.operators import audits

    rows = []
    for i in range(300):
        prev = float((i * 7) % 50)
        rows.append((f"{i:010d}", "revenue", D(2020, 12, 31), D(2021, 1, 1) + dt.timedelta(days=i % 9),
                     f"a-{i}", "10-K", "T", float(prev + (i % 13) - 6), prev))
    df = spark.createDataFrame(
        rows, "cik string, metric string, period_end date, filed_date date, "
              "accession_number string, form string, ticker string, value double, "
              "previous_value double",
    ).withColumn("period_start", F.lit(None).cast("date")).repartition(4)
    full = [tuple(r) for r in audits.largest_restatements(df).orderBy("rank").collect()]
    top = [tuple(r) for r in audits.largest_restatements(df, 25).orderBy("rank").collect()]
    assert top == full[:25]


def test_global_rank_of_many_rows_with_more_columns(spark):
    rows = spark.range(0, 2_000_000, 1, 16).select(
        F.xxhash64("id").alias("key"), "id", F.concat(F.lit("text "), "id").alias("other")
    )
    ranked = global_rank(rows, [F.col("key").asc(), F.col("id").asc()])
    got = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (2_000_000, 1, 2_000_000)


def test_checks_report_bad_rows(spark):
    day = dt.date(2023, 3, 31)
    # A screen with a repeated month-end and a score above its signals, made up for the test.
    screen = spark.createDataFrame(
        [("AAAAAA", "1", day, 3, 5), ("AAAAAA", "1", day, 3, 5), ("BBBBBB", "2", day, 7, 5)],
        "ticker string, cik string, as_of_date date, f_score int, f_score_signals_available int",
    )
    assert {(r.ticker, r.problem) for r in checks.check_screen(screen).collect()} >= {("BBBBBB", "score out of range")}
    assert checks.check_screen(screen).filter("ticker = 'AAAAAA'").count() == 1
