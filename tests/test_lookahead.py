"""Hindsight scores against a screen that knows only fiscal years up to the scored one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vintage.operators import screen
from vintage.plans import reports, warehouse


def test_bias_compares_with_todays_values_of_the_same_year(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    build = warehouse.warehouse_build(spark, folder)
    rows = reports.screen_lookahead_bias(spark, folder).cache()
    last = rows.agg(F.max("as_of_date")).first()[0]
    assert rows.count() == build.monthly_screen().count()
    assert rows.filter((F.col("as_of_date") == last) & (F.col("score_bias") != 0)).count() == 0
    hindsight = rows.groupBy("cik", "fiscal_year_end").agg(
        F.count_distinct(F.struct("hindsight_f_score", "hindsight_signals_available")).alias("n")
    )
    assert hindsight.filter("n > 1").count() == 0

    got = {(r.cik, r.fiscal_year_end): (r.hindsight_f_score, r.hindsight_signals_available) for r in rows.collect()}
    final = build.annual_monthly().filter(F.col("as_of_date") == last).cache()
    checked = 0
    for end in sorted({year for _, year in got})[::3]:
        known = final.filter(F.col("fiscal_year_end") <= end)
        alone = screen.score(screen.align_fiscal_years(known)).filter(F.col("fiscal_year_end") == end)
        want = {(r.cik, end): (r.f_score, r.f_score_signals_available) for r in alone.collect()}
        assert {k: v for k, v in got.items() if k[1] == end and v[0] is not None} == {k: v for k, v in want.items() if k in got}
        checked += len(want)
    assert checked > 20 and any(v[0] is not None for v in got.values())
