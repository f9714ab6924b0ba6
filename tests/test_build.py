"""The single build entry point: order, reuse after a stop, and failing data tests."""

from __future__ import annotations

import os

import pandas as pd

import scenario
from vintage.plans import quality, warehouse
from vintage.sources.storage import path_exists


def test_build_resumes_and_reuses_complete_tables(spark, tmp_path):
    folder = scenario.write_scenario(str(tmp_path))
    b = warehouse.warehouse_build(spark, folder)
    b.fact_versions()  # a build stopped after the version table
    assert b.store.is_complete("fact_versions") and not b.store.is_complete("monthly_screen")
    before = os.path.getmtime(os.path.join(b.store.path("fact_versions"), "_SUCCESS"))
    counts = {r.table_name: r.rows for r in quality.build_warehouse(spark, folder).collect()}
    assert list(counts) == list(warehouse.TABLES)
    assert counts["fact_versions"] == 33 and counts["fundamentals"] == 32
    assert os.path.getmtime(os.path.join(b.store.path("fact_versions"), "_SUCCESS")) == before
    again = {r.table_name: r.rows for r in quality.build_warehouse(spark, folder).collect()}
    assert again == counts
    assert b.store.is_complete("staging")
    assert not path_exists(spark, b.store.path("checks/_FAILED"))


def test_broken_tag_map_fails_the_build(spark, tmp_path):
    folder = scenario.write_scenario(str(tmp_path))
    cm = pd.read_parquet(os.path.join(folder, "concept_map.parquet"))
    # An invented second tag for revenue that repeats priority 1.
    extra = pd.DataFrame([("revenue", "RevenueTagInventedForTest", 1, "USD", "duration")],
                         columns=cm.columns).astype(cm.dtypes.to_dict())
    pd.concat([cm, extra]).to_parquet(os.path.join(folder, "concept_map.parquet"), index=False)
    quality.build_warehouse(spark, folder)
    b = warehouse.warehouse_build(spark, folder)
    result = {r.check: r.violations for r in spark.read.parquet(b.store.path("checks/_summary")).collect()}
    assert result["check_concept_map"] == 1
    assert path_exists(spark, b.store.path("checks/_FAILED"))


def test_one_pass_writes_staged_and_quarantined_rows(spark, tmp_path):
    raw = scenario.raw_rows()
    # Broken rows made up for the test: one with two faults, and one that repeats a good row's filing key but for its value.
    bad = raw.iloc[[0, 1]].copy()
    bad["value"] = None
    bad.loc[bad.index[0], "filed_date"] = "20200101"
    folder = scenario.write_scenario(str(tmp_path), pd.concat([raw, bad.astype(raw.dtypes)]))
    b = warehouse.warehouse_build(spark, folder)
    assert b.staged_facts().count() == 35
    found = sorted((r.cik, r.accession_number, r.filed_date, r.reason) for r in b.quarantine().collect())
    key = [tuple(row) for row in bad[["cik", "accession_number", "filed_date"]].itertuples(index=False)]
    assert found == sorted([(*key[0], "bad_filed_date"), (*key[0], "null_value"), (*key[1], "null_value")])
