"""A refreshed warehouse against one built from all rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import differences
from vintage.plans import refresh, warehouse
from vintage.sources.storage import Warehouse
from vintage.sources.tables import Inputs

SINCE = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def refreshed(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    changes = {r.cik: r for r in refresh.refresh_warehouse(spark, folder, SINCE).collect()}
    path = Warehouse(spark, folder).path(f"generations-{SINCE:%Y%m%dT%H%M%S%f}")
    return folder, changes, refresh.Generations(spark, Inputs(spark, folder), path)


@pytest.mark.parametrize("name", ["staging", "fact_versions", "fundamentals", "companies", "calendar", "monthly_screen"])
def test_every_table_equals_a_full_build(spark, refreshed, name):
    folder, _, store = refreshed
    full = warehouse.warehouse_build(spark, folder).table(name)
    got = store.table(name, 1).select(*full.columns)
    if name == "staging":
        full, got = (t.withColumn("rejected", F.to_json("rejected")) for t in (full, got))
    assert differences(got, full.toPandas()) == []


def test_only_touched_registrants_are_written(spark, refreshed):
    _, changes, store = refreshed
    written = {r.cik for r in spark.read.parquet(f"{store.folder}/fact_versions/1").select("cik").distinct().collect()}
    touched = {r.cik for r in spark.read.parquet(f"{store.folder}/touched/1").collect()}
    assert written <= touched
    assert all(cik in touched for cik, r in changes.items() if r.delivered_rows)
    for cik, r in changes.items():
        if cik not in touched:
            assert (r.staged_rows_before, r.version_rows_before, r.screen_rows_changed) == (r.staged_rows_after, r.version_rows_after, 0)


def test_the_same_delivery_changes_nothing(spark, refreshed):
    folder, changes, store = refreshed
    before = os.path.getmtime(f"{store.folder.removeprefix('file:')}/owners/1/_SUCCESS")
    assert {r.cik: r for r in refresh.refresh_warehouse(spark, folder, SINCE).collect()} == changes
    assert os.path.getmtime(f"{store.folder.removeprefix('file:')}/owners/1/_SUCCESS") == before
