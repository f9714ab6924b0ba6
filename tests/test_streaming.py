"""Streaming jobs end equal to their batch counterparts, whatever the arrival
order and batch size, and resume after a stop."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import scenario
from compare import differences
from vintage.plans import warehouse
from vintage.streaming import activity, facts
from vintage.streaming.activity import daily_filing_activity
from vintage.functions import strict_date
from pyspark.sql import functions as F


def _land(folder: str, parts: list, start: int = 0) -> None:
    """Write each part (pandas or Arrow) as one file, oldest modification time first."""
    os.makedirs(folder, exist_ok=True)
    if isinstance(parts[0], pd.DataFrame):
        schema = pa.Schema.from_pandas(pd.concat(parts), preserve_index=False)
        parts = [pa.Table.from_pandas(p, schema=schema, preserve_index=False) for p in parts]
    for i, part in enumerate(parts, start):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _batch_versions(spark, folder):
    return warehouse.warehouse_build(spark, folder).fact_versions()


def test_versions_and_alerts_with_late_rows(spark, tmp_path):
    folder = scenario.write_scenario(str(tmp_path))
    raw = scenario.raw_rows()
    # Newest filings arrive first, the oldest last: every batch is late.
    order = raw.sort_values("filed_date", ascending=False).reset_index(drop=True)
    parts = [order.iloc[i:i + 10] for i in range(0, len(order), 10)]
    landing = os.path.join(folder, "landing")
    _land(landing, parts)
    streamed = facts.stream_fact_versions(spark, folder, source=landing, max_files_per_trigger=1,
                                          buckets=4)
    expected = _batch_versions(spark, folder).toPandas()
    assert differences(streamed, expected) == []
    alerts = facts.stream_revision_alerts(spark, folder, source=landing, max_files_per_trigger=1,
                                          buckets=4)
    assert alerts.count() == 4


def test_stream_resumes_after_stop(spark, test_data_dir, tmp_path):
    src = os.path.join(test_data_dir, "sf0.001")
    folder = str(tmp_path)
    for name in ("concept_map", "predecessor_registrants", "company_universe"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), folder)
    raw = pq.read_table(os.path.join(src, "reported_facts.parquet"))
    raw = raw.take(np.random.default_rng(7).permutation(raw.num_rows))
    parts = [raw.take(np.arange(i, raw.num_rows, 3)) for i in range(3)]
    landing = os.path.join(folder, "landing")
    _land(landing, parts[:2])
    facts.stream_fact_versions(spark, folder, source=landing, max_files_per_trigger=1)
    activity.stream_daily_filing_activity(spark, folder, source=landing, max_files_per_trigger=1)
    _land(landing, parts[2:], start=2)
    streamed = facts.stream_fact_versions(spark, folder, source=landing, max_files_per_trigger=1)
    shutil.copy(os.path.join(src, "reported_facts.parquet"), folder)
    expected = _batch_versions(spark, folder).toPandas()
    assert differences(streamed, expected) == []
    counts = activity.stream_daily_filing_activity(spark, folder, source=landing,
                                                   max_files_per_trigger=1)
    whole = spark.read.parquet(os.path.join(folder, "reported_facts.parquet"))
    want = daily_filing_activity(
        whole.select(strict_date("filed_date").alias("filed_date"), "form", "cik",
                     "accession_number").filter(F.col("filed_date").isNotNull())
    ).toPandas()
    assert differences(counts, want) == []


def test_pairs_snapshots_keep_results_equal(spark, tmp_path, monkeypatch):
    folder = scenario.write_scenario(str(tmp_path))
    raw = scenario.raw_rows()
    order = raw.sort_values("loaded_at").reset_index(drop=True)
    parts = [order.iloc[i:i + 4] for i in range(0, len(order), 4)]
    landing = os.path.join(folder, "landing")
    _land(landing, parts)
    monkeypatch.setattr(facts, "SNAPSHOT_EVERY", 3)
    streamed = facts.stream_fact_versions(spark, folder, source=landing, max_files_per_trigger=1,
                                          buckets=4)
    b = warehouse.warehouse_build(spark, folder)
    assert os.path.isdir(os.path.join(b.store.stream_path("fact_versions").removeprefix("file:"), "pairs_snapshot"))
    expected = _batch_versions(spark, folder).toPandas()
    assert differences(streamed, expected) == []


def test_received_rows_are_stored_unsorted_and_versions_without_hashes(spark, tmp_path, monkeypatch):
    folder, writes = scenario.write_scenario(str(tmp_path)), {}
    replace = facts.replace_partitions

    def watch(df, path, partition_cols):
        files = df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        writes[os.path.basename(path)] = int(files), df.columns
        replace(df, path, partition_cols)

    monkeypatch.setattr(facts, "replace_partitions", watch)
    streamed = facts.stream_fact_versions(spark, folder, buckets=4)
    # Spark sorts rows by partition before writing unless a task may open that many files.
    assert writes["raw"][0] > 4
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
    assert not {"version_id", "fact_key"} & set(writes["out"][1])
    assert differences(streamed, _batch_versions(spark, folder).toPandas()) == []
