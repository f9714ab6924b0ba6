"""Document jobs against brute-force Python over the same landed documents."""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import differences
from vintage.plans import ingest
from vintage.sources import documents
from vintage.streaming import documents as stream_documents

FORMS = {"10-K", "10-K/A", "10-Q", "10-Q/A"}


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "odd")


def _flatten_python(folder: str) -> list[dict]:
    docs = pq.read_table(os.path.join(folder, "filing_documents.parquet")).to_pylist()
    out = []
    for d in docs:
        try:
            body = json.loads(d["body"])
        except json.JSONDecodeError:
            continue
        if not isinstance(body, dict):
            continue
        name = d["file_name"]
        ticker = name.split("__")[0] if "__" in name else name.split(".json")[0]
        cik = None if body.get("cik") is None else str(body["cik"]).rjust(10, "0")
        for tax, concepts in (body.get("facts") or {}).items():
            for concept, c in (concepts or {}).items():
                for unit, values in ((c or {}).get("units") or {}).items():
                    for v in values or []:
                        out.append(dict(
                            ticker=ticker, cik=cik, entity_name=body.get("entityName"),
                            taxonomy=tax, concept=concept, unit=unit, period_start=v.get("start"),
                            period_end=v.get("end"),
                            value=None if v.get("val") is None else float(v["val"]),
                            accession_number=v.get("accn"), fiscal_year=v.get("fy"),
                            fiscal_period=v.get("fp"), form=v.get("form"),
                            filed_date=v.get("filed"), frame=v.get("frame"),
                        ))
    return out


def test_flatten_matches_python(spark, folder):
    want = pd.DataFrame(_flatten_python(folder))
    assert differences(ingest.flatten_filing_documents(spark, folder), want) == []


def test_ingest_keeps_wanted_rows(spark, folder):
    cm = pq.read_table(os.path.join(folder, "concept_map.parquet")).to_pandas()
    pairs = set(zip(cm.source_concept, cm.unit))
    want = pd.DataFrame([
        r for r in _flatten_python(folder)
        if r["taxonomy"] == "core-gaap" and r["form"] in FORMS and (r["concept"], r["unit"]) in pairs
    ])
    got = ingest.ingest_filing_documents(spark, folder)
    assert got.select("loaded_at").distinct().count() == 1
    assert differences(got.drop("loaded_at"), want) == []


def test_discover_tags_matches_pandas(spark, folder):
    flat = pd.DataFrame(_flatten_python(folder))
    feed = pd.read_parquet(os.path.join(folder, "reported_facts.parquet"))
    cols = list(flat.columns)
    rows = pd.concat([flat[flat.taxonomy == "core-gaap"], feed[feed.taxonomy == "core-gaap"][cols]])
    rows = rows[rows.concept.str.contains("revenue", case=False, regex=True)]
    rows = rows[rows.form.fillna("").str.startswith("10-K")]
    cm = pd.read_parquet(os.path.join(folder, "concept_map.parquet"))
    metric = cm.groupby("source_concept").metric.min()
    out = []
    for (ticker, concept, unit), g in rows.groupby(["ticker", "concept", "unit"], dropna=False):
        g = g.sort_values(["period_end", "filed_date", "accession_number", "value"],
                          na_position="first")
        best = g.iloc[-1]
        if not (best.period_end >= "2020-01-01"):
            continue
        ps = best.period_start
        period = best.period_end if ps is None or pd.isna(ps) else f"{ps[:7]}..{best.period_end}"
        if unit == "USD":
            scaled, suffix = best.value / 1e9, "B"
        elif unit == "shares":
            scaled, suffix = best.value / 1e6, "M sh"
        else:
            scaled, suffix = best.value / 1e6, unit
        out.append(dict(ticker=ticker, concept=concept, unit=unit,
                        metric=metric.get(concept, "-"), period=period, value=best.value,
                        scaled_value=scaled, suffix=suffix))
    got = ingest.discover_tags(spark, folder, pattern="revenue")
    assert differences(got, pd.DataFrame(out)) == []


def test_streaming_ingest_counts_each_file_once(spark, folder, tmp_path):
    docs = pq.read_table(os.path.join(folder, "filing_documents.parquet"))
    work = str(tmp_path)
    for name in ("concept_map",):
        pq.write_table(pq.read_table(os.path.join(folder, f"{name}.parquet")),
                       os.path.join(work, f"{name}.parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = docs.num_rows // 2
    for i in range(docs.num_rows):
        pq.write_table(docs.slice(i, 1), os.path.join(landing, f"doc-{i:03d}.parquet"))
        if i == half:
            stream_documents.stream_ingest_documents(spark, work, source=landing,
                                                     max_files_per_trigger=1)
    got = stream_documents.stream_ingest_documents(spark, work, source=landing,
                                                   max_files_per_trigger=1)
    want = ingest.ingest_filing_documents(spark, folder)
    assert differences(got.drop("loaded_at"), want.drop("loaded_at").toPandas()) == []


def test_repeated_keys_and_very_large_documents_keep_all_rows(spark):
    # Both bodies are made up for the test; the second has about 150 million characters,
    # most of them under a key that no column reads.
    value = '{"end":"2020-12-31","val":1}'
    body = '{"facts":{"core-gaap":{"Sales":{"units":{"USD":[%s]}}},"core-gaap":{"Costs":{"units":{"USD":[%s]}}}}}'
    one = spark.createDataFrame([("AAAAAA.json", body % (value, value))], "file_name string, body string")
    assert documents.flatten_documents(one).count() == 2
    large = spark.range(1).select(
        F.lit("BBBBBB.json").alias("file_name"),
        F.concat(
            F.lit('{"notes":[""'),
            F.repeat(F.lit(',"' + "x" * 996 + '"'), F.lit(150_000)),
            F.lit("]," + body[1:] % (value, value)),
        ).alias("body"),
    )
    assert documents.flatten_documents(large).count() == 2


def test_only_whole_json_documents_count(spark):
    # Bodies made up for the test; the first five are whole JSON, the others are not.
    value = '{"facts":{"core-gaap":{"Sales":{"units":{"USD":[{"end":"2020-12-31","val":1}]}}}}}'
    bodies = [value, f" \n{value}\n", "[]", "7", "null"]
    bodies += [f"{value} junk", value + value, f"{value},{value}", value.replace('"', "'"), value[:-1], value + "}{", value + "],[1"]
    bodies += [f'{value},"b":1', "", None, '{"notes":[\'x\'],' + value[1:]]
    docs = spark.createDataFrame(
        [(f"{i:02d}.json", b, None) for i, b in enumerate(bodies)], "file_name string, body string, landed_at timestamp"
    )
    assert documents.flatten_documents(docs).count() == 2
    bad = sorted(r.file_name for r in documents.unreadable_documents(docs).collect())
    assert bad == [f"{i:02d}.json" for i in range(5, len(bodies))]
