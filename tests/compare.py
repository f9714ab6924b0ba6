"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "reported_facts",
    "filing_documents",
    "concept_map",
    "company_universe",
    "predecessor_registrants",
    "knowledge_probes",
    "events",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every input table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        if float(v).is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_df, duck_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between the two results (empty when equal)."""
    problems = []
    s_cols = list(spark_df.columns)
    d_cols = list(duck_df.columns)
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s_pdf = spark_df.toPandas()
    a, b = _rows(s_pdf), _rows(duck_df)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    for r in only_a:
        problems.append(f"only in spark: {r}")
    for r in only_b:
        problems.append(f"only in duckdb: {r}")
    return problems
