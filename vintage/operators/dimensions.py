"""Company and calendar dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def build_companies(staged: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per ticker of the staged facts: the greatest cik, the name on the
    latest filing (ties: greatest accession, then name) and the sector, null for
    tickers outside the universe."""
    latest = F.struct("filed_date", "accession_number", "entity_name")
    per_ticker = staged.groupBy("ticker").agg(
        F.max("cik").alias("cik"),
        F.max_by("entity_name", latest).alias("company_name"),
    )
    sectors = universe.select("ticker", "sector").dropDuplicates(["ticker"])
    return per_ticker.join(sectors, "ticker", "left").select(
        "ticker", "cik", "company_name", "sector"
    )


def calendar_days(start: dt.date | Column, end: Column) -> Column:
    """Column exploding one row per day from ``start`` to ``end`` (empty when
    start is after end)."""
    s = F.lit(start) if isinstance(start, dt.date) else start
    return F.explode(
        F.when(s <= end, F.sequence(s, end, F.expr("INTERVAL 1 DAY"))).otherwise(
            F.array().cast("array<date>")
        )
    )


def build_calendar(horizon: DataFrame, start: dt.date) -> DataFrame:
    """Daily calendar from ``start`` to the single date in ``horizon`` (column
    ``end``).  A calendar is a few thousand rows, so one task writes it."""
    days = horizon.select(calendar_days(start, F.col("end")).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d.alias("date_day"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        (d == F.last_day(d)).alias("is_month_end"),
    )
