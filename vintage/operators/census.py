"""Counts over the staging step: repeated reports and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions import date_text

STAGING_KEY = ["cik", "concept", "unit", "period_start", "period_end", "accession_number"]


def duplicate_report_census(typed: DataFrame, tasks: int) -> DataFrame:
    """Per ticker: typed raw rows, distinct staging keys, rows staging removes,
    and keys reported both with and without a frame.

    Nearly every row is a key of its own, so a task needs memory for all rows that it
    counts.  They are dealt to ``tasks`` tasks before anything is counted."""
    rows = typed.select("ticker", *STAGING_KEY, F.col("frame").isNull().alias("unframed"))
    per_key = rows.repartition(tasks, "cik", "period_end").groupBy("ticker", *STAGING_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("unframed").cast("int")).alias("unframed"),
        F.max((~F.col("unframed")).cast("int")).alias("framed"),
    )
    per_ticker = per_key.groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if((F.col("unframed") == 1) & (F.col("framed") == 1)).alias("framed_pairs"),
    )
    return per_ticker.select(
        "ticker", "raw_rows", "staged_rows",
        (F.col("raw_rows") - F.col("staged_rows")).alias("removed_rows"), "framed_pairs",
    )


def filing_index(staged: DataFrame) -> DataFrame:
    """One row per filing (cik, accession, form, filed date) with the values,
    tags and periods it carried.

    Rows move once, dealt by filing.  Its tags and periods are gathered as sets,
    which are as small as the filing, instead of copying each row for every count."""
    rows = staged.select(
        "cik", "accession_number", "form", "filed_date", "ticker", "filer_cik", "concept", "period_start", "period_end"
    )
    return rows.repartition("cik", "accession_number").groupBy("cik", "accession_number", "form", "filed_date").agg(
        F.max("ticker").alias("ticker"),
        F.max("filer_cik").alias("filer_cik"),
        F.count(F.lit(1)).alias("reports"),
        F.size(F.collect_set("concept")).cast("bigint").alias("concepts"),
        F.size(F.collect_set(F.when(F.col("period_end").isNotNull(), F.struct(date_text("period_start"), "period_end"))))
        .cast("bigint")
        .alias("periods"),
    ).select(
        "cik", "accession_number", "form", "filed_date", "ticker", "filer_cik", "reports",
        "concepts", "periods", F.col("form").endswith("/A").alias("is_amendment"),
    )
