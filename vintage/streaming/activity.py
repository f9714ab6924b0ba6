"""Running counts of reported values per filing day and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions import strict_date
from vintage.sources.storage import Warehouse
from vintage.sources.tables import REPORTED_FACTS_SCHEMA, table_path
from vintage.streaming.common import read_stream, replace_partitions, run_until_caught_up


def daily_filing_activity(rows: DataFrame) -> DataFrame:
    """Reports, filing companies and filings per (filed_date, form)."""
    return rows.groupBy("filed_date", "form").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("cik").alias("companies"),
        F.count_distinct("accession_number").alias("accessions"),
    )


def stream_daily_filing_activity(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-day, per-form counts correct however late rows arrive.

    Each batch appends its (filed_date, form, cik, accession) rows to a store
    partitioned by filing month, then recounts only the months the batch
    touched; distinct counts stay exact because a month is always recounted
    from all its rows.
    """
    store = Warehouse(spark, data_dir)
    base = store.stream_path("daily_filing_activity")
    src = source or table_path(data_dir, "reported_facts")
    stream = read_stream(spark, src, REPORTED_FACTS_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.select(strict_date("filed_date").alias("filed_date"), "form", "cik",
                         "accession_number")
            .filter(F.col("filed_date").isNotNull())
            .withColumn("month", F.date_format("filed_date", "yyyy-MM"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        replace_partitions(rows, f"{base}/rows", ["month", "batch_id"])
        months = [r.month for r in rows.select("month").distinct().collect()]
        if not months:
            return
        stored = spark.read.parquet(f"{base}/rows").filter(F.col("month").isin(months))
        counts = daily_filing_activity(stored).withColumn(
            "month", F.date_format("filed_date", "yyyy-MM")
        )
        replace_partitions(counts, f"{base}/counts", ["month"])

    run_until_caught_up(stream, process, f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/counts").select(
        "filed_date", "form", "reports", "companies", "accessions"
    )
