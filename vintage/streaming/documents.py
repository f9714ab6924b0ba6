"""Continuous ingest of landed filing documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.plans.ingest import wanted_document_facts
from vintage.sources import documents
from vintage.sources.storage import Warehouse
from vintage.sources.tables import FILING_DOCUMENTS_SCHEMA, Inputs, table_path
from vintage.streaming.common import read_stream, replace_partitions, run_until_caught_up


def stream_ingest_documents(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flatten filing documents as they land into the raw table.

    Each batch's rows are written to the batch's own partition with the
    batch's processing time as ``loaded_at``; unreadable files are recorded in
    the quarantine partition of the batch that carried them, so every file
    counts exactly once however often the job stops and restarts.
    """
    store = Warehouse(spark, data_dir)
    base = store.stream_path("ingest_documents")
    concept_map = Inputs(spark, data_dir).concept_map
    src = source or table_path(data_dir, "filing_documents")
    stream = read_stream(spark, src, FILING_DOCUMENTS_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        docs = batch.withColumn("batch_id", F.lit(batch_id))
        bad = documents.unreadable_documents(docs).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(bad, f"{base}/quarantine", ["batch_id"])
        rows = wanted_document_facts(batch, concept_map).select(
            "*",
            F.lit(stamp).cast("timestamp_ntz").alias("loaded_at"),
            F.lit(batch_id).alias("batch_id"),
        )
        replace_partitions(rows, f"{base}/raw", ["batch_id"])

    run_until_caught_up(stream, process, f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/raw").drop("batch_id")
