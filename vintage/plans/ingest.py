"""Ingest jobs: landed filing documents to the raw table, tag discovery and
the list of raw rows that cannot be typed."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators import staging, tags
from vintage.plans.warehouse import build_monthly_screen
from vintage.sources import documents
from vintage.sources.storage import Warehouse, shared_root
from vintage.sources.tables import SCHEMAS, Inputs, read_csv_table, table_path

logger = logging.getLogger(__name__)

INVALID_COLUMNS = [
    "ticker", "cik", "concept", "unit", "period_start", "period_end", "value",
    "accession_number", "form", "filed_date", "reason",
]


def wanted_document_facts(
    docs: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flattened core-taxonomy values of mapped tags and accepted forms."""
    flat = documents.flatten_documents(docs, settings.taxonomy)
    return staging.filter_wanted_facts(flat, concept_map, settings).select(
        *documents.FLAT_COLUMNS
    )


def ingest_documents(
    spark: SparkSession,
    docs: DataFrame,
    concept_map: DataFrame,
    raw_path: str,
    quarantine_path: str,
    loaded_at: dt.datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> int:
    """Flatten landed documents into the raw table at ``raw_path`` (replaced
    whole), stamped with one load time; unreadable files go to
    ``quarantine_path``.  Returns the number of rows written.  No documents is
    an error."""
    if docs.limit(1).count() == 0:
        raise ValueError("no filing documents to ingest")
    documents.unreadable_documents(docs).write.mode("overwrite").parquet(quarantine_path)
    rows = wanted_document_facts(docs, concept_map, settings).withColumn(
        "loaded_at", F.lit(loaded_at).cast("timestamp_ntz")
    )
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(raw_path)
    return written.get["rows"]


def ingest_filing_documents(
    spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Read, flatten, filter and stamp the landed documents; write the raw table."""
    i = Inputs(spark, data_dir)
    store = Warehouse(spark, data_dir)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    raw_path = store.path("raw_facts")
    rows = ingest_documents(
        spark, i.filing_documents, i.concept_map, raw_path, store.path("raw_quarantine"), stamp
    )
    logger.info("%d reported values written to %s", rows, raw_path)
    return spark.read.parquet(raw_path)


def flatten_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported value of every taxonomy, tag, unit and form, one row each."""
    return documents.flatten_documents(Inputs(spark, data_dir).filing_documents)


def discover_tags(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "Revenue",
    since: str = "2020-01-01",
    tickers: list[str] | None = None,
) -> DataFrame:
    """Search raw tags of documents and the bulk feed by name pattern."""
    i = Inputs(spark, data_dir)
    flat = documents.flatten_documents(i.filing_documents, DEFAULT_SETTINGS.taxonomy)
    feed = i.reported_facts.filter(F.col("taxonomy") == DEFAULT_SETTINGS.taxonomy).select(
        *documents.FLAT_COLUMNS
    )
    return tags.discover_tags(flat.unionByName(feed), i.concept_map, pattern, since, tickers)


def invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reported values that cannot be typed, once per broken rule."""
    raw = Inputs(spark, data_dir).reported_facts
    return staging.invalid_rows(raw).select(*INVALID_COLUMNS)


def screen_from_landed_files(
    spark: SparkSession,
    folder: str,
    concept_map: str,
    predecessor_registrants: str,
    company_universe: str,
    horizon: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """The monthly screen from a folder of landed JSON documents and three headed CSV files.

    Reads only these files.  The raw table and the mapping tables are written to
    the shared folder, and the warehouse is built from there.  Documents that are
    not JSON are listed in ``unreadable``, by file name.  An empty folder is an error.
    """
    base = f"{shared_root(spark)}/landed/{uuid.uuid4().hex}"
    mappings = {
        "concept_map": concept_map,
        "predecessor_registrants": predecessor_registrants,
        "company_universe": company_universe,
    }
    for name, path in mappings.items():
        read_csv_table(spark, path, SCHEMAS[name]).write.parquet(table_path(base, name))
    ingest_documents(
        spark,
        documents.read_landed_files(spark, folder),
        spark.read.parquet(table_path(base, "concept_map")),
        table_path(base, "reported_facts"),
        table_path(base, "unreadable"),
        loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0),
    )
    return build_monthly_screen(spark, base, horizon)
