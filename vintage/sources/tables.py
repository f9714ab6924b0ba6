"""Input tables with declared schemas.

Every input is read with an explicit schema so that types never depend on
inference, and every job reads the same column types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORTED_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("taxonomy", T.StringType()),
        T.StructField("concept", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("period_start", T.StringType()),
        T.StructField("period_end", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("accession_number", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_period", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed_date", T.StringType()),
        T.StructField("frame", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FILING_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

CONCEPT_MAP_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("source_concept", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("unit", T.StringType()),
        T.StructField("balance_type", T.StringType()),
    ]
)

COMPANY_UNIVERSE_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("sector", T.StringType())]
)

PREDECESSOR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

KNOWLEDGE_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "reported_facts": REPORTED_FACTS_SCHEMA,
    "filing_documents": FILING_DOCUMENTS_SCHEMA,
    "concept_map": CONCEPT_MAP_SCHEMA,
    "company_universe": COMPANY_UNIVERSE_SCHEMA,
    "predecessor_registrants": PREDECESSOR_SCHEMA,
    "knowledge_probes": KNOWLEDGE_PROBES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV mapping table read with a declared schema, so identifiers
    such as a zero-padded cik keep their leading zeros."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


class Inputs:
    """The input tables of one data folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def reported_facts(self) -> DataFrame:
        return self._read("reported_facts")

    @cached_property
    def filing_documents(self) -> DataFrame:
        return self._read("filing_documents")

    @cached_property
    def concept_map(self) -> DataFrame:
        return self._read("concept_map")

    @cached_property
    def company_universe(self) -> DataFrame:
        return self._read("company_universe")

    @cached_property
    def predecessor_registrants(self) -> DataFrame:
        return self._read("predecessor_registrants")

    @cached_property
    def knowledge_probes(self) -> DataFrame:
        return self._read("knowledge_probes")

    @cached_property
    def expected_answers(self) -> DataFrame:
        return self._read("expected_answers")

    @cached_property
    def events(self) -> DataFrame:
        return self._read("events")
