"""Landed filing documents: one JSON document per registrant.

Each document nests taxonomy -> concept -> unit -> list of reported values.
The body is parsed with a declared schema, whatever its size; text that is not JSON
marks the file for quarantine.  The nesting is then exploded level by level, so the
work is spread over the documents' partitions and no document passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORTED_VALUE = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("accn", T.StringType()),
        T.StructField("fy", T.IntegerType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]
)

CONCEPT = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("units", T.MapType(T.StringType(), T.ArrayType(REPORTED_VALUE))),
    ]
)

# Declared schema of one filing document.  ``cik`` is read as text: documents
# give it as a number or as a zero-padded string.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("entityName", T.StringType()),
        T.StructField("facts", T.MapType(T.StringType(), T.MapType(T.StringType(), CONCEPT))),
    ]
)

FLAT_COLUMNS = [
    "ticker", "cik", "entity_name", "taxonomy", "concept", "unit", "period_start",
    "period_end", "value", "accession_number", "fiscal_year", "fiscal_period", "form",
    "filed_date", "frame",
]


def read_landed_files(spark, path: str) -> DataFrame:
    """Landed ``*.json`` files of a folder as (file_name, body, landed_at).

    Each file is one document, read whole; the file name comes from the file
    metadata and ``landed_at`` is the file's modification time.  An empty
    folder is an error.
    """
    files = (
        spark.read.option("wholetext", True)
        .text(f"{path.rstrip('/')}/*.json")
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        )
    )
    return files


def ticker_from_file_name(file_name: Column) -> Column:
    """Ticker: the file name before the first '__', else before '.json'."""
    return F.when(
        F.instr(file_name, "__") > 0, F.substring_index(file_name, "__", 1)
    ).otherwise(F.substring_index(file_name, ".json", 1))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Adds ``doc`` (the body read by :data:`DOCUMENT_SCHEMA`) and ``is_valid``
    (the body is one JSON value and nothing else).

    Spark's JSON functions stop after the first value and accept single quotes.
    Inside an array and inside an object, text after the value is an error or
    one more element, and no text can close both.
    """
    items = F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(T.StringType()), {"allowSingleQuotes": "false"}
    )
    keys = F.json_object_keys(F.concat(F.lit('{"body":'), "body", F.lit("}")))
    return documents.select(
        "*",
        F.from_json("body", DOCUMENT_SCHEMA).alias("doc"),
        F.coalesce((F.size(items) == 1) & (F.size(keys) == 1), F.lit(False)).alias("is_valid"),
    )


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """File names (and landing times) of bodies that are not valid JSON."""
    return parse_documents(documents).filter(~F.col("is_valid")).select("file_name", "landed_at")


def flatten_documents(documents: DataFrame, taxonomy: str | None = None) -> DataFrame:
    """One row per reported value of every taxonomy (or only ``taxonomy``),
    concept, unit and form; repeated elements stay repeated.  Missing keys and
    invalid bodies give no rows."""
    parsed = parse_documents(documents).filter("is_valid")
    docs = parsed.select(
        ticker_from_file_name(F.col("file_name")).alias("ticker"),
        F.lpad(F.col("doc.cik"), 10, "0").alias("cik"),
        F.col("doc.entityName").alias("entity_name"),
        F.col("doc.facts").alias("facts"),
    )
    if taxonomy is not None:
        by_tax = docs.select(
            "ticker", "cik", "entity_name", F.lit(taxonomy).alias("taxonomy"),
            F.col("facts").getItem(taxonomy).alias("concepts"),
        )
    else:
        by_tax = docs.select(
            "ticker", "cik", "entity_name",
            F.explode("facts").alias("taxonomy", "concepts"),
        )
    by_concept = by_tax.select(
        "ticker", "cik", "entity_name", "taxonomy",
        F.explode("concepts").alias("concept", "c"),
    )
    by_unit = by_concept.select(
        "ticker", "cik", "entity_name", "taxonomy", "concept",
        F.explode("c.units").alias("unit", "vals"),
    )
    values = by_unit.select(
        "ticker", "cik", "entity_name", "taxonomy", "concept", "unit",
        F.explode("vals").alias("x"),
    )
    return values.select(
        "ticker", "cik", "entity_name", "taxonomy", "concept", "unit",
        F.col("x.start").alias("period_start"),
        F.col("x.end").alias("period_end"),
        F.col("x.val").alias("value"),
        F.col("x.accn").alias("accession_number"),
        F.col("x.fy").alias("fiscal_year"),
        F.col("x.fp").alias("fiscal_period"),
        F.col("x.form").alias("form"),
        F.col("x.filed").alias("filed_date"),
        F.col("x.frame").alias("frame"),
    )
