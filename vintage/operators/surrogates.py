"""Surrogate keys of the stored tables.

A surrogate key is a hash of other columns of the same row, and hashes don't
compress: stored and shuffled, they would take more room than all the other
columns together.  So tables are stored without them (:func:`compact`), and
whoever reads a table gets them computed (:func:`complete`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions import date_text, surrogate_key
from vintage.operators.quarters import DERIVED_Q4_COLUMNS, FUNDAMENTALS_COLUMNS
from vintage.operators.staging import STAGED_COLUMNS, fact_id
from vintage.operators.mapping import MAPPED_COLUMNS, metric_fact_id
from vintage.operators.versions import FACT_VERSION_COLUMNS, fact_key

COLUMNS = {
    "staging": [*STAGED_COLUMNS, "rejected"],
    "mapped_facts": MAPPED_COLUMNS,
    "fact_versions": FACT_VERSION_COLUMNS,
    "derived_q4": DERIVED_Q4_COLUMNS,
    "fundamentals": FUNDAMENTALS_COLUMNS,
}


def _keys(name: str) -> dict[str, Column]:
    """The computed columns of table ``name``."""
    version = surrogate_key(fact_key(), F.col("version_number"))
    quarter = fact_key([F.lit("q4")])
    return {
        "staging": {"fact_id": fact_id()},
        "mapped_facts": {"fact_id": fact_id(), "metric_fact_id": metric_fact_id()},
        "fact_versions": {"version_id": version, "fact_key": fact_key()},
        "derived_q4": {"version_id": surrogate_key("annual_version_id", "nine_month_version_id"), "fact_key": quarter},
        "fundamentals": {
            # A derived quarter's version is named after its two inputs, which this table doesn't have.
            "version_id": F.coalesce("derived_version_id", version),
            "fact_key": F.when(F.col("is_derived"), quarter).otherwise(fact_key()),
        },
    }.get(name, {})


def compact(name: str, table: DataFrame) -> DataFrame:
    """``table`` as it is stored: without the columns that others of the row determine."""
    if name == "fundamentals":
        table = table.withColumn("derived_version_id", F.when(F.col("is_derived"), F.col("version_id")))
    return table.drop(*_keys(name))


def complete(name: str, stored: DataFrame) -> DataFrame:
    """The stored table ``name`` with its surrogate keys; further columns follow."""
    keys = _keys(name)
    if not keys:
        return stored
    more = [c for c in stored.columns if c not in COLUMNS[name] and c != "derived_version_id"]
    return stored.select(*[keys[c].alias(c) if c in keys else F.col(c) for c in COLUMNS[name]], *more)
