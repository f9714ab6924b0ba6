"""Data tests over the built warehouse and the single build entry point.

Each check returns its violating rows; :func:`run_data_tests` runs all ten in
one job, writes the violating rows of each, and reports one row per check.
:func:`build_warehouse` builds every table in dependency order, runs the data
tests and records whether the build passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators import checks, lookups, staging
from vintage.plans.warehouse import DEALT, TABLES, WarehouseBuild, warehouse_build

FORMS = ("10-K", "10-K/A", "10-Q", "10-Q/A")
PERIOD_TYPES = ("instant", "duration")
GRAINS = ("instant", "quarter", "annual", "trailing_twelve_months", "year_to_date")
FUNDAMENTAL_GRAINS = ("annual", "quarter", "instant")


def unique_targets(b: WarehouseBuild) -> list[tuple[str, DataFrame, str]]:
    i = b.inputs
    return [
        ("build_staged_facts.fact_id", staging.accepted_facts(b.dealt("staging")), "fact_id"),
        ("build_mapped_facts.metric_fact_id", b.dealt("mapped_facts"), "metric_fact_id"),
        ("build_fact_versions.version_id", b.dealt("fact_versions"), "version_id"),
        ("build_fundamentals.version_id", b.dealt("fundamentals"), "version_id"),
        ("build_companies.ticker", b.companies(), "ticker"),
        ("build_calendar.date_day", b.calendar(), "date_day"),
        ("company_universe.ticker", i.company_universe, "ticker"),
        ("knowledge_probes.probe_id", i.knowledge_probes, "probe_id"),
    ]


# Targets of unique_targets whose rows are dealt by columns that the key determines.
UNIQUE_DEALT = dict.fromkeys(
    ("build_staged_facts.fact_id", "build_mapped_facts.metric_fact_id", "build_fact_versions.version_id",
     "build_fundamentals.version_id"),
    DEALT,
)


def not_null_targets(b: WarehouseBuild) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("build_staged_facts", b.staged_facts(),
         ["fact_id", "cik", "filer_cik", "concept", "period_end", "value", "filed_date"]),
        ("build_mapped_facts", b.mapped_facts(), ["metric_fact_id", "metric"]),
        ("build_fact_versions", b.fact_versions(),
         ["version_id", "fact_key", "version_number", "value", "valid_from", "is_current",
          "is_restatement", "is_tag_switch", "is_scale_error"]),
        ("build_companies", b.companies(), ["ticker", "cik"]),
        ("build_calendar", b.calendar(), ["date_day"]),
        ("build_fundamentals", b.fundamentals(), ["version_id", "ticker", "valid_from", "is_derived"]),
        ("build_monthly_screen", b.monthly_screen(), ["as_of_date", "ticker"]),
    ]


def accepted_value_targets(b: WarehouseBuild):
    return [
        ("build_staged_facts.form", b.staged_facts(), "form", FORMS),
        ("build_staged_facts.period_type", b.staged_facts(), "period_type", PERIOD_TYPES),
        ("build_mapped_facts.period_grain", b.mapped_facts(), "period_grain", GRAINS),
        ("build_fundamentals.period_grain", b.fundamentals(), "period_grain", FUNDAMENTAL_GRAINS),
    ]


def relationship_targets(b: WarehouseBuild):
    return [
        ("build_mapped_facts.metric", b.mapped_facts(), "metric", b.inputs.concept_map, "metric"),
        ("build_fundamentals.ticker", b.fundamentals(), "ticker", b.companies(), "ticker"),
    ]


def _checks(b: WarehouseBuild) -> dict[str, Callable[[], DataFrame]]:
    return {
        "check_unique": lambda: checks.check_unique(unique_targets(b), UNIQUE_DEALT),
        "check_not_null": lambda: checks.check_not_null(not_null_targets(b)),
        "check_accepted_values": lambda: checks.check_accepted_values(accepted_value_targets(b)),
        "check_relationship": lambda: checks.check_relationship(relationship_targets(b)),
        "check_concept_map": lambda: checks.check_concept_map(b.inputs.concept_map),
        "check_versions_differ": lambda: checks.check_versions_differ(b.fact_versions(), b.settings),
        "check_one_current": lambda: checks.check_one_current(b.dealt("fact_versions"), DEALT),
        "check_contiguous": lambda: checks.check_contiguous(b.dealt("fact_versions"), DEALT),
        "check_no_overlap": lambda: checks.check_no_overlap(b.dealt("fundamentals"), DEALT),
        "check_screen": lambda: checks.check_screen(b.monthly_screen()),
    }


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in columns declared unique."""
    return _checks(warehouse_build(spark, data_dir))["check_unique"]()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of columns that must be filled."""
    return _checks(warehouse_build(spark, data_dir))["check_not_null"]()


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms, period types and grains outside their allowed lists."""
    return _checks(warehouse_build(spark, data_dir))["check_accepted_values"]()


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys without a parent row."""
    return _checks(warehouse_build(spark, data_dir))["check_relationship"]()


def check_concept_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the tag map mixing units or balance types, or repeating a priority."""
    return _checks(warehouse_build(spark, data_dir))["check_concept_map"]()


def check_versions_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions within the restatement tolerance of each other."""
    return _checks(warehouse_build(spark, data_dir))["check_versions_differ"]()


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts without exactly one current version."""
    return _checks(warehouse_build(spark, data_dir))["check_one_current"]()


def check_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misnumbered versions and windows that do not chain."""
    return _checks(warehouse_build(spark, data_dir))["check_contiguous"]()


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty or overlapping knowledge windows among fundamentals."""
    return _checks(warehouse_build(spark, data_dir))["check_no_overlap"]()


def check_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated screen rows and scores out of range."""
    return _checks(warehouse_build(spark, data_dir))["check_screen"]()


def check_known_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers noted in ``expected_answers`` that the built tables do not give."""
    b = warehouse_build(spark, data_dir)
    return checks.check_answers(b.inputs.expected_answers, b.fundamentals(), b.monthly_screen())


def check_probe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe answers from the version table against answers replayed from the
    reports filed before each probe date.  Every probe must exist with an equal
    value (both null when nothing was known).  Rows returned are failures:
    (probe_id, problem) with problem 'missing', 'mismatch' or 'unexpected'."""
    b = warehouse_build(spark, data_dir)
    probes = b.inputs.knowledge_probes
    actual = lookups.as_of_join(probes, b.fact_versions())
    replayed = lookups.replay_known_values(probes, b.mapped_facts(), b.settings)
    expected = probes.select("probe_id").join(replayed, "probe_id", "left").withColumn(
        "must_exist", F.lit(True)
    )
    return checks.check_expected(actual, expected, ["probe_id"], ["value"])


# Checks of single columns, which share one scan of each table.
COLUMN_CHECKS = {"check_not_null", "check_accepted_values", "check_relationship"}

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def data_tests(b: WarehouseBuild) -> DataFrame:
    """Run every check and return (check, violations, passed).

    The violating rows of all checks are written next to the tables, as JSON text
    in a partition for each check, and so is the result.  A ``_FAILED`` folder
    marks a build with any violation.
    """
    singles = _checks(b)
    columns = checks.check_columns((), not_null_targets(b), accepted_value_targets(b), relationship_targets(b))
    rows = [columns.select("check", F.to_json(F.struct("target", "value", "occurrences")).alias("row"))]
    for name in singles.keys() - COLUMN_CHECKS:
        rows.append(singles[name]().select(F.lit(name).alias("check"), F.to_json(F.struct("*")).alias("row")))
    path = b.store.path("checks/violations")
    reduce(DataFrame.unionByName, rows).write.mode("overwrite").partitionBy("check").parquet(path)
    written = b.spark.read.schema("row string, check string").parquet(path)
    found = {r.check: r["count"] for r in written.groupBy("check").count().collect()}
    result = b.spark.createDataFrame([(n, found.get(n, 0), n not in found) for n in singles], RESULT_SCHEMA)
    result.write.mode("overwrite").parquet(b.store.path("checks/_summary"))
    if found:
        b.spark.createDataFrame([(True,)], "failed boolean").write.mode("overwrite").parquet(
            b.store.path("checks/_FAILED")
        )
    return b.spark.read.parquet(b.store.path("checks/_summary"))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data check with its number of violations."""
    return data_tests(warehouse_build(spark, data_dir))


def build_warehouse(
    spark: SparkSession, data_dir: str, horizon: dt.date | None = None
) -> DataFrame:
    """Build every table in dependency order (reusing tables already written
    completely for the same inputs), write the quarantine, run the data tests,
    and return (table_name, rows) for the nine stored tables."""
    b = warehouse_build(spark, data_dir, horizon)
    counts = []
    for name in TABLES:
        counts.append((name, b.table(name).count()))
    data_tests(b)
    return spark.createDataFrame(counts, "table_name string, rows bigint")
