"""The warehouse build: raw feed -> staged -> mapped -> versions -> derived Q4
-> fundamentals -> annual values per month-end -> monthly screen.

Every table is written whole to the shared warehouse folder before any table
that reads it starts, and read back from storage by its dependants; this cuts
the lineage at each table, so a lost executor only recomputes tasks of the
table being written.  A table already written completely for the same inputs
and settings is reused, which makes a rerun after a stop continue where it
stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators import dimensions, mapping, quarters, screen, snapshots, staging, surrogates, versions
from vintage.sources.storage import Warehouse, read_dealt, tasks_for
from vintage.sources.tables import Inputs

# Stored tables in dependency order.
TABLES = (
    "staged_facts",
    "mapped_facts",
    "fact_versions",
    "derived_q4",
    "fundamentals",
    "companies",
    "calendar",
    "annual_monthly",
    "monthly_screen",
)


# Columns that every fact's surrogate key determines.
DEALT = ("cik", "period_end")
# Tables stored dealt by these, so that the tables made from them move no rows.
KEPT_DEALT = ("staging", "mapped_facts")


class WarehouseBuild:
    """Builds (or reuses) the stored tables of one input folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        root: str | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.inputs = Inputs(spark, data_dir)
        self.store = Warehouse(spark, data_dir, settings, root)

    @cached_property
    def tasks(self) -> int:
        """How many tasks the rows of the feed are dealt to."""
        return tasks_for(self.inputs.reported_facts)

    def _stored(
        self, name: str, build: Callable[[], DataFrame], sort_by: Sequence[str] | None = None, deal: bool = False
    ) -> DataFrame:
        """Table ``name``, stored without its surrogate keys; with ``deal`` by company and period end."""
        stored = self.store.table(
            name, lambda: surrogates.compact(name, build()), sort_by=sort_by, deal=(self.tasks, DEALT) if deal else None
        )
        return surrogates.complete(name, stored)

    def dealt(self, name: str) -> DataFrame:
        """The stored table ``name`` dealt by company and period end.  Its surrogate keys
        are computed where the rows arrive, as hashes are the costliest part of a row to move.
        Rows that this session stored so stay where they are."""
        self.table(name)
        stored = read_dealt(self.spark, self.store.path(name))
        if stored is None:
            stored = self.store.read(name)
            stored = stored.repartition(self.tasks if name in KEPT_DEALT else tasks_for(stored), *DEALT)
        return surrogates.complete(name, stored)

    # -- staging -------------------------------------------------------------
    def staging(self) -> DataFrame:
        """Staged and quarantined rows, written in one pass over the feed."""
        i = self.inputs
        return self._stored(
            "staging",
            lambda: staging.stage_facts(
                i.reported_facts, i.concept_map, i.predecessor_registrants, self.settings, self.tasks
            ),
            deal=True,
        )

    def quarantine(self) -> DataFrame:
        """Raw rows of wanted tags and forms that failed typing, one per reason."""
        return staging.quarantined_facts(self.staging())

    def staged_facts(self) -> DataFrame:
        return staging.accepted_facts(self.staging())

    def mapped_facts(self) -> DataFrame:
        return self._stored(
            "mapped_facts",
            lambda: mapping.map_facts(
                staging.accepted_facts(self.dealt("staging")), self.inputs.concept_map, self.settings, dealt=True
            ),
            deal=True,
        )

    def fact_versions(self) -> DataFrame:
        return self._stored(
            "fact_versions",
            lambda: versions.build_fact_versions(self.dealt("mapped_facts"), self.settings, dealt=True),
            sort_by=["ticker", "metric", "valid_from"],
        )

    def derived_q4(self) -> DataFrame:
        return self._stored(
            "derived_q4",
            lambda: quarters.derive_q4(self.fact_versions(), self.inputs.concept_map, self.settings),
        )

    def fundamentals(self) -> DataFrame:
        return self._stored(
            "fundamentals",
            lambda: quarters.build_fundamentals(self.fact_versions(), self.derived_q4()),
        )

    def companies(self) -> DataFrame:
        return self.store.table(
            "companies",
            lambda: dimensions.build_companies(self.staged_facts(), self.inputs.company_universe),
        )

    def calendar(self, end: dt.date | None = None) -> DataFrame:
        """Daily calendar from the first knowledge date to ``end``, by default the
        day of the latest load (the build day)."""
        if end is not None:
            horizon = self.spark.range(1).select(F.lit(end).alias("end"))
            return self.store.table(
                f"calendar-{end}", lambda: dimensions.build_calendar(horizon, self.settings.calendar_start)
            )
        horizon = self.inputs.reported_facts.agg(F.to_date(F.max("loaded_at")).alias("end"))
        return self.store.table(
            "calendar", lambda: dimensions.build_calendar(horizon, self.settings.calendar_start)
        )

    def annual_monthly(self) -> DataFrame:
        return self.store.table(
            "annual_monthly",
            lambda: snapshots.build_annual_monthly(self.fundamentals(), self.settings),
        )

    def monthly_screen(self, year: int | None = None) -> DataFrame:
        """The stored screen; ``year`` reads only that year's partition."""
        stored = self.store.table(
            "monthly_screen",
            lambda: screen.build_monthly_screen(
                self.annual_monthly(), self.companies(), self.settings
            ).withColumn("as_of_year", F.year("as_of_date")),
            partition_by=["as_of_year"],
        )
        if year is not None:
            stored = stored.filter(F.col("as_of_year") == year)
        return stored.select(*screen.SCREEN_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)()


def warehouse_build(
    spark: SparkSession, data_dir: str, horizon: dt.date | None = None
) -> WarehouseBuild:
    settings = DEFAULT_SETTINGS if horizon is None else Settings(horizon=horizon)
    return WarehouseBuild(spark, data_dir, settings)


def build_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, re-keyed, de-duplicated reported values (bad rows quarantined)."""
    return warehouse_build(spark, data_dir).staged_facts()


def build_mapped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values with metric, one tag per filing and fact, and period grain."""
    return warehouse_build(spark, data_dir).mapped_facts()


def build_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every fact with knowledge windows and flags."""
    return warehouse_build(spark, data_dir).fact_versions()


def build_derived_q4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourth quarters derived as annual minus nine-month values."""
    return warehouse_build(spark, data_dir).derived_q4()


def build_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual, quarterly and balance-sheet versions plus derived fourth quarters."""
    return warehouse_build(spark, data_dir).fundamentals()


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker with current registrant, latest name and sector."""
    return warehouse_build(spark, data_dir).companies()


def build_calendar(spark: SparkSession, data_dir: str, end: dt.date | None = None) -> DataFrame:
    """Daily calendar up to the build day (or ``end``)."""
    return warehouse_build(spark, data_dir).calendar(end)


def build_annual_monthly(
    spark: SparkSession, data_dir: str, horizon: dt.date | None = None
) -> DataFrame:
    """Annual values and fiscal-year-end balances known at each month-end."""
    return warehouse_build(spark, data_dir, horizon).annual_monthly()


def build_monthly_screen(
    spark: SparkSession, data_dir: str, horizon: dt.date | None = None
) -> DataFrame:
    """Nine-signal quality screen of every company at every month-end."""
    return warehouse_build(spark, data_dir, horizon).monthly_screen()


def resolve_current_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ticker, filing registrant): the ticker's current registrant."""
    i = Inputs(spark, data_dir)
    wanted = staging.filter_wanted_facts(i.reported_facts, i.concept_map)
    current = staging.current_cik_map(wanted, i.predecessor_registrants)
    listed = i.predecessor_registrants.select(
        "ticker", F.col("cik").alias("filer_cik"), F.lit(True).alias("_listed")
    ).distinct()
    pairs = wanted.groupBy("ticker", F.col("cik").alias("filer_cik")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    return (
        pairs.join(current, "ticker", "left")
        .join(listed, ["ticker", "filer_cik"], "left")
        .select(
            "ticker",
            "filer_cik",
            F.coalesce("current_cik", "filer_cik").alias("current_cik"),
            F.coalesce("_listed", F.lit(False)).alias("is_predecessor"),
            "raw_rows",
        )
    )
