"""Bring a built warehouse up to date with newly delivered rows.

Tables are stored in generations.  A refresh writes only the registrants that the
delivery touches, as one more generation, and ends by storing which generation
holds each registrant.  Nothing written earlier changes: readers see the old state
until that last step, and a refresh that was cut short is simply written again.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators import dimensions, mapping, quarters, screen, snapshots, staging, surrogates, versions
from vintage.sources.storage import Warehouse, path_exists, tasks_for, write_dealt
from vintage.sources.tables import Inputs
from vintage.plans.warehouse import DEALT, KEPT_DEALT

#: Tables kept by registrant, in the order in which they are built.
BY_REGISTRANT = ("staging", "mapped_facts", "fact_versions", "derived_q4", "fundamentals", "annual_monthly", "monthly_screen")
DEFAULT_DELIVERY = dt.datetime(2026, 11, 1)


class Generations:
    """The stored generations of all tables under one folder."""

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str, settings: Settings = DEFAULT_SETTINGS):
        self.spark, self.inputs, self.folder, self.settings = spark, inputs, folder, settings

    @cached_property
    def tasks(self) -> int:
        """How many tasks the rows of the feed are dealt to."""
        return tasks_for(self.inputs.reported_facts)

    def _path(self, name: str, generation: int) -> str:
        return f"{self.folder}/{name}/{generation}"

    def is_complete(self, generation: int) -> bool:
        return path_exists(self.spark, f"{self._path('owners', generation)}/_SUCCESS")

    def owners(self, generation: int) -> DataFrame:
        """(cik, generation): where each registrant's rows lie as of ``generation``."""
        return self.spark.read.parquet(self._path("owners", generation))

    def table(self, name: str, generation: int) -> DataFrame:
        """A table as of ``generation``."""
        if name not in BY_REGISTRANT:
            return self.spark.read.parquet(self._path(name, generation))
        parts = [self.spark.read.parquet(self._path(name, g)).withColumn("generation", F.lit(g)) for g in range(generation + 1)]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        rows = rows.join(F.broadcast(self.owners(generation)), ["cik", "generation"], "left_semi").drop("generation")
        return surrogates.complete(name, rows)

    def _write(self, df: DataFrame, name: str, generation: int) -> DataFrame:
        path, rows = self._path(name, generation), surrogates.compact(name, df)
        if name in KEPT_DEALT:
            return surrogates.complete(name, write_dealt(rows, path, self.tasks, DEALT))
        rows.write.mode("overwrite").parquet(path)
        return surrogates.complete(name, self.spark.read.parquet(path))

    def add(self, feed: DataFrame, generation: int, touched: DataFrame | None = None, tickers: DataFrame | None = None) -> None:
        """Build and store a generation from ``feed``; with ``touched`` (cik), only those registrants.

        ``tickers`` are then all that have rows of a touched registrant.  Both have one short
        row per company, so they are sent to every task: a few companies have a large share of all rows.
        """
        touched = None if touched is None else F.broadcast(touched)
        raw = feed if tickers is None else feed.join(F.broadcast(tickers), "ticker", "left_semi")
        i, settings = self.inputs, self.settings
        staged = staging.stage_facts(raw, i.concept_map, i.predecessor_registrants, settings, self.tasks)
        staged = self._write(staged if touched is None else staged.join(touched, "cik", "left_semi"), "staging", generation)
        own = staged.select("cik").distinct() if touched is None else touched
        owners = own.select("cik", F.lit(generation).alias("generation"))
        if touched is not None:
            owners = owners.unionByName(self.owners(generation - 1).join(touched, "cik", "left_anti"))
        mapped = self._write(mapping.map_facts(staging.accepted_facts(staged), i.concept_map, settings, dealt=True), "mapped_facts", generation)
        history = self._write(versions.build_fact_versions(mapped, settings, dealt=True), "fact_versions", generation)
        derived = self._write(quarters.derive_q4(history, i.concept_map, settings), "derived_q4", generation)
        values = self._write(quarters.build_fundamentals(history, derived), "fundamentals", generation)
        monthly = self._write(snapshots.build_annual_monthly(values, settings), "annual_monthly", generation)
        # Names and days are small and depend on all registrants, so each generation has them whole.
        known = staging.accepted_facts(staged).select(*_NAMED)
        if touched is not None:
            earlier = staging.accepted_facts(self.table("staging", generation - 1)).join(touched, "cik", "left_anti")
            known = known.unionByName(earlier.select(*_NAMED))
        companies = self._write(dimensions.build_companies(known, i.company_universe), "companies", generation)
        loaded = feed.agg(F.to_date(F.max("loaded_at")).alias("end"))
        self._write(dimensions.build_calendar(loaded, settings.calendar_start), "calendar", generation)
        self._write(screen.build_monthly_screen(monthly, companies, settings), "monthly_screen", generation)
        self._write(owners, "owners", generation)

    def refresh(self, raw: DataFrame, delivered: DataFrame, generation: int) -> None:
        """Add ``generation`` for the registrants that ``delivered``, a part of ``raw``, touches.

        A registrant is touched if a ticker with new rows has rows under it now or had
        some before: new rows can move a predecessor's history to its successor.
        """
        i = self.inputs
        wanted = staging.filter_wanted_facts(raw, i.concept_map, self.settings)
        pairs = staging.resolve_current_cik(wanted, i.predecessor_registrants).select("ticker", "cik").distinct()
        before = self.table("staging", generation - 1).select("ticker", "cik").distinct()
        pairs = self._write(pairs.unionByName(before).distinct(), "pairs", generation)
        tickers = staging.filter_wanted_facts(delivered, i.concept_map, self.settings).select("ticker").distinct()
        touched = self._write(pairs.join(tickers, "ticker", "left_semi").select("cik").distinct(), "touched", generation)
        sharing = pairs.join(touched, "cik", "left_semi").select("ticker").distinct()
        self.add(raw, generation, touched, sharing)


_NAMED = ["ticker", "cik", "entity_name", "filed_date", "accession_number"]


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    delivered_from: dt.datetime = DEFAULT_DELIVERY,
    horizon: dt.date | None = None,
) -> DataFrame:
    """Update the warehouse of all rows loaded before ``delivered_from`` with the later ones.

    Returns what changed for each registrant.  A delivery that was applied before is not applied again.
    """
    settings = DEFAULT_SETTINGS if horizon is None else Settings(horizon=horizon)
    inputs = Inputs(spark, data_dir)
    folder = Warehouse(spark, data_dir, settings).path(f"generations-{delivered_from:%Y%m%dT%H%M%S%f}")
    store = Generations(spark, inputs, folder, settings)
    raw, late = inputs.reported_facts, F.col("loaded_at") >= F.lit(delivered_from).cast("timestamp_ntz")
    if not store.is_complete(0):
        store.add(raw.filter(~late), 0)
    if not store.is_complete(1):
        store.refresh(raw, raw.filter(late), 1)
    return registrant_changes(store, raw, late)


def registrant_changes(store: Generations, raw: DataFrame, late: Column) -> DataFrame:
    """Per registrant: delivered rows, and its rows in the tables before and after the first refresh."""
    i = store.inputs
    wanted = staging.filter_wanted_facts(raw, i.concept_map, store.settings)
    delivered = staging.resolve_current_cik(wanted, i.predecessor_registrants).filter(late)
    counts = delivered.groupBy("cik").agg(F.count(F.lit(1)).alias("delivered_rows"))
    for label, name in (("staged", "staging"), ("version", "fact_versions")):
        for when, generation in (("before", 0), ("after", 1)):
            rows = store.table(name, generation)
            rows = staging.accepted_facts(rows) if name == "staging" else rows
            counts = counts.join(rows.groupBy("cik").agg(F.count(F.lit(1)).alias(f"{label}_rows_{when}")), "cik", "full")
    scored = F.struct("fiscal_year_end", "f_score", "f_score_signals_available")
    old, new = (store.table("monthly_screen", g).select("cik", "as_of_date", scored.alias(f"s{g}")) for g in (0, 1))
    changed = old.join(new, ["cik", "as_of_date"], "full").filter(~F.col("s0").eqNullSafe(F.col("s1")))
    counts = counts.join(changed.groupBy("cik").agg(F.count(F.lit(1)).alias("screen_rows_changed")), "cik", "left")
    numbers = ["delivered_rows", "staged_rows_before", "staged_rows_after", "version_rows_before", "version_rows_after", "screen_rows_changed"]
    filled = counts.select("cik", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
    return filled.filter("staged_rows_before > 0 or staged_rows_after > 0")
