"""Fact versions and revision alerts kept current while reported values stream in.

A late report can change a fact's whole history (renumber, re-flag or split
versions), and a new registrant can re-key a ticker's history.  Each batch
therefore rebuilds, from all rows received so far, exactly the registrants the
batch can have changed, grouped into hash buckets of the cik:

1. the batch's raw rows are stored by (ticker bucket, batch);
2. the ticker -> current registrant map is rebuilt from the stored (ticker,
   cik) pairs, a table as small as the set of companies;
3. affected buckets = buckets of the registrants the batch's rows resolve to,
   plus those of tickers whose current registrant changed;
4. the raw rows of every ticker resolving into an affected bucket are staged,
   mapped and versioned again, and the output partitions of those buckets are
   replaced.  A marker row per rebuilt bucket keeps a bucket that became empty
   from showing stale rows.

The result after the last batch equals the batch build over the whole table,
whatever the arrival order or batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators import audits, mapping, staging, surrogates, versions
from vintage.sources.storage import Warehouse, path_exists, tasks_for
from vintage.sources.tables import REPORTED_FACTS_SCHEMA, Inputs, table_path
from vintage.streaming.common import bucket, read_stream, replace_partitions, run_until_caught_up

DEFAULT_BUCKETS = 64
# Batches between consolidated snapshots of the (ticker, cik) pairs.
SNAPSHOT_EVERY = 20


def _store_received(batch: DataFrame, path: str, batch_id: int, buckets: int) -> None:
    """Store a batch's raw rows by (ticker bucket, batch).

    Each task keeps the files of all buckets open.  Otherwise Spark sorts a task's rows by
    bucket before writing, which spills when a task reads millions of them.
    """
    # Spark turns to sorting once this number is reached, so it is one more than needed.
    # The batches of a stream have a session of their own, which keeps it from other jobs.
    batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", buckets + 1)
    raw = batch.withColumn("tb", bucket("ticker", buckets)).withColumn("batch_id", F.lit(batch_id))
    replace_partitions(raw, path, ["tb", "batch_id"])


def _pairs_before(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """Distinct (ticker, cik) pairs of all batches before ``batch_id``: the
    latest consolidated snapshot plus the batches stored after it, so the read
    does not grow with the number of batches."""
    pairs = spark.read.parquet(f"{base}/pairs")
    upto = -1
    if path_exists(spark, f"{base}/pairs_snapshot"):
        snaps = spark.read.parquet(f"{base}/pairs_snapshot").filter(F.col("upto") < batch_id)
        latest = snaps.agg(F.max("upto").alias("u")).first().u
        if latest is not None:
            upto = latest
    recent = pairs.filter((F.col("batch_id") > upto) & (F.col("batch_id") < batch_id))
    out = recent.select("ticker", "cik")
    if upto >= 0:
        snap = spark.read.parquet(f"{base}/pairs_snapshot").filter(F.col("upto") == upto)
        out = out.unionByName(snap.select("ticker", "cik"))
    return out.distinct()


def _resolved_pairs(pairs: DataFrame, predecessors: DataFrame) -> DataFrame:
    """(ticker, cik, resolved_cik) for stored pairs."""
    current = staging.current_cik_map(pairs, predecessors)
    return pairs.join(current, "ticker", "left").select(
        "ticker", "cik", F.coalesce("current_cik", "cik").alias("resolved_cik")
    )


def incremental_rebuild(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
    key: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the stream and return the kept-current output of ``build`` (a
    function of mapped facts, dealt by company and period end, whose rows carry ``cik`` and the non-null ``key``)."""
    inputs = Inputs(spark, data_dir)
    cm, preds = inputs.concept_map, inputs.predecessor_registrants
    base = Warehouse(spark, data_dir, settings).stream_path(name)
    src = source or table_path(data_dir, "reported_facts")
    stream = read_stream(spark, src, REPORTED_FACTS_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        _store_received(batch, f"{base}/raw", batch_id, buckets)
        batch_pairs = (
            staging.filter_wanted_facts(batch, cm, settings)
            .select("ticker", "cik").distinct().withColumn("batch_id", F.lit(batch_id))
        )
        replace_partitions(batch_pairs, f"{base}/pairs", ["batch_id"])

        old_pairs = _pairs_before(spark, base, batch_id)
        all_pairs = old_pairs.unionByName(batch_pairs.select("ticker", "cik")).distinct()
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            replace_partitions(
                all_pairs.withColumn("upto", F.lit(batch_id)), f"{base}/pairs_snapshot", ["upto"]
            )
        new_res = _resolved_pairs(all_pairs, preds)
        old_res = _resolved_pairs(old_pairs, preds)
        moved = (
            new_res.alias("n")
            .join(old_res.alias("o"), ["ticker", "cik"], "left")
            .filter(~F.col("n.resolved_cik").eqNullSafe(F.col("o.resolved_cik")))
        )
        affected_ciks = (
            new_res.join(batch_pairs.select("ticker", "cik"), ["ticker", "cik"], "left_semi")
            .select(F.col("resolved_cik").alias("cik"))
            .unionByName(moved.select(F.col("n.resolved_cik").alias("cik")))
            .unionByName(
                moved.filter(F.col("o.resolved_cik").isNotNull()).select(
                    F.col("o.resolved_cik").alias("cik")
                )
            )
        )
        # At most ``buckets`` values each, so they are safe to bring to the driver.
        hit = sorted({r.cb for r in affected_ciks.select(bucket("cik", buckets).alias("cb"))
                      .distinct().collect()})
        if not hit:
            return
        tickers = new_res.filter(bucket("resolved_cik", buckets).isin(hit)).select("ticker").distinct()
        ticker_buckets = sorted({r.tb for r in tickers.select(bucket("ticker", buckets).alias("tb"))
                                 .distinct().collect()})
        received = spark.read.parquet(f"{base}/raw").filter(
            F.col("tb").isin(ticker_buckets) & (F.col("batch_id") <= batch_id)
        )
        stored_raw = (
            # One short row per company, sent to every task: one company may have a large share of all rows.
            received.join(F.broadcast(tickers), "ticker", "left_semi")
            .select(*REPORTED_FACTS_SCHEMA.fieldNames())
        )
        staged = staging.accepted_facts(staging.stage_facts(stored_raw, cm, preds, settings, tasks_for(received)))
        # Staging deals the rows by company and period end, and no later step moves them again.
        mapped = mapping.map_facts(staged, cm, settings, dealt=True)
        rebuilt = build(mapped).withColumn("cb", bucket("cik", buckets)).filter(
            F.col("cb").isin(hit)
        )
        markers = spark.createDataFrame([(b,) for b in hit], "cb int")
        replace_partitions(
            rebuilt.unionByName(markers, allowMissingColumns=True), f"{base}/out", ["cb"]
        )

    run_until_caught_up(stream, process, f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/out").filter(F.col(key).isNotNull()).drop("cb")


def stream_fact_versions(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """The fact version history, kept current as reported values stream in.

    It is stored without its surrogate keys, which are computed on reading."""
    out = incremental_rebuild(
        spark, data_dir, "fact_versions",
        lambda mapped: surrogates.compact("fact_versions", versions.build_fact_versions(mapped, dealt=True)),
        "version_number", source, max_files_per_trigger, buckets,
    )
    return surrogates.complete("fact_versions", out)


ALERT_COLUMNS = [
    "metric_fact_id", "ticker", "cik", "metric", "period_start", "period_end", "filed_date",
    "accession_number", "form", "value", "previous_value",
]


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One alert per report that changed the previously reported value of its
    fact; alerts a late older report makes wrong are replaced."""
    out = incremental_rebuild(
        spark, data_dir, "revision_alerts",
        lambda mapped: audits.report_revisions(mapped, dealt=True).filter("is_changed").select(*ALERT_COLUMNS),
        "metric_fact_id", source, max_files_per_trigger, buckets,
    )
    return out.select(*ALERT_COLUMNS)
