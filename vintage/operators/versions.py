"""Version histories (slowly changing dimension, type 2) of revised series.

A series is identified by key columns and observed at ordered points (filing
dates, event times).  Consecutive observations whose values differ by no more
than a relative tolerance confirm the current version; a larger change opens a
new one.  Each version keeps the value first observed and gets a half-open
knowledge window ``[valid_from, valid_to)``, ``valid_to`` being the next
version's start and null for the current version.

The generic steps here serve company facts and any other revised series.
All windows partition by the series key, so a caller that hash-partitions the
input by (a subset of) that key pays one shuffle for the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.functions import date_text, surrogate_key
from vintage.sources.storage import stored


def latest_per_point(
    df: DataFrame, keys: Sequence[str], point: str, tiebreak: Column
) -> DataFrame:
    """One observation per key and point: the one sorting first by ``tiebreak``."""
    w = Window.partitionBy(*keys, point).orderBy(tiebreak)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def version_change(value: Column, previous: Column, tolerance: float) -> Column:
    """True when ``value`` opens a new version after ``previous``: the first
    observation, or a change beyond ``tolerance`` times the larger magnitude.
    Two zeros are no change."""
    scale = F.greatest(F.abs(value), F.abs(previous))
    return F.when(previous.isNull(), F.lit(True)).otherwise(
        (scale != 0) & (F.abs(value - previous) > F.lit(tolerance) * scale)
    )


def number_versions(
    df: DataFrame, keys: Sequence[str], point: str, value: str, tolerance: float
) -> DataFrame:
    """Adds ``version_number``: a running count of version changes by ``point``."""
    order = Window.partitionBy(*keys).orderBy(point)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_prev = df.withColumn("_prev", F.lag(value).over(order))
    flagged = with_prev.withColumn(
        "_opens", version_change(F.col(value), F.col("_prev"), tolerance).cast("int")
    )
    return flagged.withColumn(
        "version_number", F.sum("_opens").over(running).cast("int")
    ).drop("_opens", "_prev")


def collapse_versions(
    numbered: DataFrame,
    keys: Sequence[str],
    point: str,
    first_cols: Sequence[str],
    carry_max: Sequence[str] = (),
) -> DataFrame:
    """One row per key and version.  ``first_cols`` come from the version's first
    observation; ``first_<point>`` / ``last_<point>`` bound it; ``times_reported``
    counts its observations; ``carry_max`` columns take their greatest value."""
    first = F.min_by(F.struct(*[F.col(c) for c in first_cols]), F.col(point)).alias("_first")
    aggs = [
        first,
        F.min(point).alias(f"first_{point}"),
        F.max(point).alias(f"last_{point}"),
        F.count(F.lit(1)).alias("times_reported"),
    ] + [F.max(c).alias(c) for c in carry_max]
    grouped = numbered.groupBy(*keys, "version_number").agg(*aggs)
    return grouped.select(
        *keys,
        "version_number",
        *[F.col(f"_first.{c}").alias(c) for c in first_cols],
        f"first_{point}",
        f"last_{point}",
        "times_reported",
        *carry_max,
    )


def opening_observations(df: DataFrame, keys: Sequence[str], point: str, value: str, tolerance: float) -> DataFrame:
    """The observation that opens each version, with ``version_number``, ``first_<point>`` /
    ``last_<point>`` and ``times_reported``.

    The same versions as :func:`number_versions` and :func:`collapse_versions` give, but
    every step keeps the order by ``keys`` and ``point``, so a series is sorted once.
    """
    series = Window.partitionBy(*keys)
    order = series.orderBy(point)
    placed = df.select(
        "*",
        version_change(F.col(value), F.lag(value).over(order), tolerance).alias("_opens"),
        F.row_number().over(order).alias("_place"),
        F.lag(point).over(order).alias("_before"),
        F.count(F.lit(1)).over(series).alias("_all"),
        F.max(point).over(series).alias("_end"),
    )
    # A version lasts until the observation before the next one that opens a version.
    return placed.filter("_opens").select(
        *df.columns,
        F.row_number().over(order).cast("int").alias("version_number"),
        F.col(point).alias(f"first_{point}"),
        F.coalesce(F.lead("_before").over(order), F.col("_end")).alias(f"last_{point}"),
        (F.coalesce(F.lead("_place").over(order), F.col("_all") + 1) - F.col("_place")).cast("bigint").alias("times_reported"),
    )


# ---------------------------------------------------------------------------
# Company facts
# ---------------------------------------------------------------------------

FACT = ["cik", "metric", "period_start", "period_end"]

FACT_VERSION_COLUMNS = [
    "version_id",
    "fact_key",
    "version_number",
    "ticker",
    "cik",
    "metric",
    "period_grain",
    "period_start",
    "period_end",
    "value",
    "previous_version_value",
    "change_vs_previous_pct",
    "concept",
    "previous_version_concept",
    "form",
    "accession_number",
    "first_filed_date",
    "last_confirmed_date",
    "times_reported",
    "valid_from",
    "valid_to",
    "is_current",
    "is_restatement",
    "is_tag_switch",
    "is_scale_error",
]


def fact_key(prefix_cols: Sequence[Column | str] = ()) -> Column:
    """md5 of cik|metric|start or empty|end."""
    return surrogate_key(
        "cik", "metric", date_text("period_start"), date_text("period_end"), *prefix_cols
    )


def scale_error(value: Column, current: Column, is_current: Column, log_tol: float) -> Column:
    """A superseded value off from the current one by a non-zero power of 1,000.

    L = log10(|current| / |value|), k = round(L / 3); true when k != 0 and
    |L - 3k| < ``log_tol``.  False for the current version and for zeros.
    """
    ratio = F.log10(F.abs(current) / F.abs(value))
    k = F.round(ratio / 3)
    test = (~is_current) & (k != 0) & (F.abs(ratio - F.lit(3) * k) < F.lit(log_tol))
    return F.when((value != 0) & (current != 0), test).otherwise(F.lit(False))


def build_fact_versions(mapped: DataFrame, settings: Settings = DEFAULT_SETTINGS, dealt: bool = False) -> DataFrame:
    """Fact version history from mapped reports.

    Per fact and filing date the greatest accession wins; a report opens a
    version when it differs from the previous report beyond the tolerance; the
    version keeps the value, tag, form and accession of its first report and is
    known from the day after its first filing.  ``ticker`` is the greatest
    ticker among all of the fact's reports.  Reports that are ``dealt`` by company and
    period end already stay where they are.
    """
    reports = mapped.select(
        "ticker", *FACT, "period_grain", "value", "concept", "form", "accession_number",
        "filed_date",
    )
    reports = reports if dealt else reports.repartition("cik", "period_end")
    # The date leads, as dates sort much faster than texts with a common beginning, and
    # reports are ranked within their day first: all windows then share one sort.
    fact = ["period_end", "cik", "metric", "period_start"]
    day = Window.partitionBy(*fact, "filed_date").orderBy(F.col("accession_number").desc())
    ranked = reports.withColumn("_rn", F.row_number().over(day))
    # Ordered like the day's ranks, as this window is run first.
    history = Window.partitionBy(*fact).orderBy("filed_date", F.col("accession_number").desc())
    every = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = ranked.withColumn("ticker", F.max("ticker").over(every))
    daily = ranked.filter("_rn = 1").drop("_rn")
    opened = opening_observations(daily, fact, "filed_date", "value", settings.restatement_tolerance)
    opened = opened.withColumnRenamed("last_filed_date", "last_confirmed_date")
    by_version = Window.partitionBy(*fact).orderBy("filed_date")
    whole = by_version.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    public = F.date_add("filed_date", settings.knowledge_lag_days)
    enriched = opened.select(
        "*",
        public.alias("valid_from"),
        F.lead(public).over(by_version).alias("valid_to"),
        F.lag("value").over(by_version).alias("previous_version_value"),
        F.lag("concept").over(by_version).alias("previous_version_concept"),
        F.last("value").over(whole).alias("_current_value"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    prev = F.col("previous_version_value")
    key = fact_key()
    return enriched.select(
        surrogate_key(key, F.col("version_number")).alias("version_id"),
        key.alias("fact_key"),
        "version_number",
        "ticker",
        *FACT[:2],
        "period_grain",
        *FACT[2:],
        "value",
        "previous_version_value",
        F.when(prev.isNotNull() & (prev != 0), (F.col("value") - prev) / F.abs(prev)).alias(
            "change_vs_previous_pct"
        ),
        "concept",
        "previous_version_concept",
        "form",
        "accession_number",
        "first_filed_date",
        "last_confirmed_date",
        "times_reported",
        "valid_from",
        "valid_to",
        "is_current",
        (F.col("version_number") > 1).alias("is_restatement"),
        F.coalesce(
            F.col("concept") != F.col("previous_version_concept"), F.lit(False)
        ).alias("is_tag_switch"),
        scale_error(
            F.col("value"), F.col("_current_value"), F.col("is_current"),
            settings.scale_log_tolerance,
        ).alias("is_scale_error"),
    )


# ---------------------------------------------------------------------------
# Distributed numbering for series that may be hot
# ---------------------------------------------------------------------------


def number_versions_chunked(
    df: DataFrame, keys: Sequence[str], point: str, value: str, tolerance: float
) -> DataFrame:
    """Same ``version_number`` as :func:`number_versions`, without putting one
    series in one task.

    Rows are range-partitioned by (keys, point), so a series with a third of
    all rows spans many chunks.  Inside a chunk, ``lag`` and a running sum work
    as usual; across chunk borders two small tables (one row per series and
    chunk) carry the last value of the previous chunk and the number of
    versions opened before it.  ``point`` must be unique within a series.
    """
    order = [F.col(c).asc_nulls_first() for c in (*keys, point)]
    # Stored once: every use below must see the same chunk borders.
    chunked = stored(df.repartitionByRange(*order).withColumn("_chunk", F.spark_partition_id()))
    local = Window.partitionBy(*keys, "_chunk").orderBy(point)
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")

    lasts = chunked.groupBy(*keys, "_chunk").agg(F.max_by(value, point).alias("_last"))
    carries = lasts.select(*keys, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"))
    with_prev = chunked.join(carries, [*keys, "_chunk"], "left").withColumn(
        "_prev", F.coalesce(F.lag(value).over(local), F.col("_carry"))
    )
    flagged = with_prev.withColumn(
        "_opens", version_change(F.col(value), F.col("_prev"), tolerance).cast("int")
    ).drop("_carry", "_prev")

    totals = flagged.groupBy(*keys, "_chunk").agg(F.sum("_opens").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.join(offsets, [*keys, "_chunk"], "left")
        .withColumn("version_number", (F.sum("_opens").over(running) + F.col("_offset")).cast("int"))
        .drop("_opens", "_offset", "_chunk")
    )


def next_version_start(versions: DataFrame, keys: Sequence[str], start: str) -> DataFrame:
    """Adds ``valid_to`` (the next version's ``start``) and ``is_current`` by an
    equi-join of version n with version n + 1, so a long series is spread by
    (key, version) instead of sorted in one task."""
    nxt = versions.select(
        *keys, (F.col("version_number") - 1).alias("version_number"), F.col(start).alias("valid_to")
    )
    return versions.join(nxt, [*keys, "version_number"], "left").withColumn(
        "is_current", F.col("valid_to").isNull()
    )
