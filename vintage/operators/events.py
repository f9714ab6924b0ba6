"""Version history of another revised series: each user's value per event type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators.versions import (
    collapse_versions,
    next_version_start,
    number_versions_chunked,
)

SERIES = ["user_id", "event_type"]


def event_value_versions(events: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Versions of each (user_id, event_type) value series, ordered by ``ts``.

    Per key and time the greatest event id wins; windows start at the first
    observation of a version (no publication lag).  Every step is distributed
    even when one series holds a large share of all events: the de-duplication
    is an aggregation, version numbering a chunked prefix sum, and each
    version's end an equi-join with its successor.
    """
    rows = events.filter(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
        & F.col("ts").isNotNull() & F.col("value").isNotNull()
    )
    latest = rows.groupBy(*SERIES, "ts").agg(F.max_by("value", "event_id").alias("value"))
    numbered = number_versions_chunked(latest, SERIES, "ts", "value", settings.restatement_tolerance)
    collapsed = collapse_versions(numbered, SERIES, "ts", ["value"])
    windows = next_version_start(collapsed.withColumn("valid_from", F.col("first_ts")), SERIES,
                                 "valid_from")
    return windows.select(
        "user_id", "event_type", "version_number", "value", "first_ts", "last_ts",
        "times_reported", "valid_from", "valid_to", "is_current",
    )


def events_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """Each series' value as it stood at ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    known = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return versions.filter(known).select(
        "user_id", "event_type", "value", "version_number", "valid_from"
    )
