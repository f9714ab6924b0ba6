"""Version history jobs over the event stream table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import events as event_ops
from vintage.sources.tables import Inputs

DEFAULT_EVENT_TIME = dt.datetime(2024, 1, 15, 12, 0, 0)


def events_value_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's value per event type as versions with validity windows."""
    return event_ops.event_value_versions(Inputs(spark, data_dir).events)


def events_as_of_lookup(
    spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_EVENT_TIME
) -> DataFrame:
    """Each user's value per event type as it stood at ``at``."""
    events = Inputs(spark, data_dir).events.where(F.col("ts") <= F.lit(at))  # later ones change nothing
    return event_ops.events_as_of(event_ops.event_value_versions(events), at)
