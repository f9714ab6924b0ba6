"""Surrogate keys: lower-hex md5 of pipe-joined fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_text(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, or the empty string when null.

    Keys replace a missing period start by the empty string, so the separator
    stays in place and an instant never collides with a duration.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("date").cast("string"), F.lit(""))


def surrogate_key(*cols: Column | str) -> Column:
    """md5 of the fields joined by ``|``.  Callers pass text columns; dates should
    go through :func:`date_text` first."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
