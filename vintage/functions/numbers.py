"""Arithmetic helpers that keep results defined on every row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when either side is null or den is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_away(x: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero, on ``x * 10^places`` in
    double arithmetic, then divide back.  Null stays null.

    Spark's ``round`` of a double is already half away from zero; scaling first
    makes the result independent of how the engine represents the decimal.
    """
    scale = float(10**places)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)
