"""Strict parsing of ISO date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit(c: Column, pos: int) -> Column:
    ch = F.substring(c, pos, 1)
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def _dash(c: Column, pos: int) -> Column:
    return F.substring(c, pos, 1) == F.lit("-")


def strict_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real calendar day; anything else is null.

    Surrounding spaces, compact ``yyyyMMdd`` text and impossible days such as
    30 February are all rejected rather than guessed.  The shape test (ten
    characters, dashes in place, digits at both ends) rules out every layout
    the lenient string-to-date cast would otherwise accept; the cast then only
    checks that the day exists.  Both are cheap built-in expressions.
    """
    c = F.col(col) if isinstance(col, str) else col
    shaped = (
        (F.length(c) == 10) & _digit(c, 1) & _dash(c, 5) & _dash(c, 8) & _digit(c, 10)
    )
    return F.when(shaped, c.try_cast("date"))
