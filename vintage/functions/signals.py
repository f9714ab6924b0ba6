"""Three-valued comparison used by the quality signals."""

from __future__ import annotations

import operator

from pyspark.sql import Column

_OPS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def compare_signal(left: Column, op: str, right: Column) -> Column:
    """1 if ``left op right`` holds, 0 if not, null when either side is null."""
    return _OPS[op](left, right).cast("int")
