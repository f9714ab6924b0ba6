"""Column expressions shared by the operators.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from vintage.functions.dates import strict_date
from vintage.functions.keys import date_text, surrogate_key
from vintage.functions.numbers import round_half_away, safe_divide
from vintage.functions.signals import compare_signal

__all__ = [
    "compare_signal",
    "date_text",
    "round_half_away",
    "safe_divide",
    "strict_date",
    "surrogate_key",
]
