"""Rounding and number display that follow Python's rules on binary doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_MOST_DECIMALS = 340  # more than the smallest double needs


def round2(col: Column) -> Column:
    """Round a double to two decimals, half to even on its exact binary value.

    ``format_number`` with a pattern rounds with Java's DecimalFormat, which
    works on the exact binary value like Python's ``round(x, 2)``; Spark's
    ``round``/``bround`` first go through a decimal string and differ on ties.
    """
    return F.call_function("format_number", col, F.lit("0.00")).cast("double")


def fixed1(col: Column) -> Column:
    """Show a double with one decimal the way Python's ``f'{x:.1f}'`` does."""
    return F.call_function("format_number", col, F.lit("0.0"))


def shortest_number(col: Column) -> Column:
    """Shortest decimal text of a number, never with an exponent; whole values without a fraction."""
    return F.when(col == 0, F.lit("0")).otherwise(F.call_function("format_number", col, F.lit("0." + "#" * _MOST_DECIMALS)))
