"""Exact rate formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as text with exactly one decimal.

    The exact fraction is rounded half up in integer arithmetic
    (``(20n + d) div 2d`` tenths), so 1/4 gives ``0.3`` and 1 gives ``1.0``
    with no floating-point error at any count.  Counts are non-negative; a
    zero denominator gives null.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    tenths = F.call_function("div", F.lit(20) * n + d, F.lit(2) * d)
    text = F.concat(
        F.call_function("div", tenths, F.lit(10)).cast("string"),
        F.lit("."),
        (tenths % F.lit(10)).cast("string"),
    )
    return F.when(d > 0, text)
