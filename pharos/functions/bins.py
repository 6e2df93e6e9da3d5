"""Binning and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_right_closed(col: Column, bins: list[tuple[float, float, str]]) -> Column:
    """Label for ``lower < value <= upper``; values outside every bin, and null, give null.

    ``Bucketizer`` is left-closed, which would put a boundary value such as 45 into the upper bin.
    """
    expr = None
    for lower, upper, label in bins:
        cond = (col > F.lit(lower)) & (col <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def threshold_flag(col: Column, threshold: float) -> Column:
    """1 when the value is strictly above the threshold, else 0 (null gives 0)."""
    return F.when(col > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def membership_flag(col: Column, values: list[str]) -> Column:
    """1 when the text is exactly one of the values, else 0 (null gives 0)."""
    return F.when(col.isin(*values), F.lit(1)).otherwise(F.lit(0))
