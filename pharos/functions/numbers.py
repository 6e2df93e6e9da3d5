"""Numeric coercion.

Spark's own cast reads ``1d``, ``5f``, ``NaN`` and ``Infinity`` as numbers, which received data must not be.
A value is a number only when, after trimming spaces and tabs, it is a plain decimal or scientific literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pharos.functions.text import trim_space_tab

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_number_text(col: Column) -> Column:
    """True when the text is a number literal (after trimming spaces and tabs); null for null input."""
    return trim_space_tab(col).rlike(NUMBER_PATTERN)


def to_number(col: Column) -> Column:
    """Text to double; anything that is not a number literal becomes null. NaN never results."""
    t = trim_space_tab(col.cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def unusable_number(col: Column) -> Column:
    """True for a non-null value that ``to_number`` turns into null."""
    return col.isNotNull() & to_number(col).isNull()
