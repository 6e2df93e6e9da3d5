"""Row identity: a text rendering of all columns and its SHA-256."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\x1f"


def fields_of(record: Column) -> Column:
    """Selects the fields of a struct as columns, those of a null struct as nulls.

    Filters on a field then run on the record as it was parsed; written as ``record.field``, each would parse it again.
    """
    return F.inline(F.array(record))


def row_text(columns: list[str]) -> Column:
    """Columns rendered as text, null as empty, joined by the unit separator."""
    return F.concat_ws(UNIT_SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def row_hash(columns: list[str]) -> Column:
    """Hex SHA-256 of ``row_text``; identifies a row up to exact copies."""
    return F.sha2(row_text(columns), 256)
