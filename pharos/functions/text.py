"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from landed lines: space, tab, carriage return, line feed.
_EDGE_WS = " \t\r\n"
# White space trimmed before reading a number or a date: space and tab.
_EDGE_SPACE_TAB = r"^[ \t]+|[ \t]+$"


def strip_ws(col: Column) -> Column:
    """Strip spaces, tabs, carriage returns and line feeds from both ends (``trim`` keeps tabs)."""
    return F.btrim(col, F.lit(_EDGE_WS))


def trim_space_tab(col: Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE_TAB, "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest; keep other characters.

    ``initcap`` only starts words after spaces, so ``life-threatening`` would keep a lower-case ``t``.
    The text is cut into alternating runs of letters and non-letters, each letter run is recased, and the
    runs are joined back. Null stays null.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    recased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(recased, ""))


def null_tokens_to_null(col: Column, tokens: list[str]) -> Column:
    """Map exact null tokens (no trimming, case-sensitive) to null."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)
