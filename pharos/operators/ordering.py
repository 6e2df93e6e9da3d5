"""Positions within very large groups.

``row_number`` over a window partitioned by a group puts the whole group into one task. A landed file may be
huge, so positions are computed per block of the order column: rows are counted per (group, block), a
running total over that small table gives each block its offset, and rows are numbered within their block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def position_within(df: DataFrame, group: list[str], order: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group by the integer column ``order``.

    ``order`` must be unique within a group.
    """
    blk = "__blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    counts = with_blk.groupBy(*group, blk).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    numbered = with_blk.withColumn("__r", F.row_number().over(Window.partitionBy(*group, blk).orderBy(order)))
    return (
        numbered.join(offsets, on=[*group, blk], how="inner")
        .withColumn(out, (F.col("__r") + F.col("__off")).cast("int"))
        .drop(blk, "__r", "__off")
    )
