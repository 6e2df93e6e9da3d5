"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharos.llm.storage import saved


def _point_to_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node near it.

    ``only_larger`` relinks the neighbours above the node (all of its neighbours choose the least);
    otherwise the node and its smaller neighbours are linked to the least of them.
    """
    if only_larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    joined = near.join(least, "a")
    if only_larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` but the least of each component.

    ``component`` is the least node reachable. Each pass is written to shared storage, so the plan stays
    short and a lost executor costs one pass at most.
    """
    tidy = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    current, before = saved(tidy, "links"), None
    while True:
        size = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = size
        current = saved(_point_to_least(_point_to_least(current, True), False), "links")
