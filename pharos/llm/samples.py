"""Labelled texts that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts in which labelled rows reach the driver, one after the other.
PARTS = 16


def labelled_rows(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``id, text, quality, fold`` of at most about ``limit`` labelled rows, in an order that reruns repeat.

    Every labelled row has the same chance, decided by a hash of its id, so a run can be repeated. Labels
    without a value, and ids with several labels, are left out. Folds are numbered from 0 to 9.
    """
    known = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other"))
    share = min(1.0, limit / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.filter(place < int(share * 1_000_000)).select(
        F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)).cast("int").alias("fold"))
    # At most about ``limit`` small rows, so they can be broadcast; other documents are then not shuffled.
    return (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "text", "quality", "fold")
            .repartition(PARTS, "id").dropDuplicates(["id"]).sortWithinPartitions("id"))
