"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.storage import free_name
from pharos.sources.tables import read_table

#: Characters of the beginning that the second step hashes.
HEAD_CHARS = 256
#: Groups that hold several rows are noted by number; so many numbers exist, which bounds what is broadcast.
GROUP_NUMBERS = 1 << 18


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id`` (the row of equal text that stays), ``group_size`` and ``kept``.

    Rows are grouped by the length of the text and, within a length, by a hash of its beginning. Only rows
    in groups of several are then read in full and compared by SHA-256. The largest id stays. Null counts as
    the empty text; of rows repeated with their id one stays; a null id stays only if no row of that text
    has one. Other columns pass through; a column of the input that bears the name of a result is replaced.
    ``docs`` must give its rows in the same order whenever it is read, as files do.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    row, near, crowd, digest, best = (free_name(docs, n) for n in ("row_number", "group_number", "crowded", "digest", "best"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    numbered = docs.withColumn(row, F.monotonically_increasing_id()).withColumn(
        near, F.pmod(F.xxhash64(F.length(text), F.xxhash64(F.substring(text, 1, HEAD_CHARS))), F.lit(GROUP_NUMBERS)).cast("int"))
    crowded = numbered.groupBy(near).count().filter("count > 1").select(near, F.lit(True).alias(crowd))
    read = numbered.join(F.broadcast(crowded), near, "left")
    # A row that is alone so far gets a key of its own, so that such rows spread over all tasks.
    keyed = read.withColumn(digest, F.when(F.col(crowd), F.sha2(text, 256)).otherwise(F.col(row).cast("string")))
    groups = (keyed.filter(F.col(crowd)).groupBy(digest)
              .agg(F.max(F.struct(F.col(id_col).alias("id"), F.col(row).alias("row"))).alias(best),
                   F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    joined = keyed.join(groups, digest, "left")
    return joined.select(
        *[F.col(c) for c in docs.columns],
        F.when(F.col(best).isNull(), F.col(id_col)).otherwise(F.col(best)["id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(row) == F.col(best)["row"], F.lit(True)).alias("kept"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one row of each text stays."""
    return mark_exact_duplicates(docs).filter("kept").select(*docs.columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays, the number of equal texts and the SHA-256 of its text."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
