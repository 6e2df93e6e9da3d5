"""Exact, seeded, stratified train/test split.

Test size is ``ceil(share * n)``; class ``c`` gets ``floor(n_c * n_test / n)`` test rows and the remaining
test rows go to the largest fractional remainders (ties by label). Rows are ordered within their class by
SHA-256 of the seed and the row's content, so a rerun gives the same split.

A window per class would run in as many tasks as there are classes. Instead rows are counted per
(class, 16-bit hash bucket); running totals over that small table locate, per class, the one bucket where
the quota ends. Rows below it go to test, rows above it to train, and only the boundary bucket is ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharos.functions.rows import row_text

BUCKETS_HEX = 4  # 16-bit buckets
#: Added by ``with_bucket``.
BUCKET = "__bucket"


def class_quotas(counts: dict[str, int], share: float) -> dict[str, int]:
    """Test rows per class: floor shares, then largest remainders, ties by label ascending."""
    n = sum(counts.values())
    n_test = math.ceil(share * n)
    base = {c: (k * n_test) // n for c, k in counts.items()}
    rest = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_test) % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def _seeded_hash(columns: list[str], seed: int) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(str(seed)), row_text(columns)), 256)


def with_bucket(df: DataFrame, seed: int = 42) -> DataFrame:
    """``df`` with the bucket of each row's hash. A split passes over its rows several times, and hashing is what costs
    most, so rows that are written before they are split are best written with it."""
    return df.withColumn(BUCKET, F.conv(F.substring(_seeded_hash(df.columns, seed), 1, BUCKETS_HEX), 16, 10).cast("int"))


def stratified_split(df: DataFrame, label: str, share: float = 0.3, seed: int = 42, out: str = "split") -> DataFrame:
    """Every row once, with ``out`` = ``train`` or ``test``. A class with one row fails the job.

    Buckets that ``df`` has by ``with_bucket``, with the same seed, are used and dropped.
    """
    spark = df.sparkSession
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    single = sorted(str(c) for c, k in counts.items() if k < 2)
    if single:
        raise ValueError(f"classes with fewer than two rows cannot be stratified: {single}")
    quotas = class_quotas(counts, share) if counts else {}

    columns = [c for c in df.columns if c != BUCKET]
    hashed = (df if BUCKET in df.columns else with_bucket(df, seed)).withColumnRenamed(BUCKET, "__b")
    per_bucket = hashed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(
        Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], schema=hashed.select(label).schema.add("__q", "long"))
    # One boundary row per class: its size is bounded by the number of classes, so it is broadcast.
    boundary = (per_bucket.withColumn("__before", before).join(quota_df, on=label)
                .filter((F.col("__before") < F.col("__q")) & (F.col("__before") + F.col("__n") >= F.col("__q")))
                .select(label, F.col("__b").alias("__bb"), (F.col("__q") - F.col("__before")).alias("__need")))
    tagged = hashed.join(F.broadcast(boundary), on=label, how="left")
    b, bb = F.col("__b"), F.col("__bb")
    clear = tagged.filter(bb.isNull() | (b != bb)).withColumn(
        out, F.when(bb.isNotNull() & (b < bb), F.lit("test")).otherwise(F.lit("train")))
    edge = tagged.filter(b == bb).withColumn("__h", _seeded_hash(columns, seed)).withColumn(
        "__r", F.row_number().over(Window.partitionBy(label, "__b").orderBy("__h")))
    edge = edge.withColumn(out, F.when(F.col("__r") <= F.col("__need"), F.lit("test")).otherwise(F.lit("train"))).drop("__r")
    return clear.select(*columns, out).unionByName(edge.select(*columns, out))


def grouped_split(df: DataFrame, group: F.Column, share: float = 0.3, seed: int = 42, out: str = "split") -> DataFrame:
    """Every row once, with ``out`` = ``train`` or ``test``, and all rows of a ``group`` on the same side.

    Groups are tested in the order of a seeded hash until the next one would exceed ``share`` of the rows, so the
    test rows fall short by less than one group. Row counts per 16-bit bucket of the hash show in which bucket
    that happens; only the groups of that bucket are then ranked to find the hash where testing ends.
    """
    hashed = df.withColumn("__h", F.sha2(F.concat_ws("\x1f", F.lit(str(seed)), group), 256))
    groups = hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).withColumn("__b", F.substring("__h", 1, BUCKETS_HEX))
    buckets = sorted((r[0], r[1]) for r in groups.groupBy("__b").agg(F.sum("__n")).collect())  # 65,536 at most
    quota, before, last = math.floor(share * sum(n for _, n in buckets)), 0, None
    for last, n in buckets:
        if before + n > quota:
            break
        before += n
    total = F.sum("__n").over(Window.partitionBy("__b").orderBy("__h"))
    end = (groups.filter(F.col("__b") == F.lit(last)).withColumn("__t", total)
           .filter(F.col("__t") + before > quota).agg(F.min("__h")).first()[0])
    tested = F.lit(True) if end is None else F.col("__h") < end
    return hashed.withColumn(out, F.when(tested, "test").otherwise("train")).select(*df.columns, out)
