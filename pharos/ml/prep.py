"""Feature preparation fitted on training rows only: roles, fill values, indicator slots, the assembled vector.

Fill values and slots come from per-(column, value) count tables built by one aggregation over a stacked
long form of the training rows, so every column is handled in one pass and partial aggregation keeps the
shuffle to distinct values. The vocabulary may hold every patient, so it is a table and never leaves the
executors: rows find their slots by a join with each column's part, which Spark broadcasts only if it is small.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from pharos.functions.numbers import is_number_text

#: Added by ``Preparation.encode``: the slot of each categorical value (-1 if unseen), and the filled numbers.
SLOTS, NUMBERS = "__slots", "__numbers"
FEATURES = "features"
#: Accuracy of the percentiles between which an exact median is looked for.
MEDIAN_ACCURACY = 10_000


def infer_roles(df: DataFrame, target: str) -> list[tuple[str, str]]:
    """Every non-target column, in order, as ``numeric`` when all its non-null values written as text read
    back as numbers, else ``categorical``. One aggregation over the rows."""
    def unreadable(c: str) -> Column:
        kind = df.schema[c].dataType
        if isinstance(kind, IntegralType):
            return F.lit(False)
        if isinstance(kind, FractionalType):  # any number but these is written as one
            return F.isnan(c) | (F.abs(c) == float("inf"))
        return ~is_number_text(F.col(c).cast("string"))

    cols = [c for c in df.columns if c != target]
    aggs = [F.count(F.when(F.col(c).isNotNull() & unreadable(c), 1)).alias(c) for c in cols]
    bad = df.agg(*aggs).first().asDict()
    return [(c, "numeric" if bad[c] == 0 else "categorical") for c in cols]


def declared_roles(spec: DataFrame, columns: list[str]) -> list[tuple[str, str, int]]:
    """Declared features of the manifest that the dataset has: (column, role, position), by position."""
    rows = (spec.filter(F.col("feature_kind").isNotNull() & ~F.coalesce(F.col("is_target"), F.lit(False)))
            .select("column_name", "feature_kind", "position").orderBy("position").collect())
    return [(r[0], r[1], int(r[2])) for r in rows if r[0] in columns]


def _stacked(df: DataFrame, cols: list[str], as_type: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(as_type).alias("v")) for c in cols])
    return df.select(F.inline(pairs)).filter(F.col("v").isNotNull())


def mode_values(train: DataFrame, cols: list[str]) -> dict[str, tuple[str, int]]:
    """Most frequent non-null value per column (ties: smallest in code-point order) and its count."""
    if not cols:
        return {}
    counts = _stacked(train, cols, "string").groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(F.min_by(F.struct("v", "n"), F.struct(-F.col("n"), F.col("v"))).alias("b"))
    return {r[0]: (r[1], int(r[2])) for r in best.select("column", "b.v", "b.n").collect()}


def median_values(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, int]]:
    """Exact median per column (mean of the middle pair for an even count) and the non-null count.

    Selection by rank: approximate percentiles on both sides of the middle bound a narrow range that holds it, and
    counts tell how many values lie below. Only the distinct values of that range are put in order.
    """
    if not cols:
        return {}
    values = _stacked(train, cols, "double")
    # The rank error is at most n / MEDIAN_ACCURACY, a tenth of the distance from the middle.
    away = 10 / MEDIAN_ACCURACY
    ranges = values.groupBy("column").agg(
        F.percentile_approx("v", [0.5 - away, 0.5 + away], MEDIAN_ACCURACY).alias("ends"), F.min("v").alias("least"),
        F.max("v").alias("most"), F.count(F.lit(1)).alias("total"))
    # So few values that the middle may lie beside both percentiles are taken whole.
    few = F.col("total") < MEDIAN_ACCURACY
    ranges = ranges.select("column", "total", F.when(few, F.col("least")).otherwise(F.col("ends")[0]).alias("low"),
                           F.when(few, F.col("most")).otherwise(F.col("ends")[1]).alias("high"))
    # One row per column. Values below the range are counted together, under null.
    near = values.join(F.broadcast(ranges), "column").filter("v <= high")
    counts = near.groupBy("column", "total", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("column").orderBy(F.col("v").asc_nulls_first()))
    ranked = counts.withColumn("upto", upto)
    middle = lambda rank: F.min(F.when(F.col("upto") > F.floor(rank), F.col("v")))
    picked = ranked.groupBy("column").agg(middle((F.col("total") - 1) / 2).alias("a"), middle(F.col("total") / 2).alias("b"),
                                          F.max("total").alias("total"))
    return {r[0]: ((r[1] + r[2]) / 2.0, int(r[3])) for r in picked.collect()}


def approx_median_values(train: DataFrame, cols: list[str], accuracy: int = 100_000) -> dict[str, tuple[float, int]]:
    """Medians by ``percentile_approx`` (rank error at most n/accuracy) for very large training sets."""
    if not cols:
        return {}
    st = _stacked(train, cols, "double")
    rows = st.groupBy("column").agg(F.percentile_approx("v", 0.5, accuracy).alias("m"), F.count(F.lit(1)).alias("n")).collect()
    return {r[0]: (float(r[1]), int(r[2])) for r in rows}


def write_vocabulary(train: DataFrame, cols: list[str], fills: dict[str, tuple[str, int]], path: str) -> int:
    """Number the distinct training values of ``cols``, nulls filled, and return how many there are.

    Slots run through the columns in order, and in each through its values in code-point order. ``path`` gets a folder
    for each column with ``category, slot``. Values are sorted by range, so a slot is a value's place in its partition
    after the values of the partitions before.
    """
    spark = train.sparkSession
    if not cols:
        return 0
    filled = train.select(*[F.coalesce(F.col(c).cast("string"), F.lit(fills[c][0])).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("category")) for i, c in enumerate(cols)])
    ordered = os.path.join(path, "ordered")
    (filled.select(F.inline(pairs)).distinct().repartitionByRange("place", "category").sortWithinPartitions("place", "category")
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(ordered))
    values = spark.read.parquet(ordered).withColumn("part", F.shiftright("at", 33))
    sizes = values.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    slot = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    (values.join(F.broadcast(before), "part").select("place", "category", slot.cast("int").alias("slot"))
     .write.partitionBy("place").parquet(os.path.join(path, "slots")))
    return values.count()


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), len(flat) // max(1, len(lists)))


def _vectors(slots: pa.Array, numbers: pa.Array, n_slots: int) -> pa.Array:
    """Sparse vectors with 1 in each slot, then the numbers."""
    rows = len(slots)
    slots, numbers = matrix(slots), matrix(numbers)
    places = np.hstack([slots, np.broadcast_to(np.arange(n_slots, n_slots + numbers.shape[1]), (rows, numbers.shape[1]))]).astype(np.int32)
    values, held = np.hstack([np.ones(slots.shape), numbers]), places >= 0
    ends = np.concatenate([[0], np.cumsum(held.sum(1))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(rows, np.int8)), pa.array(np.full(rows, n_slots + numbers.shape[1], np.int32)),
         pa.ListArray.from_arrays(ends, places[held]), pa.ListArray.from_arrays(ends, values[held])], ["type", "size", "indices", "values"])


@dataclass
class Preparation:
    """Fitted preparation: which columns are used, their fill values, and the table of categorical slots."""

    categorical: list[str]
    numeric: list[str]
    modes: dict[str, tuple[str, int]]
    medians: dict[str, tuple[float, int]]
    n_slots: int
    vocabulary: str

    def _slots(self, spark: SparkSession, place: int) -> DataFrame:
        return spark.read.schema("category string, slot int").parquet(os.path.join(self.vocabulary, "slots", f"place={place}"))

    def layout(self, spark: SparkSession) -> DataFrame:
        """``column, category, slot`` of every slot."""
        out = spark.createDataFrame([], "column string, category string, slot int")
        for place, c in enumerate(self.categorical):
            out = out.unionByName(self._slots(spark, place).withColumn("column", F.lit(c)))
        return out

    def widest(self) -> tuple[int, tuple[int, int]]:
        """Place of the categorical column with most slots, and the range of its slots."""
        if not self.categorical:
            return 0, (0, 0)
        spark = SparkSession.getActiveSession()
        slots = spark.read.parquet(os.path.join(self.vocabulary, "slots")).groupBy("place").agg(F.min("slot"), F.max("slot"))
        place, first, last = max(slots.collect(), key=lambda r: (r[2] - r[1], -r[0]))
        return place, (first, last + 1)

    def width(self) -> int:
        return self.n_slots + len(self.numeric)

    def encode(self, df: DataFrame) -> DataFrame:
        """``df`` with ``SLOTS`` and ``NUMBERS``; nulls are filled first."""
        out, found = df, []
        for place, c in enumerate(self.categorical):
            own = self._slots(df.sparkSession, place).select(F.col("category").alias(f"__c{place}"), F.col("slot").alias(f"__s{place}"))
            value = F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c][0]))
            out = out.join(own, value == F.col(f"__c{place}"), "left")
            found.append(F.coalesce(f"__s{place}", F.lit(-1)))
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c][0]))) for c in self.numeric]
        return out.select(*df.columns, F.array(*found).cast("array<int>").alias(SLOTS), F.array(*numbers).cast("array<double>").alias(NUMBERS))

    def vectors(self, encoded: DataFrame) -> DataFrame:
        """Encoded rows with the assembled vector ``FEATURES``: indicators, then unscaled numbers."""
        n_slots = self.n_slots

        def vectors(slots: pa.Array, numbers: pa.Array) -> pa.Array:
            return _vectors(slots, numbers, n_slots)

        return encoded.withColumn(FEATURES, F.arrow_udf(vectors, VectorUDT())(SLOTS, NUMBERS))


def fit_preparation(train: DataFrame, roles: list[tuple[str, str]], path: str, exact_median: bool = True) -> Preparation:
    """Fill values and slots from training rows; columns with no non-null training value are dropped.

    ``path`` is a new folder for the vocabulary.
    """
    cat = [c for c, r in roles if r == "categorical"]
    num = [c for c, r in roles if r == "numeric"]
    modes = mode_values(train, cat)
    medians = (median_values if exact_median else approx_median_values)(train, num)
    cat = [c for c in cat if c in modes]
    num = [c for c in num if c in medians]
    return Preparation(cat, num, modes, medians, write_vocabulary(train, cat, modes, path), path)
