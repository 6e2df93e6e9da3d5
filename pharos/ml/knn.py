"""Exact k-nearest-neighbour vote without comparing all pairs.

Training rows are cut into cells at medians, always along the number that varies most, so cells hold about equally many
rows however the values are spread. Each query row is compared with its own cell first. The k-th distance found there
shows which other cells can hold anything closer: those whose box, the range of each number in the cell, is nearer. After
these the result is exact. Cells are compared in blocks, so one that can't be cut (equal rows) is spread over tasks too.

Distances are those of the assembled vectors, without building them: squared differences of the numbers, plus, per
categorical column, 0 for the same slot, 2 for different ones, and 1 if the query's value was never seen in training.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharos.ml.prep import NUMBERS, SLOTS, matrix
from pharos.session import workspace

LABEL, PREDICTION, DISTANCE = "__label", "prediction", "__distance"
#: Rows that a cell should hold, and how many cells there may be; the box of each cell is sent to every task.
CELL_ROWS, CELLS = 1000, 4096
#: Training rows that show where to cut. They decide how even the cells are, not what is found.
SAMPLE = 50_000
#: Training rows, and query rows, that one task compares at once.
BLOCK = 20_000


def cut_space(sample: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the number along which each cell is cut, and where; a value above it goes to the second half."""
    cells, levels = [sample], []
    for _ in range(depth):
        by, at, halves = [], [], []
        for rows in cells:
            number = int(np.argmax(np.ptp(rows, axis=0))) if len(rows) and rows.shape[1] else 0
            middle = float(np.median(rows[:, number])) if len(rows) and rows.shape[1] else np.inf
            if len(rows) and rows.shape[1] and middle == rows[:, number].max():  # otherwise nothing would lie above it
                below = rows[rows[:, number] < middle, number]
                middle = float(below.max()) if len(below) else np.inf
            by.append(number)
            at.append(middle)
            above = rows[:, number] > middle if rows.shape[1] else np.zeros(len(rows), bool)
            halves += [rows[~above], rows[above]]
        levels.append((np.array(by), np.array(at)))
        cells = halves
    return levels


def _cells_of(numbers: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    cell = np.zeros(len(numbers), np.int64)
    for by, at in levels if numbers.shape[1] else []:
        cell = 2 * cell + (numbers[np.arange(len(numbers)), by[cell]] > at[cell])
    return cell


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``rows`` for each of ``queries``, in blocks of a bounded number of distances."""
    ids, distances, labels = [], [], []
    if queries.num_rows and rows.num_rows:
        q_numbers, q_slots = (matrix(queries.column(c).combine_chunks()) for c in (NUMBERS, SLOTS))
        numbers, slots = (matrix(rows.column(c).combine_chunks()) for c in (NUMBERS, SLOTS))
        label, k = rows.column(LABEL).to_numpy(), min(k, rows.num_rows)
        step = max(1, 2_000_000 // rows.num_rows)
        for start in range(0, queries.num_rows, step):
            part = slice(start, start + step)
            square = np.zeros((len(q_numbers[part]), rows.num_rows))
            for own, other in zip(q_numbers[part].T, numbers.T):
                square += (own[:, None] - other) ** 2
            for own, other in zip(q_slots[part].T, slots.T):
                square += np.where(own < 0, 1, 2)[:, None] * (own[:, None] != other)
            near = np.argpartition(square, k - 1, axis=1)[:, :k]
            ids.append(np.repeat(queries.column("query").to_numpy()[part], k))
            distances.append(np.sqrt(np.take_along_axis(square, near, 1)).ravel())
            labels.append(label[near].ravel())
    kinds = {"query": np.int64, "distance": np.float64, "label": np.float64}
    return pa.table({n: np.concatenate([np.zeros(0, t), *c]).astype(t) for (n, t), c in zip(kinds.items(), (ids, distances, labels))})


def _compare(queries: DataFrame, rows: DataFrame, sizes: dict[int, int], k: int) -> DataFrame:
    """The nearest rows for each query row in its ``cell``; ``rows`` are placed already, and ``sizes`` counts them by cell."""
    asked = {r.cell: r.n for r in queries.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    parts = lambda counts: F.create_map(*[F.lit(x) for cell, n in counts.items() if n > BLOCK for x in (cell, -(-n // BLOCK))]) \
        if any(n > BLOCK for n in counts.values()) else F.lit(None).cast("map<int,int>")
    row_parts, query_parts = (F.coalesce(F.try_element_at(parts(c), F.col("cell")), F.lit(1)) for c in (sizes, asked))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    # Each block of query rows meets each block of training rows of the cell.
    left = queries.withColumn("q", F.pmod(F.xxhash64("query"), query_parts).cast("int")).withColumn("r", every(row_parts))
    right = rows.withColumn("r", F.pmod(F.xxhash64("row"), row_parts).cast("int")).withColumn("q", every(query_parts))
    return left.groupBy("cell", "q", "r").cogroup(right.groupBy("cell", "q", "r")).applyInArrow(
        lambda a, b: _nearest(a, b, k), "query long, distance double, label double")


def vote(train: DataFrame, encoded: DataFrame, k: int = 5, exact: bool = True) -> DataFrame:
    """``encoded`` with ``prediction``, the commonest label of the ``k`` nearest rows of ``train``, and the k-th distance.

    Both have ``SLOTS`` and ``NUMBERS``; ``train`` also ``LABEL``, a number, of which the least wins a tie. Unless
    ``exact``, only the cell of each query row is searched. Results are null if there are no training rows.
    """
    spark, root = encoded.sparkSession, workspace(encoded.sparkSession, "neighbours")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(root, name))
        return spark.read.parquet(os.path.join(root, name))

    n = train.count()
    depth = min(int(np.log2(CELLS)), max(0, int(np.ceil(np.log2(max(n, 1) / CELL_ROWS)))))
    sample = train.sample(min(1.0, SAMPLE / max(n, 1)), 1).select(NUMBERS).collect() if depth else []
    levels = cut_space(np.array([r[0] for r in sample], np.float64), depth) if sample else []

    def cell(numbers: pa.Array) -> pa.Array:
        return pa.array(_cells_of(matrix(numbers), levels).astype(np.int32))

    place = F.arrow_udf(cell, "int")(NUMBERS).alias("cell")
    rows = written(train.select(F.monotonically_increasing_id().alias("row"), SLOTS, NUMBERS, LABEL, place), "rows")
    queries = written(encoded.withColumn("query", F.monotonically_increasing_id()).withColumn("cell", place), "queries")
    width = len((rows.select(NUMBERS).first() or [[]])[0])
    boxes = rows.groupBy("cell").agg(F.count("*").alias("n"), F.array(*[F.min(F.col(NUMBERS)[i]) for i in range(width)]).alias("low"),
                                     F.array(*[F.max(F.col(NUMBERS)[i]) for i in range(width)]).alias("high")).collect()
    sizes, known = {b.cell: b.n for b in boxes}, np.array([b.cell for b in boxes], np.int32)
    low, high = (np.array([b[side] for b in boxes], np.float64).reshape(len(boxes), width) for side in ("low", "high"))

    def closer(numbers: pa.Array, own: pa.Array, distance: pa.Array) -> pa.Array:
        """Other cells whose box is no farther than ``distance``; all if there is none yet."""
        asked, out = matrix(numbers), []
        limits = np.nan_to_num(distance.to_numpy(zero_copy_only=False), nan=np.inf) ** 2 * (1 + 1e-9)
        for row, cell, limit in zip(asked, own.to_numpy(), limits):
            gap = np.maximum(np.maximum(low - row, row - high), 0)
            out.append(known[((gap ** 2).sum(1) < limit) & (known != cell)])
        return pa.array(out, pa.list_(pa.int32()))

    few = queries.select("query", "cell", SLOTS, NUMBERS)
    best = lambda found: found.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "label"))), 1, k).alias("near"))
    found = written(_compare(few, rows, sizes, k), "own-cell")
    if exact and len(boxes) > 1:
        last = F.try_element_at("near", F.lit(k))["distance"]
        open_rows = few.join(best(found), "query", "left").withColumn("others", F.arrow_udf(closer, "array<int>")(NUMBERS, "cell", last))
        more = written(open_rows.select("query", F.explode("others").alias("cell"), SLOTS, NUMBERS), "other-cells")
        found = found.unionByName(_compare(more, rows, sizes, k))
    labels = F.transform("near", lambda x: x["label"])
    votes = F.transform(F.array_distinct(labels), lambda own: F.struct(
        (-F.size(F.filter(labels, lambda x: x == own))).alias("n"), own.alias("label")))
    result = best(found).select("query", F.array_min(votes)["label"].alias(PREDICTION), F.element_at("near", -1)["distance"].alias(DISTANCE))
    return queries.join(result, "query", "left").drop("query", "cell")
