"""Packing documents whole into as few sequences as possible, by bulk-synchronous best fit.

Documents and the gaps of open sequences are sorted by size. One sweep from large to small gives each document its
successor, the narrowest gap that holds it; where several documents want one gap, their rank decides and the others
get the next wider ones. All matches of a sweep take effect at once, then the smaller gaps are sorted again. Every
task does this for its own documents; sequences that remain half empty are joined across tasks in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.encoding import tokenizer_path, word_encoder
from pharos.llm.storage import saved
from pharos.sources.tables import read_table

#: Tokens of a sequence, and the id that ends a document.
CAPACITY, END_ID = 2048, 0
#: Tokens that a task gathers before it packs them (4 bytes each).
GATHERED = 4_000_000
PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
          "sequence_id": pa.int64(), "offset": pa.int64(), "filled": pa.int64()}
_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, filled long"


def successors(documents: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The gap that each document gets, or -1; both are given by size, the largest first.

    From large to small, every gap adds a level and every document takes the last one added. So the gap of a
    document is what stands before it on its level.
    """
    sizes = np.concatenate([gaps, documents])
    order = np.argsort(-sizes, kind="stable")  # at equal size the gap comes first
    is_gap = order < len(gaps)
    level = np.cumsum(np.where(is_gap, 1, -1)) + ~is_gap
    by_level = np.argsort(level, kind="stable")
    own, before = by_level[1:], by_level[:-1]
    pair = (level[own] == level[before]) & ~is_gap[own] & is_gap[before]
    found = np.full(len(documents), -1)
    found[order[own[pair]] - len(gaps)] = order[before[pair]]
    return found


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each document, and how far each sequence is filled. No length may exceed ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled, left = np.zeros(0, np.int64), np.argsort(-lengths, kind="stable")
    while len(left):
        widest = np.argsort(filled, kind="stable")
        gap = successors(lengths[left], capacity - filled[widest])
        fits = gap >= 0
        if not fits.any():  # as many new sequences as the rest fills at least
            filled = np.concatenate([filled, np.zeros(-(-lengths[left].sum() // capacity), np.int64)])
            continue
        placed, into = left[fits], widest[gap[fits]]
        sequence[placed], offset[placed] = into, filled[into]
        filled[into] += lengths[placed]
        left = left[~fits]
    return sequence, offset, filled


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(path), END_ID.to_bytes(4, "little")
    number, waiting, tokens = TaskContext.get().partitionId() << 40, [], 0

    def packed(last: bool) -> Iterator[pa.RecordBatch]:
        """Rows of the sequences of all waiting pieces; until the last call, half-empty ones go on waiting."""
        nonlocal number, waiting, tokens
        pieces, waiting = waiting, []
        sequence, offset, filled = best_fit(np.array([len(p[3]) // 4 for p in pieces], np.int64), capacity)
        rows = []
        for piece, s, o in zip(pieces, sequence.tolist(), offset.tolist()):
            if last or 2 * filled[s] > capacity:
                rows.append((*piece[:3], len(piece[3]) // 4, piece[3], number + s, o, int(filled[s])))
            else:
                waiting.append(piece)
        number, tokens = number + len(filled), sum(len(p[3]) // 4 for p in waiting)
        for at in range(0, len(rows), 2000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at:at + 2000]), PIECES.values())], list(PIECES))

    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
            ids += end
            for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                waiting.append((doc_id, piece, start, ids[4 * start:4 * (start + capacity)]))
            tokens += len(ids) // 4
            if tokens >= GATHERED:
                yield from packed(False)
    yield from packed(True)


def _joined(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """``old, new, shift``: where the contents of sequences that tasks left half empty go.

    A task leaves one of these, or a few, so their number follows that of the tasks and not of the documents.
    """
    loose = pieces.filter((F.col("offset") == 0) & (2 * F.col("filled") <= capacity)).select("sequence_id", "filled")
    old, lengths = np.array(loose.orderBy("sequence_id").collect(), np.int64).reshape(-1, 2).T
    sequence, offset, _ = best_fit(lengths, capacity)
    first = np.zeros(len(old), np.int64)
    first[sequence[offset == 0]] = old[offset == 0]  # a joined sequence has the number of what stands first in it
    return spark.createDataFrame(list(zip(old.tolist(), first[sequence].tolist(), offset.tolist())), "old long, new long, shift long")


def pack_whole(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` for each piece of each row of ``docs(doc_id, text)``.

    Only documents of more than ``capacity`` tokens are cut, into pieces of that length and a rest. ``ids`` are
    little-endian unsigned 32-bit integers. A null or empty text is the end id alone. Rows that repeat an id, or have
    none, are packed as any others.
    """
    pieces = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer, capacity), _SCHEMA), "packed-pieces")
    moves = F.broadcast(_joined(docs.sparkSession, pieces, capacity))
    return pieces.join(moves, F.col("sequence_id") == F.col("old"), "left").select(
        "doc_id", "piece", "start", "length", "ids", F.coalesce("new", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in sequences that cut only the longest ones, with a checksum of its ids."""
    packed = pack_whole(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
