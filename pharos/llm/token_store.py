"""A table of token ids in compressed byte planes.

Ids are cut into blocks of fixed size. A block is transposed, so that the first bytes of all its ids lie
together, then the second bytes and so on, and each plane is compressed by itself; the planes of high bytes
shrink to almost nothing. An index of plane sizes stands before the planes, so a reader opens only the blocks
that it needs. Documents of one task follow each other in runs, one row of the table each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharos.llm.encoding import tokenizer_path, word_encoder
from pharos.session import workspace
from pharos.sources.tables import read_table

MAGIC = b"IDPLANE1"
#: Ids of a block; ids after which a run of documents ends.
BLOCK, RUN = 1 << 16, 1 << 20
END_ID = 2
RUN_SCHEMA = "task int, start long, n_ids long, doc_ids array<long>, n_tokens array<long>, planes binary"


def to_planes(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """``ids`` (unsigned 32-bit) as magic, number of ids, block size, plane sizes and planes."""
    packer = zstandard.ZstdCompressor(level=1)
    planes = [packer.compress(np.ascontiguousarray(ids[at:at + block].astype("<u4").view(np.uint8).reshape(-1, 4)[:, k]))
              for at in range(0, len(ids), block) for k in range(4)]
    return b"".join([MAGIC, struct.pack("<QI", len(ids), block), np.array([len(p) for p in planes], "<u4").tobytes(), *planes])


def from_planes(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of what ``to_planes`` wrote; other blocks are not decompressed."""
    if data[:8] != MAGIC:
        raise ValueError("not a block of token planes")
    total, block = struct.unpack_from("<QI", data, 8)
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    blocks = -(-total // block)
    sizes = np.frombuffer(data, "<u4", 4 * blocks, 20)
    at = 20 + 16 * blocks + np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])
    unpacker, out = zstandard.ZstdDecompressor(), []
    for b in range(start // block, -(-stop // block)):
        planes = [np.frombuffer(unpacker.decompress(data[at[4 * b + k]:at[4 * b + k + 1]]), np.uint8) for k in range(4)]
        out.append(np.stack(planes, 1).reshape(-1).view("<u4"))
    first = start // block * block
    return np.concatenate(out)[start - first:stop - first]


def _encode_runs(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder, task, start = word_encoder(path), TaskContext.get().partitionId(), 0
    end = END_ID.to_bytes(4, "little")
    doc_ids, tokens = [], []

    def run() -> pa.RecordBatch:
        nonlocal start
        ids = np.frombuffer(b"".join(tokens), "<u4")
        row = {"task": task, "start": start, "n_ids": len(ids), "doc_ids": list(doc_ids),
               "n_tokens": [len(t) // 4 for t in tokens], "planes": to_planes(ids)}
        start += len(ids)
        doc_ids.clear()
        tokens.clear()
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("task", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())), ("planes", pa.binary())]))

    waiting = 0
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        for doc_id, encoded in zip(ids, encoder.encode(texts)):
            doc_ids.append(doc_id)
            tokens.append(encoded + end)
            waiting += len(encoded) // 4 + 1
            if waiting >= RUN:
                yield run()
                waiting = 0
    if tokens:
        yield run()


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all ``docs(doc_id, text)`` under ``path``, in ascending order of ``doc_id``.

    Each document ends with ``END_ID``; a null or empty text has that id alone. Rows without a ``doc_id``
    come first, rows that share one stay together.
    """
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _encode_runs(batches, tokenizer), RUN_SCHEMA)
     .write.option("compression", "none").parquet(path))


def _decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"]).tobytes()
            ends = np.cumsum([0, *row["n_tokens"]])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"]), pa.array(row["n_tokens"], pa.int64()),
                pa.array([ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document; ``start`` counts the ids of all documents before it."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(path)
    # One row for each task that wrote: their number bounds this window and what is broadcast.
    tasks = runs.groupBy("task").agg(F.sum("n_ids").alias("n"))
    before = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    return (runs.join(F.broadcast(before), "task")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "n_tokens", "planes")
            .mapInArrow(_decode_runs, "doc_id long, start long, n_tokens long, ids binary"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back and give each document's place and checksum."""
    path = workspace(spark, "token-store")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
