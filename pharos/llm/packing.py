"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

For each sequence, subset sums of the lengths at hand, held as the bits of one integer, show the fill closest
to its capacity; the multiset of lengths is then read back step by step. What slack remains is filled by
cutting one more piece.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.encoding import tokenizer_path, word_encoder
from pharos.sources.tables import read_table

#: Tokens of a sequence, and the id that ends a document.
CAPACITY, END_ID = 4096, 2
#: Tokens that a task gathers before it packs them (4 bytes each).
GATHERED = 2_000_000
PACKED_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def fullest_subset(counts: dict[int, int], lengths: list[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best; the longest piece that fits is always among them.

    ``lengths`` are the keys of ``counts``, ascending. Lengths join the table of sums from the longest down
    until one sum is exact.
    """
    at = bisect_right(lengths, capacity) - 1
    if at < 0:
        return {}
    longest = lengths[at]
    room, used = capacity - longest, {longest: 1}
    sums, inside, steps = 1, (1 << (room + 1)) - 1, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        if sums >> room & 1:
            break
        steps.append((length, sums))
        more = sums
        for _ in range(min(counts[length] - (length == longest), room // length)):
            more = more << length & inside
            sums |= more
    left = sums.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            used[length] = used.get(length, 0) + 1
    return used


class Packer:
    """Pieces waiting for a sequence, by length. A piece is (document, start, length)."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.total = 0

    def add(self, piece: tuple) -> None:
        length = piece[2]
        if not self.counts.get(length):
            self.pieces.setdefault(length, [])
            insort(self.lengths, length)
        self.pieces[length].append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.total += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.total -= length
        if not self.counts[length]:
            self.lengths.remove(length)
        return self.pieces[length].pop()

    def sequence(self, capacity: int) -> list[tuple]:
        """Pieces that fill ``capacity`` exactly; at least that many tokens must be waiting."""
        out = [self.take(length) for length, n in fullest_subset(self.counts, self.lengths, capacity).items() for _ in range(n)]
        slack = capacity - sum(p[2] for p in out)
        while slack:
            document, start, length = self.take(self.lengths[-1])
            cut = min(slack, length)
            out.append((document, start, cut))
            if length > cut:
                self.add((document, start + cut, length - cut))
            slack -= cut
        return out


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, packer = word_encoder(path), Packer()
    end = END_ID.to_bytes(4, "little")
    number = TaskContext.get().partitionId() << 40
    ready: list[tuple] = []

    def place(pieces: list[tuple]) -> None:
        nonlocal number
        offset = 0
        for (doc_id, ids), start, length in pieces:
            ready.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, number, offset))
            offset += length
        number += 1

    def rows() -> pa.RecordBatch:
        names = [f.split()[0] for f in PACKED_SCHEMA.split(", ")]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*ready), kinds)], names)
        ready.clear()
        return out

    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = batch.column("text").to_pylist()
        for document in zip(ids, (b + end for b in encoder.encode(texts))):
            tokens = len(document[1]) // 4
            whole = tokens - tokens % capacity
            for start in range(0, whole, capacity):
                place([(document, start, capacity)])
            if tokens > whole:
                packer.add((document, whole, tokens - whole))
            if packer.total >= GATHERED:
                while packer.total >= capacity:
                    place(packer.sequence(capacity))
            if len(ready) >= 2000:
                yield rows()
    while packer.total:  # the last tokens fill sequences whose lengths are powers of two
        place(packer.sequence(min(capacity, 1 << (packer.total.bit_length() - 1))))
        if len(ready) >= 2000:
            yield rows()
    if ready:
        yield rows()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in which sequence, with its ids.

    ``capacity`` must be a power of two. Each task packs its own documents, so no token is shuffled; every
    sequence is full or has a power of two as its length, so none needs padding. Null and empty texts are the
    end id alone. ``ids`` are little-endian unsigned 32-bit integers; rows without an id are packed as others.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer, capacity), PACKED_SCHEMA)


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: training sequences of the documents that remain."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_stage(spark, read_table(spark, data_dir, "documents"), data_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
