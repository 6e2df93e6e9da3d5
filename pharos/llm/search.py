"""Ranked lexical search for a set of queries over all documents: MaxScore with block maxima.

The index has a row for each range of documents. It holds a compressed block for each term that occurs there, with the
block's largest frequency and shortest document, from which the most that the block can add to a score follows. For a
query, terms whose bounds over the whole index can't reach its results even together are non-essential: only documents
that hold another term are candidates, and block maxima reject most of these before a non-essential block is
decompressed. Each task keeps the best documents of every query; these short lists are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharos.llm.storage import saved
from pharos.sources.tables import read_table

#: Documents of a range, results of a query, and queries that are answered together, which bounds what tasks are sent.
RANGE, RESULTS, QUERIES = 2048, 50, 2000
#: ASCII letters and digits and all other scripts' characters form terms; A-Z count as a-z.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max
_INDEX = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
                    ("documents", pa.list_(pa.int32())), ("most", pa.list_(pa.int64())), ("shortest", pa.list_(pa.int64())),
                    ("wide", pa.list_(pa.bool_())), ("postings", pa.binary())])
_INDEX_SQL = ("doc_ids array<long>, sizes array<long>, terms array<int>, documents array<int>, most array<long>, "
              "shortest array<long>, wide array<boolean>, postings binary")


def text_terms(text: str | None) -> list[str]:
    return (text or "").encode("utf-8", "replace").translate(_TERMS).decode().split(" ")


def _index_range(docs: pa.RecordBatch, vocabulary: pa.Array) -> dict:
    """The index row of some documents; only terms of ``vocabulary`` are kept, but all count for the sizes."""
    texts = [(t or b"").translate(_TERMS) for t in docs.column("text").cast(pa.binary()).to_pylist()]
    split = pc.split_pattern(pa.array(texts, pa.binary()).cast(pa.string()), " ")
    words, owner = split.flatten(), np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    sizes = np.bincount(owner[filled], minlength=len(texts))
    term = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy()
    known = term >= 0
    found, times = np.unique(term[known].astype(np.int64) * RANGE + owner[known], return_counts=True)
    term, doc = found // RANGE, found % RANGE
    starts = np.flatnonzero(np.diff(term, prepend=-1))
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = doc[starts]
    largest, shortest = (f.reduceat(v, starts) if len(starts) else starts for f, v in ((np.maximum, times), (np.minimum, sizes[doc])))
    wide = np.maximum(largest, np.maximum.reduceat(gaps, starts) if len(starts) else 0) > 255
    ends = np.append(starts[1:], len(doc))
    blocks = [np.stack([gaps[a:b], times[a:b]]).astype("<u4" if w else "u1").tobytes() for a, b, w in zip(starts, ends, wide)]
    return {"doc_ids": docs.column("doc_id").to_pylist(), "sizes": sizes, "terms": term[starts], "documents": ends - starts,
            "most": largest, "shortest": shortest, "wide": wide, "postings": b"".join(blocks)}


def build_index(docs: DataFrame, terms: list[str]) -> DataFrame:
    """The index of ``docs(doc_id, text)`` for ``terms``, written to shared storage. ``terms`` are sent to every task."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(terms, pa.string())
        for batch in batches:
            for at in range(0, len(batch), RANGE):
                yield pa.RecordBatch.from_pylist([_index_range(batch.slice(at, RANGE), vocabulary)], _INDEX)

    return saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX_SQL), "search-index")


class Scale:
    """What a term adds to a document's score, in whole numbers, given the number of documents and of all their terms."""

    def __init__(self, documents: int, terms: int):
        self.documents, self.terms = documents, max(1, terms)

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def part(self, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Grows with ``times`` and shrinks with ``size``, so extremes of a block give its bound."""
        return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * size * self.documents // self.terms))


class Blocks:
    """The blocks of one range of documents, decompressed when first asked for."""

    def __init__(self, row: dict, scale: Scale, n_terms: int):
        self.ids = np.array([_NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        self.sizes, self.documents = np.array(row["sizes"], np.int64), np.array(row["documents"], np.int64)
        self.wide, self.postings, self.scale = row["wide"], row["postings"], scale
        self.ends = np.cumsum(self.documents * np.where(self.wide, 8, 2))
        self.place = np.full(n_terms, -1)
        self.place[row["terms"]] = np.arange(len(row["terms"]))
        # One bound more, of 0, for terms that do not occur.
        self.bounds = np.append(scale.part(np.array(row["most"], np.int64), np.array(row["shortest"], np.int64)), 0)
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what its term adds to each, without the term's weight."""
        if block not in self.opened:
            n, wide = int(self.documents[block]), self.wide[block]
            raw = np.frombuffer(self.postings, "<u4" if wide else "u1", 2 * n, int(self.ends[block]) - n * (8 if wide else 2))
            docs = np.cumsum(raw[:n], dtype=np.int64)
            self.opened[block] = docs, self.scale.part(raw[n:].astype(np.int64), self.sizes[docs])
        return self.opened[block]


class Query:
    """The best documents for one query so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, results: int):
        order = np.argsort(weights * bounds, kind="stable")
        self.terms, self.weights, self.results = terms[order], weights[order], results
        self.together = np.cumsum((weights * bounds)[order])
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def search(self, blocks: Blocks) -> None:
        """Take the documents of ``blocks`` that belong among the best; equal scores go by document id."""
        least = int(self.scores[-1]) if len(self.scores) == self.results else 1
        place = blocks.place[self.terms]
        most = np.cumsum(self.weights * blocks.bounds[place])
        if not len(most) or most[-1] < least:
            return
        essential = int(np.searchsorted(self.together, least))  # the terms before it can't reach ``least`` together
        total = np.zeros(len(blocks.ids), np.int64)
        for j in range(essential, len(place)):
            if place[j] >= 0:
                docs, part = blocks.open(int(place[j]))
                total[docs] += self.weights[j] * part
        found = np.flatnonzero(total)
        for j in reversed(range(essential)):
            found = found[total[found] + most[j] >= least]
            if not len(found):
                return
            if place[j] >= 0:
                docs, part = blocks.open(int(place[j]))
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total[found] += np.where(docs[at] == found, self.weights[j] * part[at], 0)
        found = found[total[found] >= least]
        scores, ids = np.concatenate([self.scores, total[found]]), np.concatenate([self.ids, blocks.ids[found]])
        best = np.lexsort([ids, -scores])[:self.results]
        self.scores, self.ids = scores[best], ids[best]


def _answer(index: DataFrame, queries: list[list[int]], n_terms: int, results: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of each task for each query, given by the numbers of its terms."""
    total = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    scale, weights, bounds = Scale(*total), np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
    for row in index.select(F.inline(F.arrays_zip("terms", "documents", "most", "shortest"))).groupBy("terms").agg(
            F.sum("documents").alias("n"), F.max("most").alias("most"), F.min("shortest").alias("shortest")).toLocalIterator():
        weights[row.terms], bounds[row.terms] = scale.weight(row.n), scale.part(np.int64(row.most), np.int64(row.shortest))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_queries = [Query(t, weights[t], bounds[t], results) for t in (np.array(q, np.int64) for q in queries)]
        for batch in batches:
            for at in range(len(batch)):
                blocks = Blocks(batch.slice(at, 1).to_pylist()[0], scale, n_terms)
                for query in open_queries:
                    query.search(blocks)
        numbers = np.repeat(np.arange(len(queries)), [len(q.ids) for q in open_queries])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *c]) for c in ([q.ids for q in open_queries], [q.scores for q in open_queries]))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``results`` best of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    Every document is ranked; those that share no term of any weight with a query are no results. Queries are
    answered in blocks of ``QUERIES``. Null and empty texts have no terms. Rows that repeat an id are results of their
    own, as are queries that do; of equal scores the least ``doc_id`` comes first, and rows without one last.
    """
    rows, parts = queries.select(F.col("item_id").cast("long"), "text").toLocalIterator(), []
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    while block := list(islice(rows, QUERIES)):
        held = [set(text_terms(row.text)) - {""} for row in block]
        number = {term: i for i, term in enumerate(sorted(set().union(*held)))}
        found = _answer(build_index(docs, list(number)), [[number[t] for t in sorted(h)] for h in held], len(number), results)
        items = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], "query long, item_id long")
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= results)
        parts.append(ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
