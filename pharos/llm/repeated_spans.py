"""Removal of passages that repeat across documents, by runs of words.

Texts are compared by the hashes of their runs of ``RUN`` words. Of every ``REACH`` neighbouring runs the one of
the least hash is an anchor, so two texts that share ``CUT_WORDS`` words share an anchor among them. A join over
all documents finds the anchors that occur more than once. Where the words around an anchor are the same in all
places, they repeat as a whole; elsewhere every run near the anchor is compared, which gives the edges to the word.
The first occurrence stays; words that any later one covers are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.storage import free_name, saved, thinned
from pharos.llm.words import hash_words, windows
from pharos.sources.tables import read_table

#: Words of a run; neighbouring runs of which one is an anchor; words that a stretch of text to be cut must have.
RUN, REACH = 16, 15
CUT_WORDS = RUN + REACH - 1
#: Scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, Chinese, Japanese): each character is a word.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3001-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
_MARKS = "".join(c for c in map(chr, range(0x0E00, 0x1800)) if category(c).startswith("M"))
_WORD = re.compile(rf"[^\s{_UNSPACED}]+|[{_UNSPACED}][{_MARKS}]*")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: list[str]) -> np.ndarray:
    return windows(hash_words(words), RUN)


def _anchors(runs: np.ndarray) -> np.ndarray:
    """Places of the anchors; texts of fewer than ``CUT_WORDS`` words have none."""
    if len(runs) < REACH:
        return np.zeros(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(runs, REACH)
    return np.unique(near.argmin(axis=1) + np.arange(len(near)))


def _ends(runs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last run within ``REACH`` of each place."""
    return np.maximum(at - REACH, 0), np.minimum(at + REACH, len(runs) - 1)


def _around(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of all words of the runs within ``REACH`` of each place; the outermost runs and the one between hold them."""
    first, last = _ends(runs, at)
    return ((runs[first] * _ODD + runs[at]) * _ODD + runs[last]) * _ODD + ((at - first) * (REACH + 1) + last - at).astype(np.uint64)


def _rows(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """A row for each place in ``found``, which has the places and hashes of each row of ``batch``."""
    owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    places, *hashes = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(places.astype(np.int32)),
                                       *(pa.array(h.view(np.int64)) for h in hashes)], names)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            runs = _runs(_WORD.findall(text or ""))
            at = _anchors(runs)
            found.append((at, runs[at], _around(runs, at)))
        yield _rows(batch, found, ["doc_id", "at", "run", "around"])


def _lists(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """The fields of the structs in each list of ``column``; a null is an empty list."""
    flat = column.flatten()
    fields = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}
    ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()])
    return ({n: v[a:b] for n, v in fields.items()} for a, b in zip(ends, ends[1:]))


def _find_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs within ``REACH`` of the given anchors."""
    for batch in batches:
        found = []
        for text, anchors in zip(batch.column("text").to_pylist(), _lists(batch.column("anchors"))):
            runs = _runs(_WORD.findall(text or ""))
            at = anchors["at"][anchors["at"] < len(runs)]
            first, last = _ends(runs, at)
            near = np.flatnonzero(_covered(first, last + 1, len(runs)))
            found.append((near, runs[near]))
        yield _rows(batch, found, ["doc_id", "at", "run"])


def _covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the ranges."""
    return np.cumsum(np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1))[:length] > 0


def cut_spans(text: str, at: np.ndarray, value: np.ndarray, whole: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of ``text`` that repeated runs cover.

    ``at`` has their places and ``value`` their hashes or, if ``whole``, those of all words around them. Places
    where the text has another hash belong to another text of the same id.
    """
    words = list(_WORD.finditer(text))
    runs = _runs([w.group() for w in words])
    inside = at < len(runs)
    at, value, whole = at[inside], value[inside], whole[inside].astype(bool)
    same = np.where(whole, _around(runs, at), runs[at]).view(np.int64) == value if len(at) else whole
    at, whole = at[same], whole[same]
    first, last = _ends(runs, at)
    covered = _covered(np.where(whole, first, at), np.where(whole, last, at) + RUN, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
    starts = [0, *(w.start() for w in words[1:]), len(text)]
    return [(starts[a], starts[b]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= CUT_WORDS]


def _cut(batches: Iterator[pa.RecordBatch], text_name: str, repeats: str, spans: str) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts, found = [], []
        for text, runs in zip(batch.column(text_name).to_pylist(), _lists(batch.column(repeats))):
            cuts = cut_spans(text, **runs) if text and len(runs["at"]) else []
            if cuts:
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            texts.append(text)
            found.append([{"start": a, "end": b} for a, b in cuts])
        others = [n for n in batch.schema.names if n not in (text_name, repeats)]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), pa.array(texts, pa.string()), pa.array(found, kind)],
                                         [*others, text_name, spans])


def _repeated(runs: DataFrame, *more: Column) -> DataFrame:
    """Rows of ``runs`` whose run occurs several times, with ``later``, whether it is not the first, and ``more`` of each run."""
    several = runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"), *more).filter("n > 1")
    return runs.join(several.drop("n"), "run").withColumn("later", F.expr("NOT (doc_id <=> first.doc_id AND at = first.at)")).drop("first")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_spans``, the character ranges cut.

    Of equal runs the one in the document of the least ``doc_id``, and there the earliest, stays. A stretch of
    fewer than ``CUT_WORDS`` words is left, so short phrases that many texts share are safe. Texts without
    repeats, null texts and rows without an id are returned unchanged; rows that repeat an id and its text are
    treated alike. Other columns pass through.
    """
    docs = docs.drop("removed_spans")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = saved(texts.mapInArrow(_find_anchors, "doc_id long, at int, run long, around long"), "anchors")
    anchors = saved(_repeated(anchors, (F.min("around") == F.max("around")).alias("whole")).filter("later OR NOT whole"), "repeated-anchors")
    edges = anchors.filter("NOT whole").groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("at")).alias("anchors"))
    near = thinned(texts, edges.select(F.col("id").alias("doc_id")), "doc_id").join(edges, F.expr("doc_id <=> id"))
    near = saved(near.select("doc_id", "text", "anchors").mapInArrow(_find_near, "doc_id long, at int, run long"), "runs-near-anchors")
    later = anchors.filter("whole").select("doc_id", "at", F.col("around").alias("value"), F.lit(True).alias("whole")).unionByName(
        _repeated(near).filter("later").select("doc_id", "at", F.col("run").alias("value"), F.lit(False).alias("whole")))
    repeats = free_name(docs, "repeats")
    by_doc = later.groupBy("doc_id").agg(F.collect_list(F.struct("at", "value", "whole")).alias(repeats))
    joined = docs.join(by_doc, "doc_id", "left").select(*docs.columns, repeats)
    others = [f for f in joined.schema.fields if f.name not in ("text", repeats)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "text string",
                        "removed_spans array<struct<start:int,end:int>>"])
    return joined.mapInArrow(lambda batches: _cut(batches, "text", repeats, "removed_spans"), schema).select(
        *docs.columns, "removed_spans")


def cut_repeats_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: repeated passages go, and with them documents of which nothing else remains."""
    cut = remove_repeated_spans(docs).filter("size(removed_spans) = 0 OR length(trim(text)) > 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_spans")
