"""Which tokens of two tokenizers cover the same bytes of a text, and how often each pair of ids meets in a corpus.

After both have encoded a text, places where both begin a token with a space are anchors, and cut it into windows of a
few tokens. Most windows recur, so each distinct one, known by its two tuples of ids, is aligned once for a chunk of
documents. A chunk also notes in how many of its documents each pair of ids is linked. These counts are added up over
all chunks, and each chunk gets back those of its own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.encoding import SPACE, PieceEncoder, WordEncoder, tokenizer_path
from pharos.llm.storage import saved
from pharos.sources.tables import read_table

#: Characters of the documents that are encoded together, and of those that form a chunk.
TOGETHER, CHUNK = 9_000_000, 3_000_000
_PAIR = np.int64(1 << 32)
_CHUNKS = {"chunk": pa.int64(), "doc_ids": pa.list_(pa.int64()), "counts": pa.list_(pa.list_(pa.int64())), "groups": pa.list_(pa.string()),
           "windows": pa.list_(pa.int32()), "links": pa.list_(pa.int32()), "link_pairs": pa.list_(pa.int32()),
           "pairs": pa.list_(pa.int64()), "documents": pa.list_(pa.int32())}
_CHUNKS_SQL = ("chunk long, doc_ids array<long>, counts array<array<long>>, groups array<string>, windows array<int>, links array<int>, "
               "link_pairs array<int>, pairs array<long>, documents array<int>")
_RESULT = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
           "n_best": pa.int64(), "count_sum": pa.int64(), "groups_sha256": pa.string()}


def byte_level_spelling(tokens: dict[str, int]) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, which writes bytes that don't print as characters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    out = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        out[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return out


class Side:
    """One of the two tokenizers: its encoder, and the bytes that each id stands for."""

    def __init__(self, encoder: WordEncoder | PieceEncoder, spelled: list[bytes]):
        self.encoder, self.spelled = encoder, spelled
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.spaced = np.array([s[:1] == b" " for s in spelled])


@lru_cache(maxsize=1)
def _sides(words: str, pieces: str) -> tuple[Side, Side]:
    a, b = WordEncoder(words, plain=True), PieceEncoder(pieces)
    spelled = [bytes([int(p[3:5], 16)]) if b.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(b.pieces)]
    return Side(a, byte_level_spelling(a.tokenizer.get_vocab())), Side(b, spelled)


def _given_back(text: str, ids: list[np.ndarray], sides: tuple[Side, Side], exactly: bool) -> bool:
    """Whether both tokenizers give back ``text`` with a space before it; unless ``exactly``, by its length alone."""
    want = b" " + text.encode("utf-8", "replace")
    if exactly:
        return all(b"".join(map(side.spelled.__getitem__, i.tolist())) == want for side, i in zip(sides, ids))
    return all(side.lengths[i].sum() == len(want) for side, i in zip(sides, ids))


def _windows(ids: tuple[np.ndarray, np.ndarray], documents: np.ndarray, sides: tuple[Side, Side]) -> tuple[list, np.ndarray]:
    """Where each window begins among the tokens of either side, with the ends last, and in which document it lies.

    ``documents`` has the byte at which each document begins, and the last one ends.
    """
    starts = [np.cumsum(side.lengths[i]) - side.lengths[i] for side, i in zip(sides, ids)]
    anchor = np.zeros((2, int(documents[-1]) + 1), bool)
    for row, start, side, i in zip(anchor, starts, sides, ids):
        row[start[side.spaced[i]]] = True
    places = np.flatnonzero(anchor[0] & anchor[1])
    return [np.append(np.searchsorted(start, places), len(start)) for start in starts], np.searchsorted(documents, places, "right") - 1


def align(a: np.ndarray, b: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens of equal text as places in ``a`` and in ``b``, and after which links both sides end a token.

    Every stretch between two neighbouring token ends, of either side, lies in one token of each, so it is one link.
    """
    ends = [np.cumsum(length[ids]) for length, ids in zip(lengths, (a, b))]
    every = np.union1d(*ends)
    at = [np.searchsorted(e, every) for e in ends]
    return *at, (ends[0][at[0]] == every) & (ends[1][at[1]] == every)


def _numbered(ids: list[np.ndarray], edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each window among the distinct ones, and a window of each number; equal tuples of ids are one.

    Tuples are told apart by random sums of their ids, which are drawn again should two different ones agree.
    """
    lengths = [np.diff(e) for e in edges]
    places = [np.arange(len(i)) - np.repeat(e[:-1], n) for i, e, n in zip(ids, edges, lengths)]
    for seed in count():
        rng, key = np.random.default_rng(seed), np.zeros(len(lengths[0]), np.uint64)
        for i, e, place in zip(ids, edges, places):
            factors = rng.integers(1, 1 << 63, int(place.max(initial=0)) + 1, np.uint64) * np.uint64(2) + np.uint64(1)
            key += np.add.reduceat((i.astype(np.uint64) + np.uint64(1)) * factors[place], e[:-1]) if len(key) else key
        _, first, kinds = np.unique(key, return_index=True, return_inverse=True)
        like = first[kinds]
        if all((n == n[like]).all() and (i == _take(i, e[:-1], n, like)).all() for i, e, n in zip(ids, edges, lengths)):
            return kinds, first


def _spelled_groups(a: np.ndarray, b: np.ndarray, groups: tuple[np.ndarray, np.ndarray], n_groups: np.ndarray) -> list[bytes]:
    """``a1,a2|b1;a3|b2,b3;`` for each window, given the group of every token and the number of groups of each window."""
    part = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
    order = np.argsort(part, kind="stable")
    part, ids = part[order], np.concatenate([a, b]).astype(np.int64)[order]
    mark = np.where(np.diff(part, append=-1) == 0, 0, 1 + part % 2)  # comma, bar or semicolon
    texts = [str(i).encode() + m for i in range(int(ids.max(initial=-1)) + 1) for m in (b",", b"|", b";")]
    tokens = list(map(texts.__getitem__, (3 * ids + mark).tolist()))
    ends = np.searchsorted(part, 2 * np.cumsum(n_groups)).tolist()
    return [b"".join(tokens[p:q]) for p, q in zip([0, *ends], ends)]


def _chunk(doc_ids: list, texts: list[str], encoded: list[list[bytes]], sides: tuple[Side, Side], exactly: bool = False) -> dict:
    """The row of a chunk of documents; see ``_CHUNKS``."""
    none, found = np.zeros(0, np.uint32), [[np.frombuffer(i, "<u4") for i in side] for side in encoded]
    good = [bool(t) and _given_back(t, ids, sides, exactly) for t, *ids in zip(texts, *found)]
    found = [[i if g else none for i, g in zip(side, good)] for side in found]
    sizes = [np.array([len(i) for i in side], np.int64) for side in found]
    ids = [np.concatenate([none, *side]) for side in found]
    documents = np.concatenate([[0], np.cumsum([len(t.encode("utf-8", "replace")) + 1 if g else 0 for t, g in zip(texts, good)])])
    edges, owner = _windows(ids, documents, sides)
    kinds, first = _numbered(ids, edges)

    # One window of each kind is aligned, all of them at once.
    lengths = [np.diff(e)[first] for e in edges]
    a, b = (_take(i, e[:-1], np.diff(e), first) for i, e in zip(ids, edges))
    if not exactly and b"".join(map(sides[0].spelled.__getitem__, a.tolist())) != b"".join(map(sides[1].spelled.__getitem__, b.tolist())):
        return _chunk(doc_ids, texts, encoded, sides, True)
    at_a, at_b, closed = align(a, b, tuple(side.lengths for side in sides))
    link_ends = np.searchsorted(at_a, np.cumsum(lengths[0]))  # links are in order, so those of a window lie together
    links = np.diff(link_ends, prepend=0)
    pairs, link_pairs = np.unique(a[at_a].astype(np.int64) * _PAIR + b[at_b], return_inverse=True)
    upto = np.concatenate([[0], np.cumsum(closed)])
    groups = upto[link_ends] - upto[link_ends - links]
    of_token = tuple(upto[np.searchsorted(at, np.arange(len(i)))] for at, i in ((at_a, a), (at_b, b)))
    spelled = _spelled_groups(a, b, of_token, groups)

    by_doc = np.searchsorted(owner, np.arange(len(texts) + 1))
    often, seen = np.zeros(len(pairs), np.int32), np.zeros(len(pairs), np.int64)
    counts, hashes = [], []
    for i, (p, q) in enumerate(zip(by_doc.tolist(), by_doc[1:].tolist())):
        own = kinds[p:q]
        held = _take(link_pairs, link_ends - links, links, own)
        place = np.arange(len(held))
        seen[held] = place  # the last place of each pair stays
        often[held[seen[held] == place]] += 1
        counts.append([sizes[0][i], sizes[1][i], groups[own].sum(), len(held), q - p])
        hashes.append(sha256(b"".join(map(spelled.__getitem__, own.tolist()))[:-1]).hexdigest() if q > p else "")
    return {"doc_ids": doc_ids, "counts": counts, "groups": hashes, "windows": kinds, "links": links, "link_pairs": link_pairs,
            "pairs": pairs, "documents": often}


def _take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    n = lengths[order]
    return values[np.arange(n.sum()) + np.repeat(starts[order] - (np.cumsum(n) - n), n)]


def _parts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``size`` characters each."""
    part = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return ((start, end) for start, end in zip(edges, edges[1:]) if end > start)


def _chunks(batches: Iterator[pa.RecordBatch], words: str, pieces: str) -> Iterator[pa.RecordBatch]:
    sides, number = _sides(words, pieces), TaskContext.get().partitionId() << 32
    for batch in batches:
        for from_, to in _parts(batch.column("text"), TOGETHER):
            some = batch.slice(from_, to - from_)
            doc_ids, texts = some.column("doc_id").to_pylist(), [t or "" for t in some.column("text").to_pylist()]
            encoded = [side.encoder.encode([before + t for t in texts]) for side, before in zip(sides, (" ", ""))]
            for start, end in _parts(some.column("text"), CHUNK):
                ids = [list(islice(side, end - start)) for side in encoded]
                row = {"chunk": number, **_chunk(doc_ids[start:end], texts[start:end], ids, sides)}
                yield pa.RecordBatch.from_arrays([pa.array([row[n]], k) for n, k in _CHUNKS.items()], list(_CHUNKS))
                number += 1
            pa.default_memory_pool().release_unused()


def _with_counts(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
    """Results of the documents of a chunk, given the corpus-wide counts of its pairs."""
    if not chunk.num_rows:
        return pa.table({n: pa.array([], k) for n, k in _RESULT.items()})
    column = lambda name: chunk.column(name)[0].values
    per_doc = np.array(column("counts").to_pylist(), np.int64).reshape(-1, 5)
    documents, best = np.zeros(len(column("pairs")), np.int64), np.zeros(len(column("pairs")), np.int64)
    place = pairs.column("place").to_numpy()
    documents[place], best[place] = pairs.column("n").to_numpy(), pairs.column("best").to_numpy()
    windows, links, link_pairs = (column(n).to_numpy() for n in ("windows", "links", "link_pairs"))
    ends, of_doc = np.cumsum(links), np.concatenate([[0], np.cumsum(per_doc[:, 4])])
    sums = []
    for values in (best, documents):  # by link, then window, then document
        upto = np.concatenate([[0], np.cumsum(values[link_pairs])])
        upto = np.concatenate([[0], np.cumsum((upto[ends] - upto[ends - links])[windows])])
        sums.append(upto[of_doc[1:]] - upto[of_doc[:-1]])
    return pa.table([column("doc_ids"), *(pa.array(c) for c in per_doc[:, :4].T.copy()), *map(pa.array, sums), column("groups")], list(_RESULT))


def align_tokenizers(docs: DataFrame, words: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each row of ``docs(doc_id, text)``.

    ``words`` is a byte-level file of the ``tokenizers`` library, which gets a space before each text; ``pieces`` a
    SentencePiece model that puts one there itself. ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` that of
    the smallest groups in which both cover the same bytes, ``n_links`` that of overlapping tokens. ``count_sum`` adds up
    in how many documents each link's pair of ids is linked, and ``n_best`` is the number of links whose pair has the
    highest such count of its first id. ``groups_sha256`` identifies the groups. Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have zeros and an empty hash. Every row counts as a document.
    """
    chunks = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _chunks(b, words, pieces), _CHUNKS_SQL), "aligned-chunks", large_rows=True)
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p")).select(
        "chunk", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("first_id", F.shiftright("pair", 32))
    highest = counts.groupBy("first_id").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "first_id").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    known = held.drop("n").join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "n", "best")
    schema = ", ".join(f"{n} {'string' if k == pa.string() else 'long'}" for n, k in _RESULT.items())
    return chunks.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(_with_counts, schema)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between a byte-level and a SentencePiece vocabulary."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
