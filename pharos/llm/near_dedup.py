"""Near-duplicate documents from bottom-k sketches.

One hash function orders the shingles of a document, and the least ``SKETCH`` hashes are its sketch. Inverted
lists of the retained values bring together documents whose sketches may overlap enough; the sketch of a
pair's union estimates its similarity; what passes is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.graph import connected_components
from pharos.llm.storage import saved, thinned
from pharos.llm.words import shingle_set
from pharos.sources.tables import read_table

#: Hashes that a sketch retains for finding candidates, and for estimating a pair's similarity.
SKETCH, ESTIMATE = 64, 256
#: Similarity in percent from which documents are linked, by default and when a corpus is prepared for training.
SIMILAR, CORPUS_SIMILAR = 85, 80
#: Standard deviations of the sampling error that candidates and estimates allow for (one pair in 300,000).
SLACK = 4.5
#: Documents that one comparison task takes from one side.
BLOCK = 512


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        kept = [s[:SKETCH] for s in sets]
        ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *kept]))],
            ["doc_id", "n_shingles", "set_key", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("family"), pa.array(sets, pa.binary())],
                                         ["doc_id", "family", "shingles"])


def _candidates(sketches: DataFrame, similar: float) -> DataFrame:
    """Edges that connect all documents on each inverted list of values that a linked pair must share.

    Two linked documents share at least ``needed`` retained values, so each has one of them among its
    ``retained - needed + 1`` rarest. Values of one document alone come first in that order.
    """
    retained = F.size("sketch")
    sampled = F.floor(similar * retained - SLACK * F.sqrt(similar * (1 - similar) * retained))
    needed = F.when(F.col("n_shingles") <= similar * SKETCH, F.ceil(similar * retained)).otherwise(sampled)
    postings = sketches.select("doc_id", (needed - 1).alias("spare"), F.explode("sketch").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    shared = postings.join(lists, "value").groupBy("doc_id", "spare").agg(
        F.sort_array(F.collect_list(F.struct("length", "value"))).alias("values"))
    # Of the shared values all but the ``needed - 1`` most common remain.
    rare = shared.filter(F.size("values") > F.col("spare")).select(
        "doc_id", F.explode(F.slice("values", F.lit(1), (F.size("values") - F.col("spare")).cast("int"))).alias("v"))
    rare = saved(rare.select("doc_id", F.col("v.value").alias("value")), "inverted-lists")
    first = rare.groupBy("value").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return rare.join(first, "value").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))


def _cells(members: DataFrame, similar: float) -> DataFrame:
    """``members`` repeated for each comparison task that they take part in.

    A large family is split by set size into bands, of which only neighbours can hold linked pairs, and each
    band into blocks of about ``BLOCK``; a task compares two blocks.
    """
    total = members.groupBy("family").agg(F.count("*").alias("total"))
    size = F.length("shingles") / 8
    placed = members.join(total, "family").withColumn(
        "band", F.when(F.col("total") <= BLOCK, 0).otherwise(F.floor(F.log(size) / -np.log(similar))).cast("int"))
    bands = placed.groupBy("family", "band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    beside = [bands.select("family", (F.col("band") + step).alias("band"), F.col("blocks").alias(name))
              for step, name in ((1, "below"), (-1, "above"))]
    bands = bands.join(beside[0], ["family", "band"], "left").join(beside[1], ["family", "band"], "left")
    cell = lambda *parts: F.concat_ws("-", *parts)
    own = F.col("block")
    up_to = lambda name: F.sequence(F.lit(0), F.col(name) - 1)
    none = F.array().cast("array<string>")
    cells = F.concat(
        F.transform(up_to("blocks"), lambda o: cell("band", F.least(own, o), "band", F.greatest(own, o))),
        F.when(F.col("above").isNull(), none).otherwise(
            F.transform(up_to("above"), lambda o: cell("band", own, F.col("band") + 1, o))),
        F.when(F.col("below").isNull(), none).otherwise(
            F.transform(up_to("below"), lambda o: cell(F.col("band") - 1, o, "band", own))))
    return (placed.join(bands, ["family", "band"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .select("family", F.explode(cells).alias("cell"), "doc_id", "shingles"))


def _overlaps(rows: list[np.ndarray]) -> np.ndarray:
    """Number of common values for each two of ``rows``, from the inverted list of each value."""
    values, at = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    often = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(often) - 1
    held = often[at]
    row, at = row[held], column[at[held]]
    out = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        here = (at >= start) & (at < start + 4096)
        table = np.zeros((len(rows), 4096), np.float32)
        table[row[here], at[here] - start] = 1
        out += table @ table.T
    return out.astype(np.int64)


def linked_pairs(sets: list[np.ndarray], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Pairs of ``sets`` that connect all sets whose similarity reaches ``similar`` percent, no more than needed."""
    n, share = len(sets), similar / 100
    rows = [s[:ESTIMATE] for s in sets]
    sizes = np.array([len(s) for s in sets])
    whole = sizes <= ESTIMATE
    last = np.array([np.iinfo(np.int64).max if w else r[-1] for r, w in zip(rows, whole)])
    common = _overlaps(rows)
    known = np.stack([np.searchsorted(r, last, "right") for r in rows])  # values of a row up to another's last
    union = np.maximum(known + known.T - common, 1)
    exact = whole[:, None] & whole[None, :]
    error = np.where(exact, 1e-9, SLACK * np.sqrt(share * (1 - share) / union))
    fits = np.minimum.outer(sizes, sizes) * 100 >= similar * np.maximum.outer(sizes, sizes)
    a, b = np.nonzero(np.triu(fits & (common / union >= share - error), 1))
    group, out = list(range(n)), []

    def find(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        if (p := find(x)) != (q := find(y)):
            both = common[x, y] if exact[x, y] else len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * both >= similar * (sizes[x] + sizes[y] - both):
                group[p] = q
                out.append((x, y))
    return out


def _compare(cell: pd.DataFrame, similar: int) -> pd.DataFrame:
    ids = cell["doc_id"].to_numpy()
    pairs = linked_pairs([np.frombuffer(s, np.int64) for s in cell["shingles"]], similar)
    return pd.DataFrame([(ids[x], ids[y]) for x, y in pairs], columns=["a", "b"]).astype("int64")


def mark_near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Documents are linked if their sets of five-word shingles have a similarity of ``similar`` percent; a
    component is all that links reach, named by its least id, which is the one kept. Documents of equal sets
    are taken together first, so copies are never compared. Texts without words are linked with nothing.
    Rows that repeat an id share its component; rows without an id join the component of an equal set only.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, sketch array<long>"), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    distinct = classes.filter("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "n_shingles", "sketch")
    families = connected_components(_candidates(distinct, similar / 100))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = thinned(docs, families, "doc_id").join(families, "doc_id")
    members = saved(members.mapInArrow(_sets, "doc_id long, family long, shingles binary"), "families")
    links = _cells(members, similar / 100).groupBy("family", "cell").applyInPandas(
        lambda cell: _compare(cell[["doc_id", "shingles"]], similar), "a long, b long")
    components = connected_components(links).select(F.col("node").alias("first_id"), "component")
    named = sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")).join(
        components, "first_id", "left").select("set_key", F.coalesce("component", "first_id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each component stays."""
    gone = mark_near_duplicates(docs, CORPUS_SIMILAR).filter("NOT kept AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of shingles, its near-duplicate component and whether it stays."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents"))
