"""Quality scores from supervised subword embeddings.

A word is the average of learned vectors, one for itself and one for each of its hashed character n-grams, and a
document the average of its words; a softmax layer turns it into the probability of each label. Vectors and layer
are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.ngrams import WordValues, subword_features, word_values
from pharos.llm.samples import labelled_rows
from pharos.sources.tables import read_table

#: Hash buckets and length of the vectors.
BUCKETS, WIDTH = 1 << 17, 8
#: Labelled rows to learn from, at most; passes over them and the learning rate at the start.
LEARN_FROM, PASSES, RATE = 6000, 4, 0.5
#: Vectors learn so much faster than the layer, as each is seen in few texts and has a small share in them.
VECTOR_RATE = 60


def cased_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space; case is kept, as it tells shouting from prose."""
    return (text or "").encode("utf-8", "replace").split()


def text_features(text: str | None) -> tuple[bytes, bytes]:
    """Distinct features of all words of ``text`` (32-bit numbers), and the share that each has in the text's average."""
    found = Counter(cased_words(text))
    features, owners, share = subword_features(list(found), BUCKETS)
    share = share * np.fromiter(found.values(), np.float64, len(found)) / max(1, found.total())
    single, at = np.unique(features, return_inverse=True)
    return single.astype("<i4").tobytes(), np.bincount(at, share[owners], len(single)).astype("<f4").tobytes()


def train(features: list[tuple[bytes, bytes]], labels: list[int], seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, softmax weights and softmax offsets.

    ``features`` has the ``text_features`` of each text. Each step takes one whole text; texts of the rarer
    label come as often as the others. Texts without words teach nothing.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    weights, offsets = np.zeros((WIDTH, 2)), np.zeros(2)
    labels = np.asarray(labels, np.int64)
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, groups)):
        offsets[:] = [-4.0, 4.0] if len(groups[1]) else [4.0, -4.0] if len(groups[0]) else [0.0, 0.0]
        return vectors, weights, offsets
    steps = PASSES * max(map(len, groups))
    for step in range(steps):
        rate = RATE * (1 - step / steps)
        for label in (0, 1):
            single, share = features[rng.choice(groups[label])]
            if not single:
                continue
            single, share = np.frombuffer(single, "<i4"), np.frombuffer(share, "<f4")
            own = vectors[single]
            mean = share @ own
            odds = mean @ weights + offsets
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            offsets -= 0.1 * rate * error
            vectors[single] = own - rate * VECTOR_RATE * np.outer(share, back)
    return vectors, weights, offsets


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 100):
            some = batch.slice(at, 100)
            parts = zip(*map(text_features, some.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([some.column("quality"), *(pa.array(p, pa.binary()) for p in parts)],
                                             ["quality", "features", "share"])


def fitted(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The model learned from ``labels``; tasks turn the texts into features, so the driver holds no texts."""
    features, quality = [], []
    for row in labelled_rows(docs, labels, LEARN_FROM).mapInArrow(
            _featured, "quality int, features binary, share binary").toLocalIterator():
        features.append((bytes(row.features), bytes(row.share)))
        quality.append(row.quality)
    return train(features, quality)


def _score(batches: Iterator[pa.RecordBatch], worth: np.ndarray, offset: float) -> Iterator[pa.RecordBatch]:
    """Scores of whole texts. ``worth`` is what each feature's vector adds to the odds of label 1.

    Averaging and the layer are linear, so a word adds one number, whatever text it stands in.
    """
    values = WordValues(lambda words: word_values(words, worth))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        scores = []
        for at in range(0, len(texts), 200):
            for numbers in values(map(cased_words, texts[at:at + 200])):
                odds = offset + (numbers.mean() if len(numbers) else 0.0)
                scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, score`` of each row of ``docs``; a text without words gets the score of the offsets alone."""
    vectors, weights, offsets = model
    worth = docs.sparkSession.sparkContext.broadcast(vectors @ (weights[:, 1] - weights[:, 0]))
    offset = float(offsets[1] - offsets[0])
    return docs.select("doc_id", "text").mapInArrow(lambda b: _score(b, worth.value, offset), "doc_id long, score double")


def held_out(doc_id) -> F.Column:
    """Whether a document serves for testing only: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    return score_quality(docs, fitted(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
