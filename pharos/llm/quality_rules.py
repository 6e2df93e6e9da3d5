"""Quality rules: fixed counts first, then a calibrated classifier against a fixed threshold.

The classifier is a logistic regression over hashed words, pairs of words and character n-grams, trained on
labelled rows; a second, two-parameter regression on rows that it has not seen calibrates its probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.llm.ngrams import WordValues, subword_features, word_values
from pharos.llm.quality_embeddings import cased_words
from pharos.llm.samples import labelled_rows
from pharos.llm.words import hash_words, windows
from pharos.sources.tables import read_table

#: Hash buckets of words and character n-grams, and of word pairs.
BUCKETS, PAIRS = 1 << 17, 1 << 17
#: Labelled rows to learn from, at most; passes over them, learning rate, shrinkage of the weights.
LEARN_FROM, PASSES, RATE, SHRINK = 6000, 15, 4.0, 1e-6
#: Texts with fewer words, or with a larger percentage of words in repeated runs of three, fail at once.
LEAST_WORDS, REPEATED_PERCENT = 50, 50
#: Least calibrated probability of good quality with which a text stays.
THRESHOLD = 0.5
_SYMBOLS = b"#*$%&|<>"
_NO_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str | None, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated runs of three words."""
    if not words:
        return 0, 0, 0, 0, 0
    joined = b"".join(words)
    characters = len(joined.decode("utf-8", "replace"))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    runs = windows(hash_words(words), 3)
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    often = np.zeros(len(words) + 2, bool)
    at = np.flatnonzero(times[kind] > 1) if len(runs) else np.zeros(0, np.int64)
    for step in range(3):
        often[at + step] = True
    return len(words), characters, len(joined.translate(None, _NO_SYMBOLS)), len(lines) - len(set(lines)), int(often.sum())


def _pairs(words: list[bytes]) -> np.ndarray:
    return (windows(hash_words(words), 2) % np.uint64(PAIRS)).astype(np.int64)


def learning_features(text: str | None) -> tuple[bytes, bytes, bytes, bytes]:
    """Subword features of a text with their shares, then its word pairs with theirs, as 32-bit numbers."""
    words = cased_words(text)
    found = Counter(words)
    features, owners, share = subword_features(list(found), BUCKETS)
    share *= np.fromiter(found.values(), np.float64, len(found)) / max(1, len(words))
    single, at = np.unique(features, return_inverse=True)
    two, times = np.unique(_pairs(words), return_counts=True)
    return (single.astype("<i4").tobytes(), np.bincount(at, share[owners], len(single)).astype("<f4").tobytes(),
            two.astype("<i4").tobytes(), (times / max(1, times.sum())).astype("<f4").tobytes())


def train(features: list[tuple[bytes, bytes, bytes, bytes]], labels: list[int], folds: list[int],
          seed: int = 11) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Weights of subword features and of word pairs, then slope and offset of the calibration.

    ``features`` has the ``learning_features`` of each text. Rows of folds 8 and 9 serve for calibration. With
    labels of one kind only, every text gets that label.
    """
    rng = np.random.default_rng(seed)
    weights, pairs, offset = np.zeros(BUCKETS), np.zeros(PAIRS), 0.0
    labels, learn = np.asarray(labels, np.float64), np.asarray(folds) < 8
    if len(set(labels.tolist())) < 2:
        return weights, pairs, 0.0, 4.0 * (1 if not len(labels) or labels[0] else -1)
    rows = [tuple(np.frombuffer(part, kind) for part, kind in zip(row, ("<i4", "<f4", "<i4", "<f4"))) for row in features]
    share = np.array([np.mean(labels[learn] == k) if learn.any() else 0.5 for k in (0, 1)]).clip(1e-3)

    def odds(row: tuple) -> float:
        return float(weights[row[0]] @ row[1] + pairs[row[2]] @ row[3])

    order = np.flatnonzero(learn)
    for turn in range(PASSES):
        rate = RATE * (1 - turn / PASSES)
        for i in rng.permutation(order):
            a, x, b, y = rows[i]
            error = (1 / (1 + np.exp(-np.clip(odds(rows[i]) + offset, -30, 30))) - labels[i]) / (2 * share[int(labels[i])])
            weights[a] -= rate * (error * x * 50 + SHRINK * weights[a])
            pairs[b] -= rate * (error * y * 50 + SHRINK * pairs[b])
            offset -= 0.01 * rate * error
    test = ~learn if len(set(labels[~learn].tolist())) == 2 else learn
    raw = np.array([odds(r) + offset for r, t in zip(rows, test) if t])
    return weights, pairs, *_calibrate(raw, labels[test], offset)


def _calibrate(raw: np.ndarray, labels: np.ndarray, offset: float) -> tuple[float, float]:
    """Slope and offset that fit probabilities to ``labels``, whose targets are kept off 0 and 1 as few rows are seen."""
    good, bad = labels.sum(), (1 - labels).sum()
    aim = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = max(1e-9, float(np.abs(raw).mean()))
    x = np.stack([raw / scale, np.ones(len(raw))], 1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curve, x.T @ (p - aim) + 1e-3 * fit)
    return float(fit[0] / scale), float(fit[1] + fit[0] / scale * offset)


def _judge(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[tuple[pa.RecordBatch, dict[str, list]]]:
    """Each batch with its counts, quality and verdicts."""
    weights, pairs, slope, offset = model
    values = WordValues(lambda words: word_values(words, weights))
    for batch in batches:
        texts, out = batch.column("text").to_pylist(), {c: [] for c in (*COUNTS, "quality", "base_failed", "kept")}
        for at in range(0, len(texts), 200):
            words = [cased_words(t) for t in texts[at:at + 200]]
            for text, own, numbers in zip(texts[at:at + 200], words, values(words)):
                counts, two = text_counts(text, own), _pairs(own)
                odds = (numbers.mean() if own else 0.0) + (pairs[two].mean() if len(two) else 0.0)
                quality = float(1 / (1 + np.exp(-np.clip(slope * odds + offset, -30, 30))))
                failed = counts[0] < LEAST_WORDS or 100 * counts[4] > REPEATED_PERCENT * counts[0]
                for column, value in zip(out.values(), (*counts, quality, failed, not failed and quality >= THRESHOLD)):
                    column.append(value)
        yield batch, out


def judge_documents(docs: DataFrame, model: tuple) -> DataFrame:
    """``doc_id``, the counts, ``quality`` (0 to 1), ``base_failed`` and ``kept`` for each row of ``docs``.

    A null or empty text has no words and fails. Rows are judged one by one, so repeated ids do not matter.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    kinds = dict.fromkeys(COUNTS, pa.int64()) | {"quality": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, out in _judge(batches, held.value):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(out[c], k) for c, k in kinds.items())],
                                             ["doc_id", *kinds])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, ", ".join(
        ["doc_id long", *(f"{c} long" for c in COUNTS), "quality double, base_failed boolean, kept boolean"]))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 100):
            some = batch.slice(at, 100)
            parts = zip(*map(learning_features, some.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([some.column("quality"), some.column("fold"), *(pa.array(p, pa.binary()) for p in parts)],
                                             ["quality", "fold", "a", "x", "b", "y"])


def fitted(spark: SparkSession, data_dir: str) -> tuple:
    """The classifier, trained on labelled documents of ``data_dir``.

    Tasks turn the texts into features, so the driver holds only these, of ``LEARN_FROM`` rows at most.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    rows = labelled_rows(docs, labels, LEARN_FROM).mapInArrow(
        _featured, "quality int, fold int, a binary, x binary, b binary, y binary").toLocalIterator()
    features, quality, folds = [], [], []
    for row in rows:
        features.append((bytes(row.a), bytes(row.x), bytes(row.b), bytes(row.y)))
        quality.append(row.quality)
        folds.append(row.fold)
    return train(features, quality, folds)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents that the rules reject go."""
    held = spark.sparkContext.broadcast(fitted(spark, data_dir))
    return docs.mapInArrow(lambda batches: (batch.filter(pa.array(out["kept"], pa.bool_()))
                                            for batch, out in _judge(batches, held.value)), docs.schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, data_dir, "documents"), fitted(spark, data_dir))
