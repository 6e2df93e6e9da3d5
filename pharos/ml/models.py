"""The five candidate classifiers on prepared features, and model persistence.

A fitted candidate is a classifier with the preparation of its features, and a saved one carries both: fill values,
feature list and the table of slots.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, OneVsRest, RandomForestClassifier,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.ml import knn, logistic
from pharos.ml.prep import FEATURES, NUMBERS, SLOTS, Preparation, matrix

LABEL = "__label"
WEIGHT = "__weight"
PREDICTION = "prediction"
#: Number of random features that stand for the Gaussian kernel.
COMPONENTS = 128

CANDIDATES = ["LogisticRegression", "RandomForest", "GradientBoosting", "SVM", "KNN"]


def label_index(df: DataFrame, target: str, classes: list[str]) -> DataFrame:
    """Class index (position in the sorted class list) as a double label column."""
    return df.withColumn(LABEL, (F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(target)) - 1).cast("double"))


def balanced_weights(df: DataFrame, target: str) -> dict[str, tuple[int, float]]:
    """``n / (k * n_c)`` per class; the class table is collected (one row per class)."""
    counts = {r[0]: r[1] for r in df.groupBy(target).count().collect() if r[0] is not None}
    n, k = sum(counts.values()), len(counts)
    return {c: (m, n / (k * m)) for c, m in counts.items()}


def with_weights(df: DataFrame, target: str, weights: dict[str, tuple[int, float]]) -> DataFrame:
    expr = F.lit(None).cast("double")
    for c, (_, w) in weights.items():
        expr = F.when(F.col(target) == c, F.lit(w)).otherwise(expr)
    return df.withColumn(WEIGHT, expr)


def _normal(seed: int, slots: np.ndarray, components: int) -> np.ndarray:
    """Normal numbers for each slot and component, always the same for the same slot.

    They are worked out from the slot's number (by SplitMix64 and Box-Muller), so no table of all slots is kept.
    """
    def uniform(stream: int) -> np.ndarray:
        x = (slots.astype(np.uint64)[:, None] * np.uint64(components) + np.arange(components, dtype=np.uint64)) * np.uint64(2) + np.uint64(stream)
        x = (x + np.uint64(seed) * np.uint64(1 << 40)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53)

    return np.sqrt(-2 * np.log1p(-uniform(0))) * np.cos(2 * np.pi * uniform(1))


def random_features(slots: np.ndarray, numbers: np.ndarray, n_slots: int, gamma: float, components: int = COMPONENTS, seed: int = 42) -> np.ndarray:
    """Random Fourier features (Rahimi and Recht, 2007): their products approximate ``exp(-gamma * distance ** 2)``.

    Each row is its indicators and numbers times a random matrix; unseen categories (-1) set no indicator.
    """
    places = np.arange(n_slots, n_slots + numbers.shape[1])
    turned = numbers @ _normal(seed, places, components)
    for column in slots.T:
        known, at = np.unique(column, return_inverse=True)
        turned += np.where(known[:, None] >= 0, _normal(seed, np.maximum(known, 0), components), 0)[at]
    shift = 2 * np.pi * np.random.default_rng(seed).random(components)
    return np.sqrt(2 / components) * np.cos(np.sqrt(2 * gamma) * turned + shift)


def with_random_features(encoded: DataFrame, n_slots: int, gamma: float) -> DataFrame:
    """Encoded rows with their random features as ``FEATURES``."""
    def vectors(slots: pa.Array, numbers: pa.Array) -> pa.Array:
        found = random_features(matrix(slots), matrix(numbers), n_slots, gamma)
        ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * COMPONENTS)
        return pa.StructArray.from_arrays(
            [pa.array(np.ones(len(found), np.int8)), pa.nulls(len(found), pa.int32()), pa.nulls(len(found), pa.list_(pa.int32())),
             pa.ListArray.from_arrays(ends, found.ravel())], ["type", "size", "indices", "values"])

    return encoded.withColumn(FEATURES, F.arrow_udf(vectors, VectorUDT())(SLOTS, NUMBERS))


def rbf_gamma(encoded: DataFrame, prep: Preparation) -> float:
    """``1 / (features * variance of all training feature values)``, from one aggregation."""
    total = lambda f: F.sum(F.aggregate(F.transform(NUMBERS, f), F.lit(0.0), lambda a, x: a + x))
    n, s, q = encoded.agg(F.count("*"), total(lambda x: x), total(lambda x: x * x)).first()
    values, ones = n * prep.width(), n * len(prep.categorical)
    var = (ones + (q or 0.0)) / values - ((ones + (s or 0.0)) / values) ** 2 if values else 0.0
    return 1.0 / (prep.width() * var) if var > 0 else 1.0


@dataclass
class FittedModel:
    """A classifier with its preparation. With ``gamma`` it works on random features, else on the assembled vector."""

    name: str
    classes: list[str]
    prep: Preparation
    classifier: PipelineModel | None = None
    gamma: float | None = None
    neighbours: DataFrame | None = None
    regression: logistic.Logistic | None = None

    def features(self, encoded: DataFrame) -> DataFrame:
        return self.prep.vectors(encoded) if self.gamma is None else with_random_features(encoded, self.prep.n_slots, self.gamma)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with the predicted label as ``__pred``; rows that are encoded already are taken as they are."""
        encoded = df if SLOTS in df.columns else self.prep.encode(df)
        if self.regression is not None:
            scored = self.regression.predict(encoded, PREDICTION)
        else:
            scored = self.classifier.transform(self.features(encoded)) if self.neighbours is None else knn.vote(self.neighbours, encoded)
        return scored.select(*[c for c in df.columns if c not in (SLOTS, NUMBERS)], self.label().alias("__pred"))

    def label(self) -> F.Column:
        """The text of the predicted class."""
        return F.element_at(F.array(*[F.lit(c) for c in self.classes]), F.col(PREDICTION).cast("int") + 1)


def spread_rows(rows: DataFrame) -> DataFrame:
    """Training rows for all cores: a small table is read by few tasks, yet each row costs much work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def fit_candidate(name: str, prep: Preparation, encoded_train: DataFrame, classes: list[str], seed: int = 42) -> FittedModel:
    """Fit one candidate on encoded, labelled and weighted rows."""
    if name == "KNN":
        return FittedModel(name, classes, prep, neighbours=encoded_train.select(SLOTS, NUMBERS, LABEL))
    if name == "LogisticRegression":
        # sklearn's C = 1: the summed weighted loss and half the squares of the coefficients.
        return FittedModel(name, classes, prep, regression=logistic.fit(encoded_train, prep, len(classes), LABEL, WEIGHT))
    n = encoded_train.count()
    fitted = FittedModel(name, classes, prep, gamma=rbf_gamma(encoded_train, prep) if name == "SVM" else None)
    # Written once, as the optimizers pass over them many times.
    rows = spread_rows(fitted.features(encoded_train).select(FEATURES, LABEL, WEIGHT)).checkpoint()
    common = {"featuresCol": FEATURES, "labelCol": LABEL}
    if name == "RandomForest":
        clf = RandomForestClassifier(**common, weightCol=WEIGHT, numTrees=300, impurity="gini", featureSubsetStrategy="sqrt",
                                     maxDepth=30, seed=seed,
                                     # Engine settings only: deep trees train faster with cached node ids
                                     # and more nodes split per pass over the data.
                                     cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512)
    elif name == "GradientBoosting":
        gbt = GBTClassifier(**common, maxIter=100, stepSize=0.1, maxDepth=3, seed=seed)
        clf = OneVsRest(**common, classifier=gbt, parallelism=len(classes))
    elif name == "SVM":
        svc = LinearSVC(**common, regParam=1.0 / max(n, 1), maxIter=100, standardization=False)
        clf = OneVsRest(**common, classifier=svc, parallelism=len(classes))
    else:
        raise ValueError(f"unknown candidate {name!r}")
    return replace(fitted, classifier=PipelineModel([clf.fit(rows)]))


def save_model(fitted: FittedModel, path: str) -> None:
    """Save the model with its preparation and feature list as one new folder."""
    spark, p = SparkSession.getActiveSession(), fitted.prep
    if fitted.regression is not None:
        fitted.regression.save(os.path.join(path, "regression"))
    elif fitted.neighbours is None:
        fitted.classifier.write().save(os.path.join(path, "classifier"))
    else:
        fitted.neighbours.write.parquet(os.path.join(path, "neighbours"))
    if p.categorical:
        spark.read.parquet(os.path.join(p.vocabulary, "slots")).write.partitionBy("place").parquet(os.path.join(path, "slots"))
    meta = {"name": fitted.name, "classes": fitted.classes, "gamma": fitted.gamma, "categorical": p.categorical, "numeric": p.numeric,
            "modes": p.modes, "medians": p.medians, "n_slots": p.n_slots}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(os.path.join(path, "meta"))


def load_model(path: str) -> FittedModel:
    """Load a saved model; a missing folder fails."""
    spark = SparkSession.getActiveSession()
    try:
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
    except Exception as exc:
        raise FileNotFoundError(f"no model artifact under {path}") from exc
    prep = Preparation(meta["categorical"], meta["numeric"], {k: tuple(v) for k, v in meta["modes"].items()},
                       {k: tuple(v) for k, v in meta["medians"].items()}, meta["n_slots"], path)
    if meta["name"] == "KNN":
        return FittedModel("KNN", meta["classes"], prep, neighbours=spark.read.parquet(os.path.join(path, "neighbours")))
    if meta["name"] == "LogisticRegression":
        return FittedModel(meta["name"], meta["classes"], prep, regression=logistic.load(os.path.join(path, "regression")))
    return FittedModel(meta["name"], meta["classes"], prep, PipelineModel.load(os.path.join(path, "classifier")), meta["gamma"])


def accuracy_of(pred: DataFrame, target: str, prediction: str = "__pred") -> float:
    row = pred.filter(F.col(target).isNotNull()).agg(F.avg((F.col(target) == F.col(prediction)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else math.nan
