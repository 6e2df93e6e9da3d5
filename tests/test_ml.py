import math
import random

import numpy as np
import pytest

from pharos.ml import knn, models, prep


def test_fill_values_and_slots(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 3.0), ("a", 10.0), (None, None)], "c string, x double")
    assert prep.mode_values(df, ["c"]) == {"c": ("a", 2)}
    assert prep.median_values(df, ["x"]) == {"x": (2.5, 4)}


def test_median_of_many_values(spark, monkeypatch):
    """Medians found by rank equal those of all values in order, with ties, an even count, nulls and an empty column."""
    monkeypatch.setattr(prep, "MEDIAN_ACCURACY", 500)
    rng = np.random.default_rng(5)
    for n in (499, 500, 4001, 4002):
        spread, ties = rng.lognormal(0, 3, n), rng.integers(0, 2, n).astype(float)
        rows = [(float(a), float(b), None) for a, b in zip(spread, ties)] + [(None, None, None)] * 7
        found = prep.median_values(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
        assert found == {"a": (float(np.median(spread)), n), "b": (float(np.median(ties)), n)}


def test_vocabulary_and_vectors(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice(["b", "a", "é", "Z", None]), str(rng.randint(0, 300)), float(i)) for i in range(500)] + [("", "x", None)]
    df = spark.createDataFrame(rows, "c string, d string, x double").repartition(5)
    fitted = prep.fit_preparation(df, [("c", "categorical"), ("x", "numeric"), ("d", "categorical")], str(tmp_path / "v"))
    want = [("c", v) for v in sorted({r[0] for r in rows if r[0] is not None})] + [("d", v) for v in sorted({r[1] for r in rows})]
    assert sorted((r.slot, r.column, r.category) for r in fitted.layout(spark).collect()) == [(i, *p) for i, p in enumerate(want)]
    some = spark.createDataFrame([("zz", None, "5"), ("a", 7.0, "nothing"), (None, 0.0, None)], "c string, x double, d string")
    vectors = {r.c: r.features.toArray().tolist() for r in fitted.vectors(fitted.encode(some)).collect()}
    place = {p: i for i, p in enumerate(want)}
    for c, d, x in (("zz", "5", 249.5), ("a", "nothing", 7.0), (None, None, 0.0)):
        c_known, d_known = c or fitted.modes["c"][0], d or fitted.modes["d"][0]
        expected = [0.0] * len(want) + [x]
        for key in (("c", c_known), ("d", d_known)):
            if key in place:
                expected[place[key]] = 1.0
        assert vectors[c] == expected


def test_balanced_weights(spark):
    df = spark.createDataFrame([("A",)] * 6 + [("B",)] * 3 + [("C",)], "y string")
    w = models.balanced_weights(df, "y")
    assert math.isclose(w["A"][1], 10 / 18) and math.isclose(w["B"][1], 10 / 9) and math.isclose(w["C"][1], 10 / 3)


def points(spark, rows, more=""):
    return spark.createDataFrame(rows, f"{prep.NUMBERS} array<double>, {prep.SLOTS} array<int>{more}")


@pytest.mark.parametrize("spread", ["even", "outlier", "equal"])
def test_neighbours_match_brute_force(spark, monkeypatch, spread):
    # Random points made up for the test; an outlier or many equal rows must change neither results nor balance.
    monkeypatch.setattr(knn, "CELL_ROWS", 20)
    monkeypatch.setattr(knn, "BLOCK", 50)
    rng = random.Random(7)
    train = [([rng.uniform(0, 100), rng.uniform(0, 50), rng.uniform(0, 5)], [rng.randint(0, 2)], float(rng.randint(0, 1))) for _ in range(400)]
    if spread == "outlier":
        train.append(([1e9, 0.0, 0.0], [1], 0.0))
    if spread == "equal":
        train += [([50.0, 25.0, 1.0], [1], 1.0)] * 200
    query = [([rng.uniform(-10, 110), rng.uniform(0, 50), float(i)], [rng.choice([-1, 0, 1, 2])]) for i in range(40)]
    cells = knn._cells_of(np.array([t[0] for t in train]), knn.cut_space(np.array([t[0] for t in train]), 4))
    assert np.bincount(cells).max() <= (260 if spread == "equal" else 60)
    out = {r[0][2]: r for r in knn.vote(points(spark, train, f", {knn.LABEL} double"), points(spark, query)).collect()}
    for numbers, slots in query:
        near = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(numbers, n)) + (0 if slots == s else 1 if slots[0] < 0 else 2)), label)
                      for n, s, label in train)[:5]
        votes = sum(label for _, label in near)
        got = out[numbers[2]]
        assert math.isclose(got[knn.DISTANCE], near[4][0], rel_tol=1e-9) and got.prediction == (1.0 if votes >= 3 else 0.0)


def test_random_features_approximate_the_kernel():
    rng = np.random.default_rng(4)
    slots, numbers = np.stack([rng.integers(-1, 5, 60), rng.integers(5, 90, 60)], 1), rng.normal(size=(60, 3))
    features = models.random_features(slots, numbers, 90, 0.15, 20_000)
    dense = np.zeros((60, 93))
    for row, own in zip(dense, slots):
        row[own[own >= 0]] = 1
    dense[:, 90:] = numbers
    kernel = np.exp(-0.15 * ((dense[:, None] - dense) ** 2).sum(2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


@pytest.mark.parametrize("name", models.CANDIDATES)
def test_candidates_beat_the_majority_and_survive_saving(spark, tmp_path, name):
    # The label follows a number and a category made up for the test; a third of the rows is held out.
    rng = random.Random(5)
    rows = [(rng.choice("uvw"), rng.uniform(0, 10)) for _ in range(450)]
    rows = [(c, x, "High" if x > 6 else "Low" if c == "u" else "Mid") for c, x in rows]
    df = spark.createDataFrame(rows, "c string, x double, y string")
    train, test = spark.createDataFrame(rows[:300], df.schema), spark.createDataFrame(rows[300:], df.schema)
    fitted_prep = prep.fit_preparation(train, [("c", "categorical"), ("x", "numeric")], str(tmp_path / "vocabulary"))
    weights = models.balanced_weights(train, "y")
    encoded = models.with_weights(models.label_index(fitted_prep.encode(train), "y", sorted(weights)), "y", weights)
    fitted = models.fit_candidate(name, fitted_prep, encoded, sorted(weights))
    majority = max(n for n, _ in weights.values()) / 300
    assert models.accuracy_of(fitted.predict(test), "y") > majority + 0.2
    models.save_model(fitted, str(tmp_path / "model"))
    again = models.load_model(str(tmp_path / "model"))
    assert sorted(fitted.predict(test).collect()) == sorted(again.predict(test).collect())
    with pytest.raises(FileNotFoundError):
        models.load_model(str(tmp_path / "nowhere"))
