"""The recurring warehouse run, source comparison, versions, drift and the split by patient."""

import datetime

import pytest
from pyspark.sql import functions as F

from pharos.ml import drift
from pharos.operators import split
from pharos.plans import common, reports, warehouse
from pharos.spec import JOIN_KEYS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sources_reconcile(spark, smallest):
    rows = {(r.trials_source, r.safety_source): r for r in warehouse.reconcile_sources(spark, smallest).collect()}
    base = rows["database", "database"]
    assert len(rows) == 4 and base.missing == base.extra == 0 and base.rows == common.ml_ready_full(spark, smallest).count()
    assert {r.rows + r.missing - r.extra for r in rows.values()} == {base.rows}
    with pytest.raises(ValueError):
        warehouse.cleaned(spark, smallest, "trials", "Files", "JSON")


def test_each_enrolment_has_one_current_version(spark, smallest):
    versions = reports.enrolment_versions(spark, smallest)
    per_key = versions.groupBy(*JOIN_KEYS).agg(F.count_if("is_current").alias("current"), F.max("version").alias("last"), F.count("*").alias("n"))
    assert per_key.filter("current <> 1 OR last <> n").isEmpty()
    assert versions.filter("is_current <> (valid_to IS NULL) OR valid_to < valid_from").isEmpty()


def test_split_keeps_groups_together(spark):
    # Group g has g + 1 rows; made up for the test.
    df = spark.createDataFrame([(g, i) for g in range(30) for i in range(g + 1)], "g int, i int")
    out = split.grouped_split(df, F.col("g").cast("string"))
    assert out.groupBy("g").agg(F.count_distinct("split").alias("n")).filter("n > 1").isEmpty() and out.count() == df.count()
    assert 0 <= 0.3 * df.count() - out.filter("split = 'test'").count() <= 30
    assert split.grouped_split(df.limit(0), F.col("g").cast("string")).count() == 0


def test_drift_matches_brute_force(spark):
    sent = {1: [("1", "a"), ("2.5", "b"), (None, None), ("x", "a")], 2: [("9", "c")], 3: [("bad", None)]}
    known = [(1.0, "a"), (2.0, "a"), (2.5, "b"), (4.0, None)]
    records = spark.createDataFrame([(m, {"x": x, "c": c}) for m, rows in sent.items() for x, c in rows], "month int, fields map<string,string>")
    dataset = spark.createDataFrame(known, "x double, c string")
    got = {(r.month, r.feature): (r["values"], r.distance) for r in
           drift.monthly_distance(records, dataset, [("x", "numeric"), ("c", "categorical")]).collect()}
    xs, cs = [x for x, _ in known], [c for _, c in known if c]
    for month, rows in sent.items():
        a, b = [float(x) for x, _ in rows if x and x[0].isdigit()], [c for _, c in rows if c]
        far = max((abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in xs) / len(xs)) for x in a + xs), default=None) if a else None
        apart = sum(abs(b.count(c) / len(b) - cs.count(c) / len(cs)) for c in set(b + cs)) / 2 if b else None
        assert got[month, "x"] == (len(a), pytest.approx(far) if a else None)
        assert got[month, "c"] == (len(b), pytest.approx(apart) if b else None)
