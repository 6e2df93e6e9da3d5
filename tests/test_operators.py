import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pharos.operators import clean, split
from pharos.plans import ingest
from pharos.spec import JOIN_KEYS

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def test_dedupe_first_full_profile_keeps_passing_row(spark):
    # One key twice: BMI 60 first, then BMI 22. Full cleaning filters first, so 22 wins.
    rows = [(1, "S", "P", "D", "40", "F", None, None, "60", "100", "200", "0", "2023-01-01", T1),
            (2, "S", "P", "D", "40", "F", None, None, "22", "100", "200", "0", "2023-01-02", T2)]
    schema = ("line_id long, StudyID string, PatientID string, DrugName string, Age string, Gender string, WeightKg string, "
              "HeightCm string, BMI string, DosageMg string, BiomarkerLevel string, AdverseEventFlag string, "
              "EnrolledDate string, created_at timestamp")
    df = spark.createDataFrame(rows, schema)
    full = clean.clean_trials_full(df).collect()
    assert [r.BMI for r in full] == [22.0]
    assert full[0].EnrollmentDays == 1
    lean = clean.clean_trials_lean(df).collect()
    assert [r.BMI for r in lean] == [60.0]


def test_days_since_first_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 23),), (dt.datetime(2023, 1, 2, 1),), (None,)], "EnrolledDate timestamp_ntz")
    assert [r.EnrollmentDays for r in clean.days_since_first(df).collect()] == [0, 0, None]
    none = spark.createDataFrame([(None,), (None,)], "EnrolledDate timestamp_ntz")
    assert [r.EnrollmentDays for r in clean.days_since_first(none).collect()] == [0, 0]


def test_filters(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (50.0,), (50.1,), (None,)], "BMI double")
    assert sorted(r.BMI for r in clean.filter_range(df, "BMI", 15, 50).collect()) == [15.0, 50.0]
    d = spark.createDataFrame([(-5.0,), (365.0,), (366.0,), (None,)], "x double")
    assert sorted(clean.filter_max_or_null(d, "x", 365).collect(), key=str) == sorted([(-5.0,), (365.0,), (None,)], key=str)


def test_safety_profiles_merge_case_variants(spark):
    cols = "StudyID string, PatientID string, DrugName string, EventType string, Severity string, EventDurationDays string, Hospitalized string"
    df = spark.createDataFrame([("S", "P", "D", "Rash", "mild", "3", None), ("S", "P", "D", "Rash", "MILD", "3", None)], cols)
    assert clean.clean_safety_full(df).count() == 1
    assert clean.clean_safety_lean(df).count() == 2


def test_loads_are_parsed_once_and_an_empty_one_stops_before_the_insert(spark):
    raw = spark.createDataFrame([(i, "S", str(i % 3), t) for i, t in enumerate([T1, T1, T2, T3, T3])],
                                "id long, StudyID string, PatientID string, created_at timestamp")
    parsed = spark.sparkContext.accumulator(0)

    def parse(i):
        parsed.add(1)
        return i >= 0

    load = lambda rows: ingest._loaded(spark, raw, rows, "once", ["StudyID", "PatientID"], "once_audit")[1]
    assert sorted(r.id for r in load(raw.filter(F.udf(parse, "boolean")("id"))).collect()) == [0, 1, 2]
    assert parsed.value == 5
    with pytest.raises(ValueError, match="no rows"):
        load(raw.filter("id <> 2"))


def test_stratified_split_quotas(spark):
    rows = [(f"r{i}", "A") for i in range(50)] + [(f"r{i}", "B") for i in range(30)] + [(f"r{i}", "C") for i in range(20)]
    df = spark.createDataFrame(rows, "id string, label string")
    out = split.stratified_split(df, "label", 0.3, 42)
    counts = {r[0]: r[1] for r in out.filter(F.col("split") == "test").groupBy("label").count().collect()}
    assert counts == {"A": 15, "B": 9, "C": 6}
    assert out.count() == 100 and out.select("id", "label").distinct().count() == 100
    again = split.stratified_split(df, "label", 0.3, 42)
    assert sorted(out.collect()) == sorted(again.collect())
    with pytest.raises(ValueError):
        split.stratified_split(spark.createDataFrame([("x", "A"), ("y", "B"), ("z", "B")], "id string, label string"), "label")


def test_class_quotas_largest_remainder():
    assert split.class_quotas({"A": 6, "B": 3, "C": 1}, 0.3) == {"A": 2, "B": 1, "C": 0}


def test_join_keys_present():
    assert JOIN_KEYS == ["StudyID", "PatientID", "DrugName"]
    assert os.sep
