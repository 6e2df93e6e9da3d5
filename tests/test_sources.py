import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pharos.functions.json_text import is_single_json
from pharos.operators import clean
from pharos.sources import landing, safety, trials

T0 = dt.datetime(2024, 1, 1)
LINES = "line_id long, file_name string, line_no int, raw_json string, created_at timestamp"


def _lines(spark, files, col="raw_json"):
    rows, lid = [], 0
    for name, text in files:
        for no, line in enumerate(text.split("\n"), start=1):
            lid += 1
            rows.append((lid, name, no, line, T0))
    return spark.createDataFrame(rows, LINES.replace("raw_json", col))


def test_land_trial_lines(spark):
    df = _lines(spark, [("a.csv", "H\n\t x,y \t\n\n  \nz\r")], "raw_csv")
    got = [r.raw_csv for r in landing.land_trial_lines(df).orderBy("line_id").collect()]
    assert got == ["x,y", "z"]


def test_land_safety_layouts(spark):
    # Made-up event files for the test: an array, a pretty-printed object, JSON lines and an irregular array.
    files = [
        ("arr.json", '[\n  {"b": 1, "a": 2},\n  {"c": "x"}\n]'),
        ("one.json", '{\n  "a": 1,\n  "b": [1, 2]\n}'),
        ("lines.jsonl", '{"a": 1}\n\n   \n{"a": 2}\r'),
        ("arr2.json", '[{"a": 1},\n {"a": 2}, {"a": 3}]'),
        ("bad.jsonl", '{"a": 1\n{"a": 2}'),
        ("mixed.json", '["x", {"a":1,"a":2}, 2.50,\n "[,]\\"", [1, {"b": "}"}], null]'),
        ("bad_later.jsonl", '{"a" 1}\n{"a": 2},\n\n{'),
        ("none.json", "[\n]"),
        ("blank_first.json", '\n\t[{"a": 1, "a": 2},\n{"a": 3}]'),
    ]
    out = landing.land_safety_records(_lines(spark, files)).collect()
    by = {}
    for r in out:
        by.setdefault(r.file_name, []).append((r.record_no, r.raw_json))
    arr = sorted(by["arr.json"])
    assert [n for n, _ in arr] == [1, 2]
    assert json.loads(arr[0][1]) == {"b": 1, "a": 2} and list(json.loads(arr[0][1])) == ["b", "a"]
    assert len(by["one.json"]) == 1 and json.loads(by["one.json"][0][1]) == {"a": 1, "b": [1, 2]}
    assert sorted(by["lines.jsonl"]) == [(1, '{"a": 1}'), (2, '{"a": 2}')]
    assert [json.loads(x)["a"] for _, x in sorted(by["arr2.json"])] == [1, 2, 3]
    assert sorted(by["bad.jsonl"]) == [(1, '{"a": 1'), (2, '{"a": 2}')]
    assert [x for _, x in sorted(by["mixed.json"])] == ['"x"', '{"a":1,"a":2}', "2.50", '"[,]\\""', '[1, {"b": "}"}]', "null"]
    assert sorted(by["bad_later.jsonl"]) == [(1, '{"a" 1}'), (2, '{"a": 2},'), (3, "{")] and "none.json" not in by
    assert [json.loads(x) for _, x in sorted(by["blank_first.json"])] == [{"a": 2}, {"a": 3}]


def test_single_json_values(spark):
    good = ['{"a": 1}', '{"a": 1, "a": 2}', """{"a": "it's \\\" so"}""", " \n\t[1]", "null"]
    bad = ['{"a": 1}],[{"b": 2}', "1, 2", '1}, {"b": 2', '{"a": 1} x', "{'a': 1}", "", '{"a":', '{"a": 1}}', '1, "v": 2', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_single_json(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_parse_trial_lines_quotes_and_tokens(spark):
    landed = spark.createDataFrame([(1, 'a,"b,c",', T0), (2, '"x""y",NA,n/a, 7 ', T0)],
                                   "line_id long, raw_csv string, created_at timestamp")
    got = trials.parse_trial_lines(landed, ["A", "B", "C", "D"]).orderBy("line_id").collect()
    assert (got[0].A, got[0].B, got[0].C, got[0].D) == ("a", "b,c", None, None)
    assert (got[1].A, got[1].B, got[1].C, got[1].D) == ('x"y', None, None, " 7 ")


def test_split_trial_lines_width(spark):
    landed = spark.createDataFrame([(1, "a,b,c", T0), (2, "a,", T0)], "line_id long, raw_csv string, created_at timestamp")
    got = trials.split_trial_lines(landed, ["A", "B", "C"]).orderBy("line_id").collect()
    assert (got[1].A, got[1].B, got[1].C) == ("a", "", None)
    wide = spark.createDataFrame([(1, 'a,"b,c",', T0)], "line_id long, raw_csv string, created_at timestamp")
    with pytest.raises(Exception):
        trials.split_trial_lines(wide, ["A", "B", "C"]).collect()


def test_parse_safety_records(spark):
    recs = spark.createDataFrame([("f", T0, 1, '{"StudyID": "S", "EventDurationDays": 12.5, "Hospitalized": true, "X": 1}')],
                                 "file_name string, created_at timestamp, record_no int, raw_json string")
    r = safety.parse_safety_records(recs).first()
    assert (r.StudyID, r.EventDurationDays, r.Hospitalized, r.Severity) == ("S", "12.5", "true", None)
    bad = spark.createDataFrame([("f", T0, 1, "{bad")], "file_name string, created_at timestamp, record_no int, raw_json string")
    with pytest.raises(Exception):
        safety.parse_safety_records(bad).collect()


def test_read_trial_files_own_header(spark):
    text = "PatientID,StudyID,EventDate,Extra\r\nP1,S1,2023-01-01,z\r\n\r\n"
    df = _lines(spark, [("f.csv", text)], "raw_csv")
    r = trials.read_trial_files(df).filter(F.col("line_no") == 2).first()
    assert (r.StudyID, r.PatientID, r.EnrolledDate, r.Age) == ("S1", "P1", "2023-01-01", None)
    assert trials.read_trial_files(df).count() == 1


def _times_planned(df, function):
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count(function)


def test_filters_on_fields_do_not_parse_records_again(spark):
    events = _lines(spark, [("e.jsonl", '{"StudyID": "S", "PatientID": "P", "DrugName": "D", "EventDurationDays": "5", "Severity": "mild"}\n\n')])
    cleaned = clean.clean_safety_full(safety.parse_safety_records(landing.land_safety_records(events)))
    assert _times_planned(cleaned, "from_json(") == 1
    assert [(r.StudyID, r.EventDurationDays, r.Severity, r.EventType) for r in cleaned.collect()] == [("S", 5.0, "Mild", None)]
    enrolled = _lines(spark, [("t.csv", "header\nS,P,D,40\n")], "raw_csv")
    parsed = trials.parse_trial_lines(landing.land_trial_lines(enrolled)).dropna(subset=["StudyID", "PatientID"])
    assert _times_planned(parsed, "from_csv(") == 1
    assert [(r.StudyID, r.Age, r.BMI) for r in parsed.collect()] == [("S", "40", None)]
