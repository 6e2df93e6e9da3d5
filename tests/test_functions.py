import datetime as dt

from pyspark.sql import functions as F

from pharos.functions.bins import bin_right_closed, membership_flag, threshold_flag
from pharos.functions.dates import parse_date
from pharos.functions.json_text import is_json_object, is_single_json
from pharos.functions.numbers import to_number
from pharos.functions.text import strip_ws, title_case
from pharos.spec import AGE_BINS, BMI_BINS, CRITICAL_EVENTS


def _col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    got = _col(spark, ["12", "1e3", "1d", "NaN", "", " 36.0e0\t", "-1", "72.1kg", None, "Infinity", ".5"], to_number)
    assert got == [12.0, 1000.0, None, None, None, 36.0, -1.0, None, None, None, 0.5]


def test_dates(spark):
    got = _col(spark, ["2023-04-05", "2023-04-05 10:15:00", "04/05/2023", "20230405", "not-a-date", "",
                       "2023-02-30", " 2023-04-05\t", None], parse_date)
    d = dt.datetime(2023, 4, 5)
    assert got == [d, dt.datetime(2023, 4, 5, 10, 15), d, d, None, None, None, d, None]


def test_title_case_and_strip(spark):
    got = _col(spark, ["sEVERE", "MILD", " mild", "life-threatening", "unknown", None, ""], title_case)
    assert got == ["Severe", "Mild", " Mild", "Life-Threatening", "Unknown", None, ""]
    assert _col(spark, ["\t a b \r\n", "   ", "x"], strip_ws) == ["a b", "", "x"]


def test_bins(spark):
    age = _col(spark, [0.0, 45.0, 45.5, 60.0, 75.0, 100.0, 101.0, None], lambda c: bin_right_closed(c, AGE_BINS), "double")
    assert age == [None, "Young", "Middle", "Middle", "Senior", "Elderly", None, None]
    bmi = _col(spark, [18.5, 25.0, 30.0, 30.5], lambda c: bin_right_closed(c, BMI_BINS), "double")
    assert bmi == ["Underweight", "Normal", "Overweight", "Obese"]


def test_flags(spark):
    assert _col(spark, [220.0, 221.0, None], lambda c: threshold_flag(c, 220), "double") == [0, 1, 0]
    assert _col(spark, ["Seizure", "seizure", None], lambda c: membership_flag(c, CRITICAL_EVENTS)) == [1, 0, 0]


def test_json_validity(spark):
    got = _col(spark, ['{"a":1}', '{"a":1} xyz', '{"a":1}\n{"b":2}', "[1,2]", '{"a":1', "1, 2", None], is_single_json)
    assert got == [True, False, False, True, False, False, False]
    assert _col(spark, ['{"a":1}', "[1]", '"x"'], is_json_object) == [True, False, False]
