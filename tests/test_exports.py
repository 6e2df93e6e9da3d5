"""Texts survive the files that jobs write, and odd requests and clocks do no harm; all rows are made up."""

import os
import time
from datetime import datetime

from pharos.functions.json_text import is_json_array, is_json_object
from pharos.ml import prep


def test_json_text(spark):
    texts = ['{"a":1}', '\n\t{"a":1} ', '{"a":1}],[{"b":2}', '{"a":1}{"b":2}', "\n[1, 2]", "[1],[2]", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [tuple(r) for r in frame.select(is_json_object(frame.t), is_json_array(frame.t)).collect()]
    assert out == [(True, False), (True, False), (False, False), (False, False), (False, True), (False, False), (False, False)]


def test_numbers_that_read_back_as_text(spark):
    rows = spark.createDataFrame([(1, 1e-9, float("inf"), "1"), (None, None, 2.0, " 2.5 ")], "a int, b double, c double, d string")
    assert prep.infer_roles(rows, "none") == [("a", "numeric"), ("b", "numeric"), ("c", "categorical"), ("d", "numeric")]
