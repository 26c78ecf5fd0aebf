"""Edge cases of requests, JSON checks, missing hours and streams, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.parsing import is_complete_json
from sensorlake.plans.operations import decimal_text
from sensorlake.plans.staging import reading_versions
from sensorlake.sources.tables import staged_readings


def test_coordinates_read_back_as_the_same_double(spark):
    values = [1.23456789012345e-05, -7.1e-12, 30.0, -48.6215, 0.0, 123456789.123, 5e-4, -12345678.5]
    texts = [r[0] for r in spark.createDataFrame([(x,) for x in values], "x double").select(decimal_text(F.col("x"))).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t or t.endswith(".") for t in texts)
    assert texts[0] == "0.0000123456789012345" and texts[1] == "-0.0000000000071"


def test_only_one_whole_json_value_counts(spark):
    good = ["{}", ' {"a": [1, 2]}\n', "[]", "1", '"x"', "null", "true", '{"a":{"b":"]"}}']
    bad = [None, "", " ", '{"a":1} {"x":1}', '{"a":1', '{"a":1}, {"b":2}', "1, 2", "[1", '{"a":1}]', "<html>", '"x","~end~"', "{} x"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "t string").select(is_complete_json("t")).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)


def test_runs_with_equal_values_are_one_version(spark, data_dir, tmp_path):
    row = staged_readings(spark, data_dir).where("ts_local is not null and lat is not null").limit(1).cache()
    runs = [("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", None), ("e", None), ("f", 1.0)]
    for tag, value in runs:
        changed = row.withColumns({"run_tag": F.lit(tag), "pm25_ugm3": F.lit(value).cast("double")})
        changed.write.mode("append").parquet(str(tmp_path / "staged_readings.parquet"))
    found = reading_versions(spark, str(tmp_path)).select("first_run", "next_run", "n_runs", "pm25_ugm3").collect()
    assert sorted(map(tuple, found)) == [("a", "c", 2, 1.0), ("c", "d", 1, 2.0), ("d", "f", 2, None), ("f", None, 1, 1.0)]
