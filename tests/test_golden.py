"""Small hand-built inputs with known answers: cleaning, time repair, drifted types."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorlake.operators.clean import clean_documents
from sensorlake.operators.conform import conform, repair_time
from sensorlake.schemas import RAW_DOCUMENT

# A made-up API document: an ordinary hour, two invalid readings of one hour that merge
# once nulled, two different readings of one hour, and a null index with a tiny negative.
DOC = {
    "coord": {"lon": 30.52, "lat": 50.45},
    "list": [
        {"dt": 1757019600, "main": {"aqi": 1}, "components": {"co": 120.5, "no": 0, "no2": 3.5, "o3": 40.0, "so2": 1.5, "pm2_5": 4.5, "pm10": 6.5, "nh3": 0.5}},
        {"dt": 1757023200, "main": {"aqi": 0}, "components": {"co": -9999, "pm2_5": 5.0}},
        {"dt": 1757023200, "main": {"aqi": 6}, "components": {"co": -1, "pm2_5": 5.0}},
        {"dt": 1757026800, "main": {"aqi": 5}, "components": {"co": 300.0, "pm2_5": 80.0}},
        {"dt": 1757026800, "main": {"aqi": 3}, "components": {"co": 200.0, "pm2_5": 30.0}},
        {"dt": 1757030400, "main": {"aqi": None}, "components": {"co": 0, "pm2_5": -0.01}},
    ],
}


def _docs(spark):
    raw = spark.createDataFrame([(json.dumps(DOC),)], "j string")
    parsed = raw.select(F.from_json("j", RAW_DOCUMENT).alias("d")).select("d.*")
    return parsed.select(F.lit(dt.date(2025, 9, 5)).alias("batch_day"), F.lit("20250905T050000").alias("run_tag"), "*")


def test_golden_document_cleans_to_five_rows(spark):
    rows = clean_documents(_docs(spark)).orderBy("ts_local_str", "aqi").collect()
    got = [(r.ts_local_str, r.aqi, r.aqi_category, r.co_ugm3, r.pm25_ugm3) for r in rows]
    assert got == [
        ("2025-09-05 00:00:00", 1, "Good", 120.5, 4.5),
        ("2025-09-05 01:00:00", None, None, None, 5.0),
        ("2025-09-05 02:00:00", 3, "Moderate", 200.0, 30.0),
        ("2025-09-05 02:00:00", 5, "Very Poor", 300.0, 80.0),
        ("2025-09-05 03:00:00", None, None, 0.0, None),
    ]
    assert all(r.day_local == "2025-09-05" for r in rows)
    assert rows[0].no_ugm3 == 0.0


def test_time_repair_cases(spark):
    t = dt.datetime(2025, 9, 5, 1, 0, 0)
    half = dt.datetime(2025, 9, 5, 1, 0, 0, 500000)
    rows = [
        (1, t, None, None),
        (2, None, "2025-09-05 01:00:00", None),
        (3, half, None, None),
        (4, t, "junk", "1999-01-01"),
        (5, None, None, "2025-09-05"),
        (6, None, "junk", None),
        (7, None, "2025-02-30 01:00:00", None),
    ]
    df = spark.createDataFrame(rows, "id int, ts_local timestamp_ntz, ts_local_str string, day_local string")
    got = {r.id: (r.ts_local, r.ts_local_str, r.day_local) for r in repair_time(df).collect()}
    assert got[1] == (t, "2025-09-05 01:00:00", "2025-09-05")
    assert got[2] == (t, "2025-09-05 01:00:00", "2025-09-05")
    assert got[3] == (half, "2025-09-05 01:00:00", "2025-09-05")
    assert got[4] == (t, "junk", "1999-01-01")
    assert got[5] == (None, None, "2025-09-05")
    assert got[6] == (None, "junk", None)
    assert got[7] == (None, "2025-02-30 01:00:00", None)


def test_drifted_text_conversions(spark):
    # Made-up legacy exporter values, one odd spelling per row.
    rows = [
        ("1e2", "2.7", "2025-09-05T01:00:00"),
        ("n/a", "9.0", "2025-09-05 01:00:00.5"),
        ("", "1e20", "junk"),
        (" 12.5 ", "3.5", "2025"),
        ("477,05", "NaN", None),
        ("nan", "-2.5", "2025-09-05 1:00:00"),
        ("٣", "٣", "2025-02-30 01:00:00"),
        ("+.5E1", "4.4999", "2025-09-05 01:00"),
    ]
    df = spark.createDataFrame(rows, "co_ugm3 string, aqi string, ts_local string")
    out = conform(df).select("co_ugm3", "aqi", "ts_local").collect()
    co = [r.co_ugm3 for r in out]
    assert co[0] == 100.0 and co[1] is None and co[2] is None and co[3] == 12.5 and co[4] is None
    assert co[5] != co[5]  # NaN
    assert co[6] is None and co[7] == 5.0
    assert [r.aqi for r in out] == [3, 9, None, 4, None, -3, None, 4]
    ts = [r.ts_local for r in out]
    assert ts[0] == dt.datetime(2025, 9, 5, 1) and ts[1] == dt.datetime(2025, 9, 5, 1, 0, 0, 500000)
    assert ts[2:] == [None] * 6


def test_typed_drift_converts(spark):
    # Made-up typed run file: aqi as DOUBLE and BIGINT columns, a column missing.
    df = spark.createDataFrame([(2.7, 5), (9.0, 7), (1e20, 1)], "aqi double, no_ugm3 long")
    out = conform(df).select("aqi", "no_ugm3", "nh3_ugm3").collect()
    assert [r.aqi for r in out] == [3, 9, None]
    assert [r.no_ugm3 for r in out] == [5.0, 7.0, 1.0]
    assert all(r.nh3_ugm3 is None for r in out)


def test_day_window_both_kinds(spark):
    from sensorlake.functions.timefuncs import day_window

    df = spark.createDataFrame([(dt.date(2025, 12, 1),), (dt.date(2025, 10, 26),)], "d date")
    zs, ze = day_window("d")
    fs, fe = day_window("d", fixed_offset_hours=3)
    got = {r.d.isoformat(): tuple(r)[1:] for r in df.select("d", zs, ze, fs, fe).collect()}
    assert got["2025-12-01"] == (1764540000, 1764626399, 1764536400, 1764622799)
    assert got["2025-10-26"] == (1761426000, 1761515999, 1761426000, 1761512399)
