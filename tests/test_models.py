"""Learned views: held-out accuracy, forecast error against persistence, shapes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sensorlake.plans import models
from sensorlake.schemas import POLLUTANT_COLUMNS
from sensorlake.sources.tables import warehouse_readings


def test_aqi_classifier_accuracy(spark, data_dir):
    out = models.aqi_classifier(spark, data_dir)
    w = warehouse_readings(spark, data_dir)
    usable = w.where(F.col("aqi").isNotNull()).dropna(subset=POLLUTANT_COLUMNS)
    held = usable.where(F.substring("day_local", 9, 2).cast("int") >= 25)
    assert out.count() == held.count()
    assert out.where((F.col("predicted_aqi") < 1) | (F.col("predicted_aqi") > 5)).count() == 0
    acc = out.where(F.col("predicted_aqi") == F.col("aqi")).count() / out.count()
    assert acc >= 0.85


def test_forecast_beats_persistence(spark, data_dir):
    out = models.pm25_next_hour_forecast(spark, data_dir)
    w = warehouse_readings(spark, data_dir).where(F.col("pm25_ugm3").isNotNull())
    prev = w.select("lat", "lon", F.timestamp_add("HOUR", F.lit(1), "ts_local").alias("ts_local"), F.col("pm25_ugm3").alias("prev"))
    j = out.join(prev, ["lat", "lon", "ts_local"])
    assert j.count() == out.count() > 0
    r = j.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("m"), F.avg(F.abs(F.col("prev") - F.col("actual"))).alias("p")).first()
    assert r.m <= r.p
    assert out.where(F.col("forecast").isNull()).count() == 0
    assert out.where(F.col("ts_local") < F.lit(models.FORECAST_FROM).cast("timestamp_ntz")).count() == 0


def test_clusters_and_anomalies_cover_positions(spark, data_dir):
    w = warehouse_readings(spark, data_dir)
    clusters = models.site_profile_clusters(spark, data_dir)
    assert clusters.count() == w.select("lat", "lon").distinct().count()
    anomalies = models.reading_anomalies(spark, data_dir)
    assert anomalies.count() == w.count()
    assert anomalies.where(F.col("level_score") < 0).count() == 0


def test_spikes_are_anomalies_and_ordinary_hours_are_not(spark):
    # Made-up series for the test: a daily rhythm, one spike, one hour without values.
    start = dt.datetime(2025, 11, 1)
    rows = []
    for i in range(240):
        level = 20.0 + 10 * math.sin(i * math.pi / 12)
        values = [level * (k + 1) for k in range(len(POLLUTANT_COLUMNS))]
        if i == 100:
            values[POLLUTANT_COLUMNS.index("pm10_ugm3")] *= 500
        rows.append((start + dt.timedelta(hours=i), 50.0, 30.0, "2025-11-01", *([None] * len(values) if i == 50 else values)))
    schema = "ts_local timestamp_ntz, lat double, lon double, day_local string, " + ", ".join(f"{c} double" for c in POLLUTANT_COLUMNS)
    found = {r.ts_local: r for r in models.anomaly_scores(spark.createDataFrame(rows, schema)).collect()}
    spike, after = start + dt.timedelta(hours=100), start + dt.timedelta(hours=101)
    assert found[spike].anomaly and found[spike].worst_pollutant == "pm10_ugm3"
    assert {t for t, r in found.items() if r.anomaly} <= {spike, after}
    assert found[start + dt.timedelta(hours=50)].worst_pollutant is None


def test_few_readings_are_anomalies(spark, data_dir):
    share = models.reading_anomalies(spark, data_dir).agg(F.avg(F.col("anomaly").cast("int"))).first()[0]
    assert share < 0.05


def test_nan_neither_stops_nor_shortens_the_learned_views(spark, data_dir):
    w = warehouse_readings(spark, data_dir)
    some = F.pmod(F.hour("ts_local") + F.dayofmonth("ts_local"), F.lit(10)) == 0
    odd = w.withColumns({c: F.when(some & F.col(c).isNotNull(), F.lit(float("nan"))).otherwise(F.col(c)) for c in ("pm25_ugm3", "o3_ugm3")})
    for view in (models.forecasts, models.classified):
        found = view(odd)
        column = found.columns[-1]
        assert found.count() == view(w).count() > 0
        assert found.where(F.col(column).isNull() | F.isnan(column)).isEmpty()
