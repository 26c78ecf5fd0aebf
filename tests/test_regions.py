"""Site histories, smog events and maps against SQL and brute force on made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from sensorlake.operators.components import components
from sensorlake.plans import history, regions
from sensorlake.sources.tables import warehouse_readings

SKIPPED = dt.datetime(2026, 3, 29, 3)


def km(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def joined_events(rows):
    """Events of poor (lat, lon, time, aqi) rows by comparing each with all others."""
    steady = lambda t: t - min(max(t - SKIPPED, dt.timedelta()), dt.timedelta(hours=1))
    left, events = sorted(rows, key=lambda r: (r[2], r[0], r[1])), []
    while left:
        event, todo = [], [left.pop(0)]
        while todo:
            row = todo.pop()
            event.append(row)
            near = [r for r in left if abs(steady(r[2]) - steady(row[2])) <= dt.timedelta(hours=1) and km(r[:2], row[:2]) <= 50]
            left = [r for r in left if r not in near]
            todo += near
        first = min(event, key=lambda r: (r[2], r[0], r[1]))
        events.append((first[2], *first[:2], max(r[2] for r in event), len(event), len({r[:2] for r in event}), max(r[3] for r in event)))
    return sorted(events)


def test_history_equals_sql(spark, duck_views, odd_dir, data_dir):
    for folder in (odd_dir, data_dir):
        assert_same(history.site_hourly_history(spark, folder), duck_views(folder), history.SITE_HOURLY_HISTORY_SQL)


def test_map_equals_sql(spark, duck_views, odd_dir):
    assert_same(regions.pollution_map(spark, odd_dir), duck_views(odd_dir), regions.POLLUTION_MAP_SQL)


def test_map_wraps_around_the_date_line_and_the_poles(spark):
    places = [(0.0, 179.9), (0.1, -179.9), (89.5, 10.0), (-90.0, 0.0), (10.0, 20.0)]
    rows = [(*p, dt.datetime(2025, 1, 1, h), 1.0 + i + h) for i, p in enumerate(places) for h in (0, 2)]
    found = regions.interpolated_map(spark.createDataFrame(rows, "lat double, lon double, ts_local timestamp_ntz, pm25_ugm3 double")).collect()
    grid = [(i / 4, j / 4) for i in (*range(-360, -350), *range(-5, 6), *range(35, 46), *range(350, 361)) for j in range(-720, 720)]
    want = {g: n for g in grid if (n := sum(km(p, g) <= 100 for p in places))}
    assert {(r.lat, r.lon): r.n_positions for r in found} == want and len(found) == len(want)
    assert next(r.pm25 for r in found if (r.lat, r.lon) == (10.0, 20.0)) == 6.0
    assert all(2.0 <= r.pm25 <= 6.0 for r in found)


def test_events_equal_brute_force(spark, odd_dir):
    poor = warehouse_readings(spark, odd_dir).where("aqi >= 4").select("lat", "lon", "ts_local", "aqi")
    found = sorted(tuple(r) for r in regions.regional_smog_events(spark, odd_dir).collect())
    assert found == joined_events([tuple(r) for r in poor.collect()])


@pytest.mark.parametrize("seed", [1, 2])
def test_events_of_dense_positions_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    places = [(50 + rng.random() * 2, 30 + rng.random() * 4) for _ in range(40)]
    times = [dt.datetime(2026, 3, 28) + dt.timedelta(minutes=30 * i) for i in range(96)]
    rows = [(*p, t, rng.choice([4, 5])) for p in places for t in times if rng.random() < 0.04 and not SKIPPED <= t < SKIPPED + dt.timedelta(hours=1)]
    rows += [(10.0, 10.0, dt.datetime(2026, 3, 29, h), 4) for h in (1, 2, 4, 6)]
    found = regions.smog_events(spark.createDataFrame(rows, "lat double, lon double, ts_local timestamp_ntz, aqi int")).collect()
    assert sorted(tuple(r) for r in found) == joined_events(rows)
    assert len(found) > 5


def test_positions_face_only_cells_with_others_in_reach(spark):
    cells = {(50.0, 30.0): [0, 0, 0], (50.1, 30.1): [0, 1, 0], (50.2, 30.0): [1, 1, 0], (52.0, 30.0): [1, 0, 0]}
    places = spark.createDataFrame([(c, *p) for p, c in cells.items()], "cell array<long>, lat double, lon double")
    found = sorted((r.lat, r.lon, r.cell) for r in regions.facing_cells(places, 50.0).collect())
    assert found == sorted((*p, c) for p in cells for q, c in cells.items() if c > cells[p] and km(p, q) <= 50)


def test_components_of_chains_and_stars(spark):
    rng, size = random.Random(5), 300
    names = rng.sample(range(10_000), 2 * size)
    chain, star = names[:size], names[size:]
    links = [*zip(chain, chain[1:]), *((star[0], x) for x in star[1:]), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {x: min(group) for group in (chain, star) for x in group}
    assert components(spark.createDataFrame([], "a long, b long")).agg(F.count("*")).first()[0] == 0
