"""Operational queries and spatial searches against their SQL statements or brute force."""

from __future__ import annotations

import pytest
from compare import assert_same
from sensorlake.plans import operations as q
from sensorlake.plans import sites as geo

CASES = [
    (q.api_error_summary, q.API_ERROR_SUMMARY_SQL),
    (q.raw_readiness, q.RAW_READINESS_SQL),
    (q.retry_report, q.RETRY_REPORT_SQL),
    (q.parse_responses, q.PARSE_RESPONSES_SQL),
    (q.pending_days, q.PENDING_DAYS_SQL),
    (q.run_durations, q.RUN_DURATIONS_SQL),
    (q.stuck_runs, q.STUCK_RUNS_SQL),
    (q.build_requests, q.BUILD_REQUESTS_SQL),
    (geo.nearest_site, geo.NEAREST_SITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck_views, data_dir, odd_dir, folder, query, sql):
    d = data_dir if folder == "sf" else odd_dir
    assert_same(query(spark, d), duck_views(d), sql)


def _brute_groups(rows, radius):
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2]) - math.radians(a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))

    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if hav(a, b) <= radius:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {sid: (min(g), len(g)) for g in groups.values() for sid in g}


def test_colocated_groups_match_brute_force(spark):
    # Made-up points: a chain of three about 1.5 km apart, a duplicate position, a
    # lone point, points straddling the antimeridian and one near the pole.
    rows = [
        (1, 50.0, 30.0), (2, 50.0135, 30.0), (3, 50.027, 30.0), (4, 50.0, 30.0),
        (5, 45.0, 20.0), (6, 10.0, 179.995), (7, 10.0, -179.995), (8, 89.999, 0.0), (9, 89.999, 120.0),
        (10, 50.05, 30.0),
    ]
    df = spark.createDataFrame(rows, "site_id long, lat double, lon double")
    got = {r.site_id: (r.group_id, r.group_size) for r in geo.colocated_groups(df).collect()}
    assert got == _brute_groups(rows, 2.0)


def test_colocated_site_groups_on_tables(spark, odd_dir):
    from sensorlake.sources.tables import sites

    rows = [tuple(r) for r in sites(spark, odd_dir).select("site_id", "lat", "lon").collect()]
    got = {r.site_id: (r.group_id, r.group_size) for r in geo.colocated_site_groups(spark, odd_dir).collect()}
    assert got == _brute_groups(rows, 2.0)


def test_nearest_points_far_and_antimeridian(spark):
    # Made-up sites and query positions far from any site and across the antimeridian.
    pts = spark.createDataFrame([(1, 0.0, 179.9), (2, 60.0, 10.0), (3, -45.0, -60.0)], "site_id long, lat double, lon double")
    qs = spark.createDataFrame([(0.0, -179.95), (-80.0, 100.0), (60.0, 10.0)], "lat double, lon double")
    got = {(r.lat, r.lon): r.site_id for r in geo.nearest_points(qs, pts).collect()}
    assert got[(0.0, -179.95)] == 1
    assert got[(60.0, 10.0)] == 2
    assert got[(-80.0, 100.0)] == 3


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_site_load_uptime(spark, duck_views, data_dir, odd_dir, folder):
    d = data_dir if folder == "sf" else odd_dir
    assert_same(q.site_load_uptime(spark, d), duck_views(d), q.SITE_LOAD_UPTIME_SQL)


def test_colocated_groups_dense_cluster(spark):
    import random

    # Made-up dense cluster: 300 sites scattered over a few km, some on the same spot,
    # plus a sparse scatter far away.
    rng = random.Random(11)
    rows = []
    for i in range(300):
        rows.append((i + 1, round(50.0 + rng.uniform(0, 0.05), 4), round(30.0 + rng.uniform(0, 0.08), 4)))
    rows += [(1000 + i, 50.0, 30.0) for i in range(20)]
    rows += [(2000 + i, round(40 + rng.uniform(0, 5), 4), round(10 + rng.uniform(0, 5), 4)) for i in range(40)]
    df = spark.createDataFrame(rows, "site_id long, lat double, lon double")
    got = {r.site_id: (r.group_id, r.group_size) for r in geo.colocated_groups(df).collect()}
    assert got == _brute_groups(rows, 2.0)


def test_colocated_groups_follow_a_long_chain(spark):
    # Made-up chain of 200 sites about 1.5 km apart, numbered along it, and a site far away.
    rows = [(i, 40.0 + 0.0135 * i, 30.0) for i in range(1, 201)] + [(500, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "site_id long, lat double, lon double")
    got = {r.site_id: (r.group_id, r.group_size) for r in geo.colocated_groups(df).collect()}
    assert got == {i: (1, 200) for i in range(1, 201)} | {500: (500, 1)}
