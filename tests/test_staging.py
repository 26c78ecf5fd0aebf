"""Processed-layer queries against their SQL statements, plus laws for the open ones."""

from __future__ import annotations

import pytest
from compare import assert_same, normalise
from pyspark.sql import functions as F

from sensorlake.plans import staging as q

CASES = [
    (q.tolerant_cast, q.TOLERANT_CAST_SQL),
    (q.all_run_files, q.UNION_BY_NAME_SQL),
    (q.repaired_staged, q.REPAIR_TIME_SQL),
    (q.key_violations, q.KEY_VIOLATIONS_SQL),
    (q.conflicting_duplicates, q.CONFLICTING_DUPLICATES_SQL),
    (q.late_corrections, q.LATE_CORRECTIONS_SQL),
    (q.spill_rows_report, q.SPILL_ROWS_REPORT_SQL),
    (q.run_file_inventory, q.RUN_FILE_INVENTORY_SQL),
    (q.schema_drift_report, q.SCHEMA_DRIFT_REPORT_SQL),
    (q.cast_failure_report, q.CAST_FAILURE_REPORT_SQL),
    (q.position_skew, q.POSITION_SKEW_SQL),
    (q.processed_readiness, q.PROCESSED_READINESS_SQL),
    (q.sites_without_data, q.SITES_WITHOUT_DATA_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck_views, data_dir, odd_dir, folder, query, sql):
    d = data_dir if folder == "sf" else odd_dir
    assert_same(query(spark, d), duck_views(d), sql)


@pytest.mark.parametrize("latest", [False, True])
def test_one_row_per_key_taken_whole(spark, odd_dir, latest):
    fn = q.staged_latest_run_per_key if latest else q.staged_one_per_key
    out = fn(spark, odd_dir)
    src = q.repaired_staged(spark, odd_dir).withColumn("aqi", F.col("aqi").try_cast("int"))
    # one row per key, NULL keys grouping together
    assert out.count() == src.select("ts_local", "lat", "lon").distinct().count()
    # every survivor is a whole source row
    assert out.exceptAll(src.select(*out.columns)).count() == 0
    if latest:
        best = src.groupBy("ts_local", "lat", "lon").agg(F.max("run_tag").alias("best"))
        joined = out.join(best, [out[c].eqNullSafe(best[c]) for c in ("ts_local", "lat", "lon")])
        assert joined.where(F.col("run_tag") != F.col("best")).count() == 0


def test_approx_distinct_positions_within_bound(spark, duck_views, data_dir):
    got = {r.batch_day: (r.n_positions, r.n_rows) for r in q.approx_distinct_positions(spark, data_dir).collect()}
    exact = duck_views(data_dir).sql(
        "SELECT batch_day, count(DISTINCT (lat, lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL), count(*) "
        "FROM staged_readings GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for day, n_pos, n_rows in exact:
        est, rows = got[day]
        assert rows == n_rows
        assert (est == 0) if n_pos == 0 else abs(est - n_pos) <= 0.05 * n_pos


def test_approx_top_positions_bounds(spark, duck_views, odd_dir):
    got = normalise([tuple(r) for r in q.approx_top_positions(spark, odd_dir).collect()])
    con = duck_views(odd_dir)
    n = con.sql("SELECT count(*) FROM staged_readings WHERE lat IS NOT NULL").fetchall()[0][0]
    exact = {(la, lo): c for la, lo, c in con.sql(
        "SELECT lat, lon, count(*) FROM staged_readings WHERE lat IS NOT NULL GROUP BY ALL").fetchall()}
    got_pos = {(la, lo): c for (la, lo, c) in got}
    for pos, c in exact.items():
        if c >= 0.01 * n:
            assert pos in got_pos
        if c < 0.005 * n:
            assert pos not in got_pos
    for pos, c in got_pos.items():
        assert abs(c - exact[pos]) <= 0.001 * n


def test_reading_versions_segments(spark, odd_dir):
    out = q.reading_versions(spark, odd_dir)
    # segments of a key chain through next_run and account for every run of the key
    s = q.repaired_staged(spark, odd_dir).where("ts_local IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    runs = s.select("ts_local", "lat", "lon", "run_tag").distinct().groupBy("ts_local", "lat", "lon").count()
    total = out.groupBy("ts_local", "lat", "lon").agg(F.sum("n_runs").alias("n"))
    assert runs.join(total, ["ts_local", "lat", "lon"]).where("count != n").count() == 0
    assert out.where("next_run IS NOT NULL AND next_run <= first_run").count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_reload_candidates(spark, duck_views, data_dir, odd_dir, folder):
    d = data_dir if folder == "sf" else odd_dir
    assert_same(q.warehouse_reload_candidates(spark, d), duck_views(d), q.WAREHOUSE_RELOAD_CANDIDATES_SQL)
