"""Episodes, filled series, index drivers and layer reports against SQL and made-up readings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same

from sensorlake.plans import exposure, layers
from sensorlake.schemas import POLLUTANT_COLUMNS

QUERIES = [
    (exposure.pollution_episodes, exposure.POLLUTION_EPISODES_SQL),
    (exposure.gap_filled_series, exposure.GAP_FILLED_SERIES_SQL),
    (exposure.daily_index_drivers, exposure.DAILY_INDEX_DRIVERS_SQL),
    (layers.superseded_run_files, layers.SUPERSEDED_RUN_FILES_SQL),
    (layers.layer_reconciliation, layers.LAYER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_reports_equal_sql(spark, duck_views, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck_views(odd_dir), sql)


def readings(spark, rows):
    """Made-up readings (lat, time, aqi, pm25)."""
    schema = "lat double, lon double, ts_local timestamp_ntz, aqi int, pm25_ugm3 double, " + ", ".join(f"{c} double" for c in POLLUTANT_COLUMNS if c != "pm25_ugm3")
    none = (None,) * (len(POLLUTANT_COLUMNS) - 1)
    return spark.createDataFrame([(lat, 1.0, dt.datetime.fromisoformat(t), aqi, pm, *none) for lat, t, aqi, pm in rows], schema)


def test_episodes_cross_midnight_and_the_skipped_hour(spark):
    rows = [
        (1.0, "2026-03-28 23:00", 4, 1.0), (1.0, "2026-03-29 00:00", 5, None), (1.0, "2026-03-29 01:00", 4, 3.0), (1.0, "2026-03-29 02:00", 4, 4.0),
        (1.0, "2026-03-29 04:00", 4, 5.0), (1.0, "2026-03-29 05:00", None, 9.0), (1.0, "2026-03-29 06:00", 4, None), (1.0, "2026-03-29 08:00", 4, 2.0),
        # The repeated hour of autumn is one hour on the wall clock.
        (2.0, "2025-10-26 02:00", 4, 1.0), (2.0, "2025-10-26 03:00", 4, 1.0), (2.0, "2025-10-26 04:00", 4, 1.0), (2.0, "2025-10-26 05:30", 4, 1.0),
    ]
    found = exposure.episodes(readings(spark, rows)).orderBy("lat", "start_ts").collect()
    assert [(r.lat, str(r.start_ts)[5:16], str(r.end_ts)[5:16], r.n_readings, r.worst_aqi, r.mean_pm25, r.max_pm25) for r in found] == [
        (1.0, "03-28 23:00", "03-29 04:00", 5, 5, 3.25, 5.0), (1.0, "03-29 06:00", "03-29 06:00", 1, 4, None, None), (1.0, "03-29 08:00", "03-29 08:00", 1, 4, 2.0, 2.0),
        (2.0, "10-26 02:00", "10-26 04:00", 3, 4, 1.0, 1.0), (2.0, "10-26 05:30", "10-26 05:30", 1, 4, 1.0, 1.0),
    ]


def test_filled_values_lie_between_their_neighbours(spark):
    rng, start = random.Random(3), dt.datetime(2026, 3, 28)
    kept = sorted(rng.sample(range(72), 30))
    value = lambda h: rng.choice([None, float("nan"), rng.random() * 100]) if h % 3 else rng.random()
    rows = [(lat, str(start + dt.timedelta(hours=h)), 1, value(h)) for lat in (1.0, 2.0) for h in kept if h != 27]
    rows.append((1.0, "2026-03-29 10:30", 1, 1e6))
    series = exposure.fill_gaps(readings(spark, rows)).orderBy("lat", "ts_local").collect()
    given = {(lat, dt.datetime.fromisoformat(t)): pm for lat, t, _, pm in rows}
    for lat in (1.0, 2.0):
        own = [r for r in series if r.lat == lat]
        times = [r.ts_local for r in own]
        hours = [start + dt.timedelta(hours=h) for h in range(kept[0], kept[-1] + 1) if h != 27]
        assert times == hours and all(r.observed == ((lat, r.ts_local) in given) for r in own)
        known = [(i, v) for i, t in enumerate(times) if (v := given.get((lat, t))) is not None and v == v]
        for i, r in enumerate(own):
            before, after = [x for x in known if x[0] <= i][-1:], [x for x in known if x[0] >= i][:1]
            if not before or not after:
                assert r.pm25_ugm3 is None
                continue
            (a, x), (b, y) = before[0], after[0]
            assert min(x, y) <= r.pm25_ugm3 <= max(x, y)
            assert r.pm25_ugm3 == pytest.approx(x if a == b else x + (y - x) * (i - a) / (b - a))


def test_layer_counts_ignore_repeats(spark):
    rows = lambda *t: readings(spark, [(1.0, f"2025-11-0{d} 00:00", None, pm) for d, pm in t])
    once = layers.reconcile(rows((1, 1.0), (2, 1.0)), rows((2, 1.0), (3, 1.0)), rows((3, 1.0), (4, 1.0)))
    again = layers.reconcile(rows((1, 1.0), (1, 2.0), (2, 1.0)), rows((2, 1.0), (2, 1.0), (3, 5.0)), rows((3, 1.0), (4, 1.0)))
    want = [("2025-11-01", 1, 0, 0, 1, 0, 0), ("2025-11-02", 1, 1, 0, 0, 1, 0), ("2025-11-03", 0, 1, 1, 0, 0, 0), ("2025-11-04", 0, 0, 1, 0, 0, 1)]
    assert [tuple(r) for r in once.orderBy("day").collect()] == [tuple(r) for r in again.orderBy("day").collect()] == want
