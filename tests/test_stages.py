"""Stage jobs: writes, round trips and the day-replacement rules, checked against a plain
Python statement of the rules over the same inputs."""

from __future__ import annotations

import datetime as dt
import sys
from collections import defaultdict

import pytest
from compare import normalise
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sensorlake.operators.conform import repair_time, union_by_name
from sensorlake.plans import stages
from sensorlake.schemas import READING_COLUMNS
from sensorlake.sources.tables import drifted_readings, raw_documents, staged_readings, warehouse_readings

# The transport below is sent to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_IDX = (2, 3, 4)  # ts_local, lat, lon within READING_COLUMNS


def expected_load(batch_rows, target_rows, days=None):
    """The replacement rules in plain Python: batch rows are (batch_day, *reading)."""
    all_days = {r[0] for r in batch_rows} | set(days or ())
    null_days = {r[0] for r in batch_rows if any(r[1 + i] is None for i in KEY_IDX)}
    held = defaultdict(set)
    for t in target_rows:
        held[tuple(t[i] for i in KEY_IDX)].add(t[0])
    rejected = set(null_days)
    while True:
        accepted = all_days - rejected
        new = set()
        for r in batch_rows:
            d = r[0]
            if d in rejected or any(r[1 + i] is None for i in KEY_IDX):
                continue
            for e in held.get(tuple(r[1 + i] for i in KEY_IDX), ()):
                if e != d and e not in accepted:
                    new.add(d)
        if not new - rejected:
            break
        rejected |= new
    accepted = all_days - rejected
    kept = [t for t in target_rows if t[0] not in accepted]
    candidates = defaultdict(list)
    for r in batch_rows:
        if r[0] in accepted:
            candidates[tuple(r[1 + i] for i in KEY_IDX)].append(tuple(r[1:]))
    return kept, candidates, accepted


def check_result(out_rows, kept, candidates):
    keys = [tuple(r[i] for i in KEY_IDX) for r in out_rows]
    assert len(keys) == len(set(keys)), "one row per key"
    kept_keys = {tuple(r[i] for i in KEY_IDX) for r in kept}
    assert set(keys) == kept_keys | set(candidates)
    assert not kept_keys & set(candidates)
    by_key = {tuple(r[i] for i in KEY_IDX): r for r in out_rows}
    for r in kept:
        assert normalise([by_key[tuple(r[i] for i in KEY_IDX)]]) == normalise([r])
    for k, cands in candidates.items():
        assert normalise([by_key[k]]) & normalise(cands), f"survivor of {k} is not a candidate row"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_stage_follows_rules(spark, odd_dir):
    batch = repair_time(union_by_name([staged_readings(spark, odd_dir), drifted_readings(spark, odd_dir)]))
    batch = batch.select(F.col("batch_day").cast("string"), *READING_COLUMNS)
    kept, cands, accepted = expected_load(_rows(batch), _rows(warehouse_readings(spark, odd_dir)))
    out = stages.load_stage(spark, odd_dir)
    check_result(_rows(out.select(*READING_COLUMNS)), kept, cands)
    assert accepted, "some days are expected to load"


def test_end_to_end_follows_rules(spark, data_dir):
    clean = stages.clean_stage(spark, data_dir)
    batch = clean.select(F.col("batch_day").cast("string"), *READING_COLUMNS)
    kept, cands, _ = expected_load(_rows(batch), _rows(warehouse_readings(spark, data_dir)))
    check_result(_rows(stages.end_to_end(spark, data_dir).select(*READING_COLUMNS)), kept, cands)


@pytest.mark.parametrize("day", ["2025-10-27"])
def test_replace_day_and_rerun(spark, data_dir, day):
    s = repair_time(staged_readings(spark, data_dir).where(F.col("batch_day") == day))
    batch = s.select("batch_day", *READING_COLUMNS).withColumn("aqi", F.col("aqi").cast("int"))
    target = _rows(warehouse_readings(spark, data_dir))
    kept, cands, _ = expected_load(_rows(batch), target, [day])
    once = _rows(stages.replace_day(spark, data_dir, day).select(*READING_COLUMNS))
    check_result(once, kept, cands)
    rerun = _rows(stages.replace_day_rerun(spark, data_dir).select(*READING_COLUMNS))
    assert not [r for r in rerun if r[0] == "2025-09-15"]
    k1 = {tuple(r[i] for i in KEY_IDX) for r in once if r[0] != "2025-09-15"}
    k2 = {tuple(r[i] for i in KEY_IDX) for r in rerun}
    assert k1 == k2


def test_clean_and_processed_roundtrip(spark, data_dir, duck_views):
    from compare import assert_same

    from sensorlake.plans.documents import CLEAN_STAGE_SQL

    con = duck_views(data_dir)
    assert_same(stages.clean_stage(spark, data_dir), con, CLEAN_STAGE_SQL)
    assert_same(stages.processed_roundtrip(spark, data_dir), con, CLEAN_STAGE_SQL)


def test_raw_roundtrip_exact(spark, odd_dir):
    src = raw_documents(spark, odd_dir)
    back = stages.raw_roundtrip(spark, odd_dir)
    assert back.schema.simpleString() == src.schema.simpleString()
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_compaction_keeps_rows(spark, odd_dir):
    src = staged_readings(spark, odd_dir).select(*stages.STAGED_LAYER_COLUMNS)
    out = stages.compact_processed_files(spark, odd_dir)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_upsert_by_key(spark, data_dir):
    out = stages.upsert_readings(spark, data_dir).select(*READING_COLUMNS)
    keys = out.select("ts_local", "lat", "lon")
    assert keys.count() == keys.distinct().count()
    target_keys = warehouse_readings(spark, data_dir).select("ts_local", "lat", "lon")
    assert target_keys.exceptAll(keys).count() == 0


def test_ingest_summary(spark, data_dir, duck_views):
    out = {(r.site_id, r.batch_day): r for r in stages.ingest_stage(spark, data_dir).collect()}
    con = duck_views(data_dir)
    pairs = con.sql("SELECT site_id, batch_day, count(*) FROM api_responses GROUP BY ALL").fetchall()
    assert len(pairs) == len(out)
    for site, day, n in pairs:
        assert out[(site, day)].n_responses == n


def test_run_files_of_any_types_are_read(spark, tmp_path):
    from sensorlake.sources.adopted import read_run_files

    # Made-up run files in the flat layout: typed, all-text with an extra column, and one
    # lacking columns.
    root = str(tmp_path / "processed")
    typed = spark.createDataFrame(
        [("2025-09-05", "2025-09-05 01:00:00", 50.0, 30.0, 2, 12.5)],
        "day_local string, ts_local_str string, lat double, lon double, aqi long, co_ugm3 double",
    ).withColumn("ts_local", F.col("ts_local_str").cast("timestamp_ntz"))
    texty = spark.createDataFrame(
        [("2025-09-05", "2025-09-05T02:00:00", " 50.0", "30.0", "2.5", "1e2", "v2")],
        "day_local string, ts_local string, lat string, lon string, aqi string, co_ugm3 string, exporter string",
    )
    sparse = spark.createDataFrame([("2025-09-05 03:00:00", 50.0, 30.0)], "ts_local_str string, lat double, lon double")
    for name, df in (("data_20250905T050000", typed), ("data_20250906T050000", texty), ("data_20250907T050000", sparse)):
        out = str(tmp_path / "tmp" / name)
        df.coalesce(1).write.parquet(out)
        import glob
        import os
        import shutil

        part = glob.glob(os.path.join(out, "part-*.parquet"))[0]
        os.makedirs(os.path.join(root, "2025-09-05"), exist_ok=True)
        shutil.copy(part, os.path.join(root, "2025-09-05", f"{name}.parquet"))
    rows = {r.run_tag: r for r in read_run_files(spark, root).collect()}
    assert set(rows) == {"20250905T050000", "20250906T050000", "20250907T050000"}
    assert all(r.batch_day == "2025-09-05" for r in rows.values())
    assert rows["20250905T050000"].aqi == 2 and rows["20250905T050000"].co_ugm3 == 12.5
    assert rows["20250906T050000"].aqi == 3 and rows["20250906T050000"].co_ugm3 == 100.0
    assert rows["20250906T050000"].exporter == "v2" and rows["20250906T050000"].lat == 50.0
    assert rows["20250907T050000"].ts_local is None and rows["20250907T050000"].ts_local_str == "2025-09-05 03:00:00"


def test_ingest_lands_one_document_per_pair(spark, data_dir):
    from sensorlake.sources import lake
    from sensorlake.sources.tables import api_responses

    root = job_folder_for_test(spark)
    summary = stages.ingest(api_responses(spark, data_dir), root)
    landed = summary.where(F.col("landed_response_id").isNotNull())
    docs = lake.read_raw(spark, root)
    assert docs.count() == landed.count()
    assert docs.where(F.col("coord").isNull()).count() == 0
    sizes = {(r.site_id, r.batch_day): r.n for r in docs.select("site_id", "batch_day", F.size("list").alias("n")).collect()}
    for r in landed.collect():
        assert sizes[(r.site_id, r.batch_day)] == r.n_elements


def test_a_landing_replaces_only_its_own_pairs(spark):
    from sensorlake.sources import lake

    # Made-up responses of two sites; the second run answers for one of them only.
    good = '{"coord": {"lon": 1.5, "lat": 2},\n "list": [{"dt": %d, "main": {"aqi": 1}, "components": {"co": 1.0}}]}'
    kind = "response_id long, site_id long, batch_day date, run_tag string, requested_at timestamp, attempt int, status int, body string"
    day, at = dt.date(2025, 9, 1), dt.datetime(2025, 9, 2)
    first = [
        (1, 1, day, "a", at, 1, 200, good % 10),
        (2, 1, day, "a", at, 2, 200, good % 20),
        (3, 1, day, "b", at, 1, 500, good % 30),
        (4, 2, day, "a", at, 1, 200, good % 40),
    ]
    root = job_folder_for_test(spark)
    summary = stages.ingest(spark.createDataFrame(first, kind), root)
    assert {r.site_id: (r.n_responses, r.landed_response_id) for r in summary.collect()} == {1: (3, 2), 2: (1, 4)}
    later = [(5, 1, day, "c", at, 1, 200, good % 50), (6, 2, day, "c", at, 1, 200, "{")]
    stages.ingest(spark.createDataFrame(later, kind), root)
    docs = {r.site_id: (r.doc_id, r.run_tag, r.list[0].dt, r.coord.lat) for r in lake.read_raw(spark, root).collect()}
    assert docs == {1: (5, "c", 50, 2.0), 2: (4, "a", 40, 2.0)}


class MadeUpApi:
    """Made-up endpoint: one hourly reading per site, and an error for site 3."""

    def __call__(self, url):
        site = int(url.rsplit("/", 1)[1])
        if site == 3:
            return 401, '{"cod": 401}'
        reading = '{"dt": 1756684800, "main": {"aqi": 2}, "components": {"pm2_5": %d.5}}' % site
        return 200, '{"coord": {"lon": 30, "lat": %d}, "list": [%s]}' % (site, reading)


def job_folder_for_test(spark):
    from sensorlake.session import job_folder

    return job_folder(spark, "ingest-test")


def test_daily_batch_run_follows_rules(spark, data_dir):
    from sensorlake.operators.clean import clean_documents

    day = "2025-10-26"
    docs = raw_documents(spark, data_dir).where(F.col("batch_day") == F.lit(day).cast("date"))
    batch = clean_documents(docs).select(F.col("batch_day").cast("string"), *READING_COLUMNS)
    kept, cands, _ = expected_load(_rows(batch), _rows(warehouse_readings(spark, data_dir)), [day])
    out = _rows(stages.daily_batch_run(spark, data_dir, day).select(*READING_COLUMNS))
    check_result(out, kept, cands)


def test_backfill_follows_rules(spark, data_dir):
    from sensorlake.operators.clean import clean_documents
    from sensorlake.plans.operations import pending_days

    days = pending_days(spark, data_dir).select("batch_day").distinct()
    docs = raw_documents(spark, data_dir).join(days, "batch_day", "left_semi")
    batch = clean_documents(docs).select(F.col("batch_day").cast("string"), *READING_COLUMNS)
    kept, cands, _ = expected_load(_rows(batch), _rows(warehouse_readings(spark, data_dir)))
    out = _rows(stages.backfill(spark, data_dir).select(*READING_COLUMNS))
    check_result(out, kept, cands)


def test_folder_readiness(spark, tmp_path):
    import os

    from sensorlake.sources.lake import folder_readiness

    # Made-up lake folders: valid, truncated, empty-list and error documents; valid,
    # empty and corrupt Parquet files; and a day with no file.
    raw = tmp_path / "raw"
    for day, text in (
        ("2025-09-01", '{"coord":{"lon":1,"lat":2},"list":[]}\n'),
        ("2025-09-02", '{"coord":{"lon":1,"lat":2},"list":[{"dt":'),
        ("2025-09-03", '{"cod":401}\n'),
    ):
        os.makedirs(raw / f"batch_day={day}")
        (raw / f"batch_day={day}" / "part-0.json").write_text(text)
    days = spark.createDataFrame([(d,) for d in ("2025-09-01", "2025-09-02", "2025-09-03", "2025-09-04")], "batch_day string")
    got = {r.batch_day: (r.ready, r.reason) for r in folder_readiness(spark, str(raw), days, "json").collect()}
    assert got == {
        "2025-09-01": (True, "ok"),
        "2025-09-02": (False, "unreadable"),
        "2025-09-03": (True, "ok"),
        "2025-09-04": (False, "missing"),
    }
    proc = tmp_path / "processed"
    spark.createDataFrame([(1,)], "x int").coalesce(1).write.parquet(str(proc / "2025-09-01"))
    spark.createDataFrame([], "x int").coalesce(1).write.parquet(str(proc / "2025-09-02"))
    os.makedirs(proc / "2025-09-03")
    (proc / "2025-09-03" / "data_x.parquet").write_bytes(b"PAR1 truncated")
    got = {r.batch_day: (r.ready, r.reason) for r in folder_readiness(spark, str(proc), days, "parquet").collect()}
    assert got["2025-09-01"] == (True, "ok")
    assert got["2025-09-03"] == (False, "unreadable")
    assert got["2025-09-04"] == (False, "missing")
    assert got["2025-09-02"] == (True, "ok")


def test_run_file_reader_reports_unreadable_files(spark, tmp_path):
    import os

    from sensorlake.sources.adopted import read_run_files

    # Made-up folder: one good run file and one truncated file.
    root = tmp_path / "processed"
    spark.createDataFrame([("2025-09-05 01:00:00", 50.0, 30.0)], "ts_local_str string, lat double, lon double").coalesce(1).write.parquet(
        str(tmp_path / "good")
    )
    os.makedirs(root / "2025-09-05")
    good = [f for f in os.listdir(tmp_path / "good") if f.endswith(".parquet")][0]
    (root / "2025-09-05" / "data_20250905T050000.parquet").write_bytes((tmp_path / "good" / good).read_bytes())
    (root / "2025-09-05" / "data_20250906T050000.parquet").write_bytes(b"PAR1 cut short")
    with pytest.raises(ValueError, match="data_20250906T050000"):
        read_run_files(spark, str(root))
    rows = read_run_files(spark, str(root), "data_20250905*.parquet").collect()
    assert [(r.run_tag, r.lat) for r in rows] == [("20250905T050000", 50.0)]


def test_cleaning_a_run_again_replaces_all_it_wrote(spark, data_dir):
    from sensorlake.session import job_folder
    from sensorlake.sources import lake

    root = job_folder(spark, "clean-again")
    days = F.col("batch_day").isin([F.lit(d).cast("date") for d in ("2025-10-26", "2025-10-27")])
    docs = raw_documents(spark, data_dir).where(days)
    later = F.col("batch_day") == F.lit("2025-10-27").cast("date")

    def clean(documents):
        rows = stages.clean(documents, f"{root}/processed", f"{root}/quarantine").collect()
        aside = lake.read_runs(spark, f"{root}/quarantine", stages.quarantine(documents).schema).collect()
        assert sorted(r.doc_id for r in aside) == sorted(r.doc_id for r in stages.quarantine(documents).collect())
        return rows

    first = clean(docs)
    assert {r.batch_day.isoformat() for r in first} == {"2025-10-26", "2025-10-27"}
    # Made up for the test: the second day's documents come back without readings.
    emptied = clean(docs.withColumn("list", F.when(~later, F.col("list"))))
    assert len(emptied) == sum(r.batch_day.isoformat() == "2025-10-26" for r in first)
    assert len(clean(docs)) == len(first)


def test_backfill_log_settles_the_loaded_days(spark, data_dir):
    from sensorlake.plans.operations import pending_loads
    from sensorlake.session import job_folder
    from sensorlake.sources.tables import sites, stage_runs

    root = job_folder(spark, "backfill-log")
    runs, site_rows = stage_runs(spark, data_dir), sites(spark, data_dir)
    docs = raw_documents(spark, data_dir).where(F.month("batch_day") == 11)
    table = stages.warehouse_copy(spark, data_dir, root)
    log = stages.load_pending(docs, site_rows, runs, table, root)
    assert log.schema.names == runs.schema.names
    done = log.where("state = 'success'").select("site_id", "batch_day")
    before = pending_loads(site_rows, runs).select("site_id", "batch_day")
    after = pending_loads(site_rows, runs.unionByName(log)).select("site_id", "batch_day")
    assert before.intersect(done).count() > 0
    assert after.intersect(done).count() == 0
    assert set(before.subtract(done).collect()) == set(after.collect())


def test_load_batch_of_a_new_layer_is_in_few_files(spark, data_dir):
    from sensorlake.session import job_folder

    root = job_folder(spark, "clean-batch")
    docs = raw_documents(spark, data_dir).where(F.col("batch_day") < F.lit("2025-10-01").cast("date"))
    later = raw_documents(spark, data_dir).where(F.col("batch_day") == F.lit("2025-10-27").cast("date"))
    rows = lambda df: sorted(map(repr, df.select("batch_day", "run_tag", *READING_COLUMNS).collect()))
    batch = stages.clean_batch(docs, f"{root}/processed", f"{root}/quarantine")
    assert rows(batch) == rows(stages.prepare(stages.clean_documents(docs)))
    assert len(batch.inputFiles()) < docs.select("batch_day", "run_tag").distinct().count()
    # Earlier runs of the layer belong to the batch as well.
    both = stages.clean_batch(later, f"{root}/processed", f"{root}/quarantine")
    assert rows(both) == rows(stages.prepare(stages.clean_documents(docs.unionByName(later))))


def test_cleaned_rows_are_stored_once_for_a_load(spark, tmp_path):
    from pathlib import Path

    from sensorlake.schemas import RAW_DOCUMENT, READING
    from sensorlake.session import shared_root

    spark.range(3).selectExpr(
        "id as doc_id", "id as site_id", "date'2025-09-01' as batch_day", "concat('run', id) as run_tag", "timestamp'2025-09-02' as landed_at",
        "named_struct('lon', 30D, 'lat', 50D + id) as coord",
        "from_json('[{\"dt\": 1756717200, \"main\": {\"aqi\": 2}}]', '" + RAW_DOCUMENT["list"].dataType.simpleString() + "') as list",
    ).write.parquet(f"{tmp_path}/raw_documents.parquet")
    before = spark.range(1).selectExpr("'2025-08-01' as day_local", "timestamp_ntz'2025-08-01 05:00:00' as ts_local", "1D as lat", "2D as lon")
    kept = before.select(*(F.col(f.name) if f.name in before.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in READING.fields))
    kept.write.parquet(f"{tmp_path}/warehouse_readings.parquet")
    copies = lambda: set(Path(shared_root(spark).removeprefix("file:")).glob("load-*/batch"))
    earlier = copies()
    loaded = stages.end_to_end(spark, str(tmp_path)).select("day_local", "lat").collect()
    assert sorted(map(tuple, loaded)) == [("2025-08-01", 1.0), ("2025-09-01", 50.0), ("2025-09-01", 51.0), ("2025-09-01", 52.0)]
    assert copies() == earlier
