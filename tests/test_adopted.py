"""Lakes written by single daily runs: columns and types that differ by file, and raw JSON files."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.plans.adopt import clean_day_files
from sensorlake.sources.adopted import read_day_files, read_run_files


def write(root, day: str, run: str, **columns) -> None:
    os.makedirs(f"{root}/processed/{day}", exist_ok=True)
    pq.write_table(pa.table(columns), f"{root}/processed/{day}/data_{run}.parquet")


def test_files_of_any_columns_and_types_are_one_relation(spark, tmp_path):
    # The types change back and forth, within a day too.
    write(tmp_path, "2025-09-01", "a", lat=[1.0, 1.0], lon=[2.0, 2.0], aqi=[3, 3])
    write(tmp_path, "2025-09-01", "b", lat=["1,5", "1.5"], lon=["2", None], aqi=["4.0", "x"], exporter=["old", "old"])
    write(tmp_path, "2025-09-02", "a", lat=[1.0], lon=[2.0], pm25_ugm3=[7.5])
    write(tmp_path, "2025-09-03", "a", lat=["3"], lon=["4"])
    write(tmp_path, "2025-09-04", "a", lat=[5.0], lon=[6.0], other=[True])
    found = read_run_files(spark, str(tmp_path))
    rows = sorted((tuple(r) for r in found.select("batch_day", "run_tag", "lat", "lon", "aqi", "pm25_ugm3", "exporter").collect()), key=str)
    assert rows == sorted([
        ("2025-09-01", "a", 1.0, 2.0, 3, None, None), ("2025-09-01", "a", 1.0, 2.0, 3, None, None),
        ("2025-09-01", "b", None, 2.0, 4, None, "old"), ("2025-09-01", "b", 1.5, None, None, None, "old"),
        ("2025-09-02", "a", 1.0, 2.0, None, 7.5, None), ("2025-09-03", "a", 3.0, 4.0, None, None, None),
        ("2025-09-04", "a", 5.0, 6.0, None, None, None),
    ], key=str)
    assert {r.file_path for r in found.where("batch_day = '2025-09-02'").collect()} == {"processed/2025-09-02/data_a.parquet"}


def test_broken_run_files_are_named(spark, tmp_path):
    write(tmp_path, "2025-09-01", "a", lat=[1.0])
    (tmp_path / "processed/2025-09-01/data_b.parquet").write_bytes(b"PAR1 cut off")
    with pytest.raises(ValueError, match="2025-09-01/data_b.parquet"):
        read_run_files(spark, str(tmp_path))


def test_an_empty_lake_has_no_rows(spark, tmp_path):
    assert read_run_files(spark, str(tmp_path)).count() == 0


def test_finding_columns_reads_footers_only(spark, tmp_path):
    """A file whose data pages are gone still tells its columns."""
    write(tmp_path, "2025-09-01", "a", lat=[float(i) for i in range(50_000)])
    path = tmp_path / "processed/2025-09-01/data_a.parquet"
    data = path.read_bytes()
    size = int.from_bytes(data[-8:-4], "little") + 8
    path.write_bytes(b"\0" * (len(data) - size) + data[-size:])
    assert read_run_files(spark, str(tmp_path)).schema["lat"].dataType.simpleString() == "double"


def test_day_files_are_cleaned_where_they_lie(spark, tmp_path):
    # Made-up answers of the API.
    hour = {"dt": 1756674000, "main": {"aqi": 2.0}, "components": {"pm2_5": 4.5, "co": -1}, "more": "x"}
    files = {
        "7/raw/2025-09-01": json.dumps({"coord": {"lat": 50, "lon": 30.5}, "list": [hour, hour]}, indent=2),
        "7/raw/2025-09-02": '{"coord": {"lat": 50, "lon": 30.5}, "list": [',
        "8/raw/2025-09-01": '{"cod": 401}',
        "8/raw/2025-09-03": '{"coord": {"lat": 1, "lon": 2, "lon": 3}, "list": [{"dt": 0}]}',
    }
    for folder, text in files.items():
        os.makedirs(tmp_path / "in" / folder)
        (tmp_path / "in" / folder / "response.json").write_text(text)
    found = clean_day_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    rows = {(r.lake, str(r.batch_day), r.ts_local_str, r.lat, r.lon, r.aqi, r.aqi_category, r.pm25_ugm3, r.co_ugm3) for r in found}
    assert len(found) == 2 and rows == {
        ("7", "2025-09-01", "2025-09-01 00:00:00", 50.0, 30.5, 2, "Fair", 4.5, None),
        ("8", "2025-09-03", "1970-01-01 03:00:00", 1.0, 3.0, None, None, None, None),
    }
    bad = {(r.lake, str(r.batch_day), r.reason) for r in spark.read.parquet(str(tmp_path / "out/unreadable")).collect()}
    assert bad == {("7", "2025-09-02", "not_json"), ("8", "2025-09-01", "no_coord")}
    assert read_day_files(spark, str(tmp_path / "in")).count() == 4
