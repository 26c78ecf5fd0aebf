"""Queries over the raw layer: per-element views of the API documents and their checks.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The SQL
constants state the same results over DuckDB views named after the tables; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefuncs import (
    fixed_window_start,
    local_wall_clock,
    wall_clock_day,
    wall_clock_string,
    zoned_window,
)
from sensorlake.operators.clean import (
    aqi_label,
    clean_documents,
    explode_elements,
    flatten,
    null_if_negative,
    null_outside,
    quarantine,
)
from sensorlake.schemas import POLLUTANTS
from sensorlake.sources.tables import raw_documents

# Elements of every document with their 0-based position, as DuckDB states them.
_ELEMENTS_SQL = """
elements AS (
    SELECT d.doc_id, d.batch_day, d.coord, (e.pos - 1)::INTEGER AS pos, e.elt
    FROM raw_documents d,
         LATERAL (SELECT unnest(d.list) AS elt, generate_subscripts(d.list, 1) AS pos) e
)"""

_LOCAL_SQL = "timezone('Europe/Kiev', to_timestamp(elt.dt))"


def element_aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category name of every element's air-quality index."""
    e = explode_elements(raw_documents(spark, data_dir), ["doc_id"])
    return e.select(
        "doc_id",
        "pos",
        F.col("elt.main.aqi").alias("aqi_raw"),
        aqi_label("elt.main.aqi").alias("aqi_category"),
    )


AQI_CATEGORY_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT doc_id, pos, elt.main.aqi AS aqi_raw,
       CASE elt.main.aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
            WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' END AS aqi_category
FROM elements
"""


def element_aqi_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element's index, NULL outside 1..5; no element is dropped."""
    e = explode_elements(raw_documents(spark, data_dir), ["doc_id"])
    return e.select(
        "doc_id",
        "pos",
        F.col("elt.main.aqi").alias("aqi_raw"),
        null_outside("elt.main.aqi").cast("int").alias("aqi"),
    )


AQI_RANGE_GUARD_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT doc_id, pos, elt.main.aqi AS aqi_raw,
       CAST(CASE WHEN elt.main.aqi BETWEEN 1 AND 5 THEN elt.main.aqi END AS INTEGER) AS aqi
FROM elements
"""


def element_null_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element's pollutants with negative values nulled one by one."""
    e = explode_elements(raw_documents(spark, data_dir), ["doc_id"])
    return e.select(
        "doc_id",
        "pos",
        *[null_if_negative(f"elt.components.{src}").alias(dst) for src, dst in POLLUTANTS],
    )


NULL_NEGATIVES_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT doc_id, pos,
       {", ".join(f"CASE WHEN elt.components.{s} >= 0 THEN elt.components.{s} END AS {d}" for s, d in POLLUTANTS)}
FROM elements
"""


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly element with the document's position, fields as in the API."""
    e = explode_elements(raw_documents(spark, data_dir), ["doc_id"])
    return e.select(
        "doc_id",
        "pos",
        F.col("coord.lat").alias("lat"),
        F.col("coord.lon").alias("lon"),
        F.col("elt.dt").alias("dt"),
        F.col("elt.main.aqi").alias("aqi"),
        *[F.col(f"elt.components.{src}").alias(src) for src, _ in POLLUTANTS],
    )


EXPLODE_READINGS_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT doc_id, pos, coord.lat AS lat, coord.lon AS lon, elt.dt AS dt, elt.main.aqi AS aqi,
       {", ".join(f"elt.components.{s} AS {s}" for s, _ in POLLUTANTS)}
FROM elements
"""


def flat_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of positioned documents under warehouse names, values unvalidated."""
    docs = raw_documents(spark, data_dir).where(F.col("coord").isNotNull())
    return flatten(explode_elements(docs, ["doc_id"]), ["doc_id", "pos"])


FLATTEN_READINGS_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT doc_id, pos, coord.lat AS lat, coord.lon AS lon, elt.dt AS dt, elt.main.aqi AS aqi_raw,
       {", ".join(f"elt.components.{s} AS {d}" for s, d in POLLUTANTS)}
FROM elements WHERE coord IS NOT NULL
"""


def instants_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kyiv wall clock, its text and its local day for every distinct reading instant."""
    dts = (
        explode_elements(raw_documents(spark, data_dir))
        .select(F.col("elt.dt").alias("dt"))
        .where(F.col("dt").isNotNull())
        .distinct()
    )
    ts = local_wall_clock("dt")
    return dts.select(
        "dt",
        ts.alias("ts_local"),
        wall_clock_string(ts).alias("ts_local_str"),
        wall_clock_day(ts).alias("day_local"),
    )


LOCAL_TIME_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT DISTINCT elt.dt AS dt, {_LOCAL_SQL} AS ts_local,
       strftime({_LOCAL_SQL}, '%Y-%m-%d %H:%M:%S') AS ts_local_str,
       strftime({_LOCAL_SQL}, '%Y-%m-%d') AS day_local
FROM elements WHERE elt.dt IS NOT NULL
"""

_CLEAN_COLUMNS_SQL = f"""
       strftime({_LOCAL_SQL}, '%Y-%m-%d') AS day_local,
       strftime({_LOCAL_SQL}, '%Y-%m-%d %H:%M:%S') AS ts_local_str,
       {_LOCAL_SQL} AS ts_local,
       coord.lat AS lat, coord.lon AS lon,
       CAST(CASE WHEN elt.main.aqi BETWEEN 1 AND 5 THEN elt.main.aqi END AS INTEGER) AS aqi,
       CASE elt.main.aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
            WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' END AS aqi_category,
       {", ".join(f"CASE WHEN elt.components.{s} >= 0 THEN elt.components.{s} END AS {d}" for s, d in POLLUTANTS)}"""


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings of every batch day, whole-row repeats removed (NULLs equal)."""
    return clean_documents(raw_documents(spark, data_dir), keep=("batch_day",))


DISTINCT_READINGS_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT DISTINCT batch_day, {_CLEAN_COLUMNS_SQL}
FROM elements WHERE coord IS NOT NULL
"""

CLEAN_STAGE_SQL = f"""
WITH elements AS (
    SELECT d.batch_day, d.run_tag, d.coord, unnest(d.list) AS elt
    FROM raw_documents d WHERE d.coord IS NOT NULL
)
SELECT DISTINCT batch_day, run_tag, {_CLEAN_COLUMNS_SQL}
FROM elements
"""


def _batch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_documents(spark, data_dir).select("batch_day").distinct()


def fixed_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request window of each batch day with local midnight at a fixed UTC+3."""
    start = fixed_window_start("batch_day")
    return _batch_days(spark, data_dir).select(
        "batch_day",
        start.alias("window_start"),
        (start + 86399).alias("window_end"),
        F.lit(24).alias("n_hours"),
    )


DAY_WINDOW_FIXED_SQL = """
SELECT DISTINCT batch_day,
       (epoch(batch_day::TIMESTAMP) - 10800)::BIGINT AS window_start,
       (epoch(batch_day::TIMESTAMP) - 10800 + 86399)::BIGINT AS window_end,
       24 AS n_hours
FROM raw_documents
"""


def zoned_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """True Kyiv local-day bounds of each batch day (23, 24 or 25 hours)."""
    start, end = zoned_window("batch_day")
    return _batch_days(spark, data_dir).select(
        "batch_day",
        start.alias("window_start"),
        end.alias("window_end"),
        ((end - start + 1) / 3600).cast("int").alias("n_hours"),
    )


def repeated_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse keys reached by two or more distinct instants (the autumn clock change)."""
    docs = raw_documents(spark, data_dir).where(F.col("coord").isNotNull())
    e = flatten(explode_elements(docs)).where(F.col("dt").isNotNull())
    keyed = e.select(local_wall_clock("dt").alias("ts_local"), "lat", "lon", "dt")
    return (
        keyed.groupBy("ts_local", "lat", "lon")
        .agg(
            F.countDistinct("dt").alias("n_instants"),
            F.min("dt").alias("min_dt"),
            F.max("dt").alias("max_dt"),
            F.count(F.lit(1)).alias("n_elements"),
        )
        .where(F.col("n_instants") >= 2)
    )


REPEATED_HOUR_KEYS_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT {_LOCAL_SQL} AS ts_local, coord.lat AS lat, coord.lon AS lon,
       count(DISTINCT elt.dt) AS n_instants, min(elt.dt) AS min_dt, max(elt.dt) AS max_dt,
       count(*) AS n_elements
FROM elements WHERE coord IS NOT NULL AND elt.dt IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT elt.dt) >= 2
"""

_REPORT_FIELDS = ["aqi"] + [src for src, _ in POLLUTANTS]


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day and field: elements, values already missing, values cleaning nulls.

    Counts are aggregated per day first (map-side partial aggregation), and only the
    small per-day result is unpivoted into one row per field.
    """
    docs = raw_documents(spark, data_dir).where(F.col("coord").isNotNull())
    e = explode_elements(docs, ["batch_day"])
    values = {"aqi": F.col("elt.main.aqi")}
    values.update({src: F.col(f"elt.components.{src}") for src in _REPORT_FIELDS[1:]})
    nulled = {"aqi": ~values["aqi"].between(1, 5)}
    nulled.update({src: values[src] < 0 for src in _REPORT_FIELDS[1:]})
    aggs = [F.count(F.lit(1)).alias("n_elements")]
    for f in _REPORT_FIELDS:
        aggs.append(F.count_if(values[f].isNull()).alias(f"missing_{f}"))
        aggs.append(F.count_if(F.coalesce(nulled[f], F.lit(False))).alias(f"nulled_{f}"))
    per_day = e.groupBy("batch_day").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f"missing_{f}").alias("n_missing"), F.col(f"nulled_{f}").alias("n_nulled"))
                for f in _REPORT_FIELDS
            ]
        )
    )
    return per_day.select("batch_day", "n_elements", stacked.alias("s")).select(
        "batch_day", "s.field", "n_elements", "s.n_missing", "s.n_nulled"
    )


INVALID_VALUE_REPORT_SQL = f"""
WITH {_ELEMENTS_SQL},
vals AS (
    SELECT batch_day, f.field, f.v,
           CASE WHEN f.field = 'aqi' THEN NOT (f.v BETWEEN 1 AND 5) ELSE f.v < 0 END AS bad
    FROM elements,
    LATERAL (SELECT * FROM (VALUES ('aqi', elt.main.aqi::DOUBLE),
        {", ".join(f"('{s}', elt.components.{s})" for s, _ in POLLUTANTS)}) t(field, v)) f
    WHERE coord IS NOT NULL
)
SELECT batch_day, field, count(*) AS n_elements,
       count(*) FILTER (WHERE v IS NULL) AS n_missing,
       count(*) FILTER (WHERE bad) AS n_nulled
FROM vals GROUP BY ALL
"""


def bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw documents that yield no cleaned reading, with the reason, for refetching."""
    return quarantine(raw_documents(spark, data_dir))


QUARANTINE_BAD_DOCUMENTS_SQL = """
SELECT doc_id, site_id, batch_day, run_tag, landed_at,
       CASE WHEN coord IS NULL THEN 'error_document' ELSE 'empty_list' END AS reason
FROM raw_documents
WHERE coord IS NULL OR list IS NULL OR len(list) = 0
"""
