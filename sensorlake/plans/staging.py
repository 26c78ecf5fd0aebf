"""Queries over the processed layer (run files) before it reaches the warehouse.

``staged_readings`` holds typed run files; ``drifted_readings`` holds files of the legacy
exporter with every reading column as text. The load stage reads both through
``union_by_name``; the reports here explain what that load will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.parsing import text_to_double, text_to_int_rounded, text_to_local_timestamp
from sensorlake.operators.conform import conform, repair_time, union_by_name
from sensorlake.operators.dedup import in_small_sorts, one_per_key
from sensorlake.schemas import KEY, POLLUTANT_COLUMNS, READING_COLUMNS, RUN_COLUMNS, SPAN_END, SPAN_START
from sensorlake.sources.tables import drifted_readings, sites, staged_readings, warehouse_readings

STAGED_COLUMNS = RUN_COLUMNS + READING_COLUMNS

# --- SQL fragments stating the load rules over DuckDB views -------------------------

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _int_sql(c: str) -> str:
    v = _num_sql(c)
    return (
        f"CASE WHEN NOT isnan({v}) AND round({v}) BETWEEN -2147483648 AND 2147483647 "
        f"THEN round({v})::INTEGER END"
    )


def _ts_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
        f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
    )


TOLERANT_CAST_SQL = f"""
SELECT batch_day, run_tag, file_path, day_local, ts_local_str, {_ts_sql('ts_local')} AS ts_local,
       {_num_sql('lat')} AS lat, {_num_sql('lon')} AS lon, {_int_sql('aqi')} AS aqi, aqi_category,
       {", ".join(f"{_num_sql(c)} AS {c}" for c in POLLUTANT_COLUMNS)}
FROM drifted_readings
"""

UNION_BY_NAME_SQL = f"""
SELECT batch_day, run_tag, file_path, day_local, ts_local_str, ts_local, lat, lon,
       TRY_CAST(aqi AS INTEGER) AS aqi, aqi_category, {", ".join(POLLUTANT_COLUMNS)}, NULL::VARCHAR AS exporter
FROM staged_readings
UNION ALL
SELECT t.* FROM ({TOLERANT_CAST_SQL.replace("FROM drifted_readings", ", exporter FROM drifted_readings")}) t
"""

WALL_SQL = (
    "CASE WHEN regexp_full_match(ts_local_str, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(ts_local_str, '%Y-%m-%d %H:%M:%S') END"
)

REPAIRED_SQL = f"""
SELECT batch_day, run_tag, file_path,
       coalesce(day_local, strftime(coalesce(ts_local, {WALL_SQL}), '%Y-%m-%d')) AS day_local,
       coalesce(ts_local_str, strftime(ts_local, '%Y-%m-%d %H:%M:%S')) AS ts_local_str,
       coalesce(ts_local, {WALL_SQL}) AS ts_local,
       lat, lon, aqi, aqi_category, {", ".join(POLLUTANT_COLUMNS)}
FROM staged_readings
"""

REPAIR_TIME_SQL = REPAIRED_SQL


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_time(staged_readings(spark, data_dir).select(*STAGED_COLUMNS))


def _repaired_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repaired(spark, data_dir).withColumn("aqi", F.col("aqi").try_cast("int"))


# --- typing and union ------------------------------------------------------------------


def tolerant_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy exporter text converted to warehouse types; unconvertible values are NULL."""
    return conform(drifted_readings(spark, data_dir))


def all_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed and legacy run file as one typed relation, columns matched by name."""
    return union_by_name(
        [staged_readings(spark, data_dir), drifted_readings(spark, data_dir)], extra=("exporter",)
    )


def repaired_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings with missing local-time columns filled from each other."""
    return _repaired(spark, data_dir)


# --- deduplication -----------------------------------------------------------------------


def staged_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repaired staged reading per warehouse key, any survivor (deterministic)."""
    return one_per_key(in_small_sorts(_repaired_int(spark, data_dir)))


def staged_latest_run_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repaired staged reading per key, taken from the key's most recent run."""
    return one_per_key(in_small_sorts(_repaired_int(spark, data_dir)), prefer_greatest=["run_tag"])


# --- checks before a load ----------------------------------------------------------------


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: rows, NULL key parts, repeated keys and keys already stored under a
    local day that this load does not replace. A day with NULL keys or conflicts would be
    rejected."""
    staged = _repaired(spark, data_dir)
    target = warehouse_readings(spark, data_dir)
    return check_keys(staged, target)


def check_keys(staged: DataFrame, target: DataFrame) -> DataFrame:
    """The key report of :func:`key_violations` for any batch and target."""
    null_key = F.col("ts_local").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    per_day = staged.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(null_key).alias("n_null_key")
    )
    keyed = staged.where(~null_key).groupBy("batch_day", *KEY).agg(F.count(F.lit(1)).alias("n"))
    days = staged.select(F.col("batch_day").alias("day_local")).distinct()
    retained_keys = target.join(days, "day_local", "left_anti").select(*KEY).distinct()
    conflicts = keyed.join(retained_keys, KEY, "left_semi").groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("n_conflicts")
    )
    repeated = keyed.groupBy("batch_day").agg(F.count_if(F.col("n") > 1).alias("n_repeated_keys"))
    out = (
        per_day.join(repeated, "batch_day", "left")
        .join(conflicts, "batch_day", "left")
        .select(
            "batch_day",
            "n_rows",
            "n_null_key",
            F.coalesce("n_repeated_keys", F.lit(0)).alias("n_repeated_keys"),
            F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts"),
        )
    )
    return out.withColumn("rejected", (F.col("n_null_key") > 0) | (F.col("n_conflicts") > 0))


KEY_VIOLATIONS_SQL = f"""
WITH s AS ({REPAIRED_SQL}),
k AS (SELECT batch_day, ts_local, lat, lon, count(*) AS n FROM s
      WHERE ts_local IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT ts_local, lat, lon FROM warehouse_readings
      WHERE day_local IS NULL OR day_local NOT IN (SELECT DISTINCT batch_day FROM staged_readings))
SELECT s.batch_day, count(*) AS n_rows,
       count(*) FILTER (WHERE s.ts_local IS NULL OR s.lat IS NULL OR s.lon IS NULL) AS n_null_key,
       coalesce(any_value(rk.n_rep), 0) AS n_repeated_keys,
       coalesce(any_value(ck.n_conf), 0) AS n_conflicts,
       count(*) FILTER (WHERE s.ts_local IS NULL OR s.lat IS NULL OR s.lon IS NULL) > 0
         OR coalesce(any_value(ck.n_conf), 0) > 0 AS rejected
FROM s
LEFT JOIN (SELECT batch_day, count(*) FILTER (WHERE n > 1) AS n_rep FROM k GROUP BY 1) rk USING (batch_day)
LEFT JOIN (SELECT batch_day, count(*) AS n_conf FROM k SEMI JOIN r USING (ts_local, lat, lon) GROUP BY 1) ck USING (batch_day)
GROUP BY s.batch_day
"""

_VERSION = ["aqi", "aqi_category", *POLLUTANT_COLUMNS]


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse keys whose staged rows disagree in value, where the survivor matters."""
    s = _repaired(spark, data_dir).where(
        F.col("ts_local").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return (
        s.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*_VERSION)).alias("n_versions"),
            F.countDistinct("run_tag").alias("n_runs"),
            F.countDistinct("batch_day").alias("n_batch_days"),
        )
        .where(F.col("n_versions") >= 2)
    )


CONFLICTING_DUPLICATES_SQL = f"""
WITH s AS ({REPAIRED_SQL})
SELECT ts_local, lat, lon, count(*) AS n_rows,
       count(DISTINCT ({", ".join(_VERSION)})) AS n_versions,
       count(DISTINCT run_tag) AS n_runs, count(DISTINCT batch_day) AS n_batch_days
FROM s WHERE ts_local IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ({", ".join(_VERSION)})) >= 2
"""

_VALUES = ["aqi", *POLLUTANT_COLUMNS]


def _run_date(tag: str = "run_tag"):
    return F.to_date(F.substring(F.col(tag), 1, 8), "yyyyMMdd")


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much rerun files landing a week or more after their batch day change readings
    relative to the day's first run."""
    s = _repaired(spark, data_dir)
    baseline_tag = s.groupBy("batch_day").agg(F.min("run_tag").alias("run_tag"))
    base = s.join(baseline_tag, ["batch_day", "run_tag"], "left_semi")
    has_key = F.col("ts_local").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    base_keys = base.where(has_key).select("batch_day", *KEY).distinct()
    cols = ["batch_day", *KEY, *_VALUES]
    base_versions = base.select(*[F.col(c).alias(f"b_{c}") for c in cols]).distinct()
    late = s.where(F.datediff(_run_date(), F.col("batch_day").cast("date")) >= 7)
    matched = late.join(base_keys, ["batch_day", *KEY], "left_semi")
    same = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in cols]
    changed = matched.join(base_versions, same, "left_anti")
    counts = (
        late.groupBy("batch_day", "run_tag").agg(F.count(F.lit(1)).alias("n_rows"))
        .join(matched.groupBy("batch_day", "run_tag").agg(F.count(F.lit(1)).alias("n_matched")), ["batch_day", "run_tag"], "left")
        .join(changed.groupBy("batch_day", "run_tag").agg(F.count(F.lit(1)).alias("n_changed")), ["batch_day", "run_tag"], "left")
    )
    n_matched = F.coalesce("n_matched", F.lit(0))
    n_changed = F.coalesce("n_changed", F.lit(0))
    return counts.select(
        "batch_day",
        "run_tag",
        "n_rows",
        n_matched.alias("n_matched"),
        n_changed.alias("n_changed"),
        F.when(n_matched > 0, n_changed / n_matched).alias("changed_share"),
    )


LATE_CORRECTIONS_SQL = f"""
WITH s AS ({REPAIRED_SQL}),
bt AS (SELECT batch_day, min(run_tag) AS base_tag FROM s GROUP BY 1),
base AS (SELECT s.* FROM s JOIN bt ON s.batch_day = bt.batch_day AND s.run_tag = bt.base_tag),
late AS (SELECT * FROM s WHERE strptime(left(run_tag, 8), '%Y%m%d')::DATE - batch_day::DATE >= 7),
m AS (SELECT l.*, EXISTS (SELECT 1 FROM base b WHERE b.batch_day = l.batch_day AND b.ts_local = l.ts_local
                          AND b.lat = l.lat AND b.lon = l.lon) AS matched,
             EXISTS (SELECT 1 FROM base b WHERE b.batch_day = l.batch_day AND b.ts_local = l.ts_local
                          AND b.lat = l.lat AND b.lon = l.lon
                          AND {" AND ".join(f"b.{c} IS NOT DISTINCT FROM l.{c}" for c in _VALUES)}) AS same
      FROM late l)
SELECT batch_day, run_tag, count(*) AS n_rows, count(*) FILTER (WHERE matched) AS n_matched,
       count(*) FILTER (WHERE matched AND NOT same) AS n_changed,
       CASE WHEN count(*) FILTER (WHERE matched) > 0
            THEN (count(*) FILTER (WHERE matched AND NOT same))::DOUBLE / count(*) FILTER (WHERE matched) END AS changed_share
FROM m GROUP BY ALL
"""


def spill_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: rows whose local day is another day because the request window
    assumes UTC+3 all year (winter days spill their first hour into the previous day)."""
    s = _repaired(spark, data_dir)
    spill = F.col("day_local").isNotNull() & (F.col("day_local") != F.col("batch_day"))
    return s.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(spill).alias("n_spill"),
        F.count_if(F.col("day_local").isNull()).alias("n_no_day"),
        F.array_sort(F.collect_set(F.when(spill, F.col("day_local")))).alias("spill_days"),
    )


SPILL_ROWS_REPORT_SQL = f"""
WITH s AS ({REPAIRED_SQL})
SELECT batch_day, count(*) AS n_rows,
       count(*) FILTER (WHERE day_local IS NOT NULL AND day_local <> batch_day) AS n_spill,
       count(*) FILTER (WHERE day_local IS NULL) AS n_no_day,
       coalesce(list_sort(list_distinct(list(day_local) FILTER (WHERE day_local IS NOT NULL AND day_local <> batch_day))), []) AS spill_days
FROM s GROUP BY 1
"""


def run_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every processed run file: rows, positions, lag behind its batch day and whether it
    is the day's latest run."""
    def files(df: DataFrame, source: str) -> DataFrame:
        lat, lon = F.col("lat").cast("string"), F.col("lon").cast("string")
        return df.groupBy("file_path").agg(
            F.lit(source).alias("source"),
            F.min("batch_day").alias("batch_day"),
            F.min("run_tag").alias("run_tag"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(lat, lon).alias("n_positions"),
        )

    inv = files(staged_readings(spark, data_dir), "staged").unionByName(files(drifted_readings(spark, data_dir), "drifted"))
    latest = Window.partitionBy("batch_day")
    return inv.select(
        "source",
        "file_path",
        "batch_day",
        "run_tag",
        "n_rows",
        "n_positions",
        F.datediff(_run_date(), F.col("batch_day").cast("date")).alias("lag_days"),
        (F.col("run_tag") == F.max("run_tag").over(latest)).alias("is_latest"),
    )


RUN_FILE_INVENTORY_SQL = """
WITH f AS (
    SELECT 'staged' AS source, file_path, min(batch_day) AS batch_day, min(run_tag) AS run_tag,
           count(*) AS n_rows, count(DISTINCT (lat::VARCHAR, lon::VARCHAR)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS n_positions
    FROM staged_readings GROUP BY file_path
    UNION ALL
    SELECT 'drifted', file_path, min(batch_day), min(run_tag), count(*),
           count(DISTINCT (lat, lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL)
    FROM drifted_readings GROUP BY file_path
)
SELECT source, file_path, batch_day, run_tag, n_rows, n_positions,
       (strptime(left(run_tag, 8), '%Y%m%d')::DATE - batch_day::DATE)::INTEGER AS lag_days,
       run_tag = max(run_tag) OVER (PARTITION BY batch_day) AS is_latest
FROM f
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legacy file: reading columns empty in every row, and whether an extra column
    was carried."""
    d = drifted_readings(spark, data_dir)
    present = [F.count(F.col(c)).alias(f"n_{c}") for c in READING_COLUMNS]
    per_file = d.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("exporter").alias("n_extra"), *present
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"n_{c}") == 0, F.lit(c)) for c in READING_COLUMNS]), lambda x: x.isNotNull()
    )
    return per_file.select("file_path", "n_rows", missing.alias("missing_columns"), (F.col("n_extra") > 0).alias("has_extra"))


SCHEMA_DRIFT_REPORT_SQL = f"""
SELECT file_path, count(*) AS n_rows,
       list_filter([{", ".join(f"CASE WHEN count({c}) = 0 THEN '{c}' END" for c in READING_COLUMNS)}], lambda x: x IS NOT NULL) AS missing_columns,
       count(exporter) > 0 AS has_extra
FROM drifted_readings GROUP BY file_path
"""

_CAST_COLUMNS = ["lat", "lon", "aqi", "ts_local", *POLLUTANT_COLUMNS]


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the legacy files: values present and values that fail
    conversion to the warehouse type (NaN converts)."""
    d = drifted_readings(spark, data_dir)

    def converted(c: str):
        if c == "aqi":
            return text_to_int_rounded(c)
        if c == "ts_local":
            return text_to_local_timestamp(c)
        return text_to_double(c)

    aggs = []
    for c in _CAST_COLUMNS:
        aggs.append(F.count(c).alias(f"t_{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & converted(c).isNull()).alias(f"f_{c}"))
    totals = d.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"t_{c}").alias("n_text"), F.col(f"f_{c}").alias("n_failed"))
                for c in _CAST_COLUMNS
            ]
        )
    )
    out = totals.select(rows.alias("r")).select("r.*")
    return out.withColumn("failed_share", F.when(F.col("n_text") > 0, F.col("n_failed") / F.col("n_text")))


def _conv_sql(c: str) -> str:
    if c == "aqi":
        return _int_sql(c)
    if c == "ts_local":
        return _ts_sql(c)
    return _num_sql(c)


CAST_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n_text,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({_conv_sql(c)}) IS NULL) AS n_failed,
       CASE WHEN count({c}) > 0 THEN (count(*) FILTER (WHERE {c} IS NOT NULL AND ({_conv_sql(c)}) IS NULL))::DOUBLE / count({c}) END AS failed_share
FROM drifted_readings"""
    for c in _CAST_COLUMNS
)


# --- size and skew of the processed layer ----------------------------------------------


def _one_row_join(df: DataFrame, scalar: DataFrame) -> DataFrame:
    # ``scalar`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    return df.join(F.broadcast(scalar), how="inner", on=F.lit(True))


def position_skew(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k positions with most processed rows and their share of all rows: the hot
    default point shows up first."""
    s = staged_readings(spark, data_dir).select("lat", "lon")
    counts = s.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_rows"))
    total = s.agg(F.count(F.lit(1)).alias("total"))
    top = counts.orderBy(F.desc("n_rows"), F.asc_nulls_first("lat"), F.asc_nulls_first("lon")).limit(k)
    ranked = top.withColumn(
        "skew_rank",
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc_nulls_first("lat"), F.asc_nulls_first("lon"))).cast("int"),
    )
    return _one_row_join(ranked, total).select(
        "skew_rank", "lat", "lon", "n_rows", (F.col("n_rows") / F.col("total")).alias("share")
    )


POSITION_SKEW_SQL = """
WITH c AS (SELECT lat, lon, count(*) AS n_rows FROM staged_readings GROUP BY ALL),
t AS (SELECT count(*) AS total FROM staged_readings)
SELECT (row_number() OVER (ORDER BY n_rows DESC, lat ASC NULLS FIRST, lon ASC NULLS FIRST))::INTEGER AS skew_rank,
       lat, lon, n_rows, n_rows / total AS share
FROM c, t
QUALIFY skew_rank <= 20
"""


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: distinct positions estimated with HyperLogLog++ (1 % relative
    standard error), and the exact row count."""
    s = staged_readings(spark, data_dir)
    pos = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    return s.groupBy("batch_day").agg(
        F.approx_count_distinct(pos, rsd=0.01).alias("n_positions"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_top_positions(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Positions holding at least ``support`` of the rows with a latitude, with counts.

    Counts are combined map-side before the shuffle, so even a position with a third of
    all rows costs one partial count per task; the result is exact.
    """
    s = staged_readings(spark, data_dir).where(F.col("lat").isNotNull()).select("lat", "lon")
    counts = s.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_rows"))
    total = s.agg(F.count(F.lit(1)).alias("total"))
    return _one_row_join(counts, total).where(F.col("n_rows") >= F.lit(support) * F.col("total")).select(
        "lat", "lon", "n_rows"
    )


def processed_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every batch day of the schedule: processed files and rows present for the load."""
    files = (
        staged_readings(spark, data_dir).select("batch_day", "file_path")
        .unionByName(drifted_readings(spark, data_dir).select("batch_day", "file_path"))
        .groupBy("batch_day")
        .agg(F.countDistinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_rows"))
    )
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(SPAN_START).cast("date"), F.lit(SPAN_END).cast("date"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("batch_day"))
    out = days.join(files, "batch_day", "left").select(
        "batch_day", F.coalesce("n_files", F.lit(0)).alias("n_files"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )
    ready = F.col("n_files") > 0
    return out.withColumn("ready", ready).withColumn("reason", F.when(ready, "ok").otherwise("missing"))


PROCESSED_READINESS_SQL = f"""
WITH f AS (SELECT batch_day, count(DISTINCT file_path) AS n_files, count(*) AS n_rows FROM (
             SELECT batch_day, file_path FROM staged_readings UNION ALL SELECT batch_day, file_path FROM drifted_readings)
           GROUP BY 1),
d AS (SELECT strftime(d, '%Y-%m-%d') AS batch_day FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}' + 1, INTERVAL 1 DAY) t(d))
SELECT d.batch_day, coalesce(n_files, 0) AS n_files, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_files, 0) > 0 AS ready, CASE WHEN coalesce(n_files, 0) > 0 THEN 'ok' ELSE 'missing' END AS reason
FROM d LEFT JOIN f USING (batch_day)
"""


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value history of each key across the runs that wrote it: consecutive runs with
    equal values form one segment."""
    s = _repaired(spark, data_dir).where(
        F.col("ts_local").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    # Encode each value as (is NULL, value) so that the least version puts NULLs last and
    # versions compare with NULLs equal.
    enc = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("v")) for c in _VALUES])
    per_run = s.groupBy(*KEY, "run_tag").agg(
        F.min(F.struct(enc.alias("enc"), F.col("aqi"), F.col("pm25_ugm3"))).alias("ver")
    )
    w = Window.partitionBy(*KEY).orderBy("run_tag")
    starts = per_run.withColumn(
        "_new", F.coalesce(F.col("ver.enc") != F.lag("ver.enc").over(w), F.lit(True)).cast("int")
    ).withColumn("_seg", F.sum("_new").over(w))
    segs = starts.groupBy(*KEY, "_seg").agg(
        F.min("run_tag").alias("first_run"),
        F.count(F.lit(1)).alias("n_runs"),
        F.first("ver.aqi").alias("aqi"),
        F.first("ver.pm25_ugm3").alias("pm25_ugm3"),
    )
    ws = Window.partitionBy(*KEY).orderBy("first_run")
    return segs.select(
        *KEY,
        "first_run",
        F.lead("first_run").over(ws).alias("next_run"),
        "n_runs",
        "aqi",
        "pm25_ugm3",
    )


def sites_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled monitoring points with no reading in the processed layer or the warehouse."""
    seen = (
        staged_readings(spark, data_dir).select("lat", "lon")
        .unionByName(warehouse_readings(spark, data_dir).select("lat", "lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
    )
    s = sites(spark, data_dir).where(F.col("enabled"))
    return s.join(seen, ["lat", "lon"], "left_anti").select(
        "site_id", "lat", "lon", F.regexp_replace("label", r"^\s+|\s+$", "").alias("label"), "active_from"
    )


SITES_WITHOUT_DATA_SQL = """
SELECT site_id, lat, lon, trim(label) AS label, active_from FROM sites
WHERE enabled AND (lat, lon) NOT IN (
    SELECT (lat, lon) FROM staged_readings WHERE lat IS NOT NULL AND lon IS NOT NULL
    UNION SELECT (lat, lon) FROM warehouse_readings)
"""


def warehouse_reload_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse keys whose stored values differ from the latest processed run of that
    key (NULLs equal), with the run that would correct them: the days to reload."""
    latest = one_per_key(in_small_sorts(_repaired_int(spark, data_dir)), prefer_greatest=["run_tag"]).where(
        F.col("ts_local").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    w = warehouse_readings(spark, data_dir).select(*KEY, "day_local", *[F.col(c).alias(f"w_{c}") for c in _VALUES])
    joined = w.join(latest.select(*KEY, "batch_day", "run_tag", *_VALUES), KEY)
    same = None
    for c in _VALUES:
        eq = F.col(f"w_{c}").eqNullSafe(F.col(c).cast(w.schema[f"w_{c}"].dataType))
        same = eq if same is None else same & eq
    diff = joined.where(~same)
    n_changed = sum(
        (~F.col(f"w_{c}").eqNullSafe(F.col(c).cast(w.schema[f"w_{c}"].dataType))).cast("int") for c in _VALUES
    )
    return diff.select(*KEY, "day_local", "batch_day", "run_tag", n_changed.alias("n_changed_values"))


# Spark orders struct fields with NULL first; the same tie-break spelled out for DuckDB.
_NULLS_FIRST_TIE_BREAK = ", ".join(
    f"{c} IS NOT NULL, {c}"
    for c in ["batch_day", "file_path", "day_local", "ts_local_str", "aqi", "aqi_category", *POLLUTANT_COLUMNS]
)

WAREHOUSE_RELOAD_CANDIDATES_SQL = f"""
WITH s AS ({REPAIRED_SQL}),
one AS (
  SELECT ts_local, lat, lon,
         arg_max(struct_pack(bd := batch_day, rt := run_tag, {", ".join(f"{c} := {c}" for c in _VALUES)}),
                 (run_tag, {_NULLS_FIRST_TIE_BREAK})) AS r
  FROM s WHERE ts_local IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
SELECT w.ts_local, w.lat, w.lon, w.day_local, o.r.bd AS batch_day, o.r.rt AS run_tag,
       ({" + ".join(f"(w.{c} IS DISTINCT FROM o.r.{c})::INTEGER" for c in _VALUES)}) AS n_changed_values
FROM warehouse_readings w JOIN one o USING (ts_local, lat, lon)
WHERE ({" OR ".join(f"w.{c} IS DISTINCT FROM o.r.{c}" for c in _VALUES)})
"""
