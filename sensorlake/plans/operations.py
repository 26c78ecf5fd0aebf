"""Operational queries: API call outcomes, readiness of the raw layer, the run log and
the request table of the daily ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.parsing import is_complete_json
from sensorlake.functions.timefuncs import fixed_window_start
from sensorlake.operators.responses import response_elements
from sensorlake.schemas import POLLUTANT_FIELDS, SPAN_END, SPAN_START
from sensorlake.session import repeated_names_allowed
from sensorlake.sources.tables import api_responses, sites, stage_runs

DEFAULT_BASE_URL = "https://api.example.invalid/data/2.5/air_pollution/history"


# --- API responses -------------------------------------------------------------------------


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """API call outcomes per batch day and HTTP status ('timeout' when there was none)."""
    r = api_responses(spark, data_dir)
    status = F.coalesce(F.col("status").cast("string"), F.lit("timeout"))
    with repeated_names_allowed(spark):
        r = r.withColumn("complete", is_complete_json("body"))
    return r.groupBy("batch_day", status.alias("status")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.countDistinct("site_id").alias("n_sites"),
        F.count_if(~F.col("complete")).alias("n_unreadable"),
    )


API_ERROR_SUMMARY_SQL = """
SELECT batch_day, coalesce(status::VARCHAR, 'timeout') AS status, count(*) AS n_responses,
       count(DISTINCT site_id) AS n_sites,
       count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) AS n_unreadable
FROM api_responses GROUP BY ALL
"""


def raw_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each site and batch day has a readable raw document, as the clean stage's
    wait decides: any complete JSON value counts, error objects included."""
    r = api_responses(spark, data_dir)
    with repeated_names_allowed(spark):
        r = r.withColumn("complete", is_complete_json("body"))
    per = r.groupBy("site_id", "batch_day").agg(F.count("body").alias("n_bodies"), F.max(F.col("complete").cast("int")).alias("ok"))
    ready = F.col("ok") == 1
    return per.select(
        "site_id",
        "batch_day",
        "n_bodies",
        ready.alias("ready"),
        F.when(ready, "ok").when(F.col("n_bodies") > 0, "unreadable").otherwise("missing").alias("reason"),
    )


RAW_READINESS_SQL = """
SELECT site_id, batch_day, count(body) AS n_bodies,
       coalesce(bool_or(json_valid(body)), false) AS ready,
       CASE WHEN coalesce(bool_or(json_valid(body)), false) THEN 'ok'
            WHEN count(body) > 0 THEN 'unreadable' ELSE 'missing' END AS reason
FROM api_responses GROUP BY ALL
"""


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request run: attempts, timeouts, whether and when a call succeeded, last status."""
    r = api_responses(spark, data_dir)
    ok = F.col("status") == 200
    return r.groupBy("site_id", "batch_day", "run_tag").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"),
        F.min(F.when(ok, F.col("attempt"))).alias("first_success_attempt"),
        F.count_if(F.col("status").isNull()).alias("n_timeouts"),
        F.max(F.struct("attempt", "response_id", "status")).getField("status").alias("last_status"),
    )


RETRY_REPORT_SQL = """
SELECT site_id, batch_day, run_tag, count(*) AS n_attempts, coalesce(bool_or(status = 200), false) AS succeeded,
       min(attempt) FILTER (WHERE status = 200) AS first_success_attempt,
       count(*) FILTER (WHERE status IS NULL) AS n_timeouts,
       arg_max(status, (attempt, response_id)) AS last_status
FROM api_responses GROUP BY ALL
"""

def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly elements of every readable response body, values as written."""
    return response_elements(api_responses(spark, data_dir))


PARSE_RESPONSES_SQL = f"""
WITH ok AS (
  SELECT response_id, body FROM api_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.coord') = 'OBJECT'
    AND json_type(body, '$.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(body, '$.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(body, '$.list') = 'ARRAY'),
e AS (SELECT response_id, (body->>'$.coord.lat')::DOUBLE AS lat, (body->>'$.coord.lon')::DOUBLE AS lon,
             unnest(json_extract(body, '$.list[*]')) AS e FROM ok)
SELECT response_id, lat, lon, TRY_CAST(e->>'$.dt' AS BIGINT) AS dt, TRY_CAST(e->>'$.main.aqi' AS BIGINT) AS aqi,
       {", ".join(f"TRY_CAST(e->>'$.components.{p}' AS DOUBLE) AS {p}" for p in POLLUTANT_FIELDS)}
FROM e
"""


# --- run log -----------------------------------------------------------------------------


def _schedule_days(site_rows: DataFrame) -> DataFrame:
    """Every (site, day) of each enabled site's active window within the schedule."""
    lo = F.greatest(F.col("active_from"), F.lit(SPAN_START).cast("date"))
    hi = F.least(F.coalesce(F.col("active_to"), F.lit(SPAN_END).cast("date")), F.lit(SPAN_END).cast("date"))
    return site_rows.where(F.col("enabled") & (lo <= hi)).select(
        "*", F.explode(F.sequence(lo, hi)).alias("batch_day")
    )


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site and batch-day pairs that still need a successful load."""
    return pending_loads(sites(spark, data_dir), stage_runs(spark, data_dir))


def pending_loads(site_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Scheduled site and batch-day pairs without a successful load in the run log."""
    candidates = _schedule_days(site_rows).select("site_id", "batch_day")
    loads = runs.where(F.col("stage") == "load")
    done = loads.where(F.col("state") == "success").select("site_id", "batch_day")
    history = loads.groupBy("site_id", "batch_day").agg(
        F.max(F.struct("started_at", "run_id", "state")).getField("state").alias("last_state"),
        F.count(F.lit(1)).alias("n_load_tries"),
    )
    pending = candidates.join(done, ["site_id", "batch_day"], "left_anti")
    return pending.join(history, ["site_id", "batch_day"], "left").select(
        "site_id", "batch_day", "last_state", F.coalesce("n_load_tries", F.lit(0)).alias("n_load_tries")
    )


PENDING_DAYS_SQL = f"""
WITH c AS (
  SELECT site_id, unnest(generate_series(greatest(active_from, DATE '{SPAN_START}'),
                                         least(coalesce(active_to, DATE '{SPAN_END}'), DATE '{SPAN_END}'),
                                         INTERVAL 1 DAY))::DATE AS batch_day
  FROM sites WHERE enabled AND greatest(active_from, DATE '{SPAN_START}') <= least(coalesce(active_to, DATE '{SPAN_END}'), DATE '{SPAN_END}')),
l AS (SELECT site_id, batch_day, arg_max(state, (started_at, run_id)) AS last_state, count(*) AS n_load_tries,
             bool_or(state = 'success') AS done
      FROM stage_runs WHERE stage = 'load' GROUP BY ALL)
SELECT c.site_id, c.batch_day, l.last_state, coalesce(l.n_load_tries, 0) AS n_load_tries
FROM c LEFT JOIN l USING (site_id, batch_day) WHERE NOT coalesce(l.done, false)
"""


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tries, outcomes and run times per stage and batch day."""
    r = stage_runs(spark, data_dir)
    secs = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    return r.groupBy("stage", "batch_day").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("state") == "success").alias("n_success"),
        F.count_if(F.col("state") == "failed").alias("n_failed"),
        F.count_if(F.col("state") == "running").alias("n_running"),
        F.countDistinct("site_id").alias("n_sites"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"),
    )


RUN_DURATIONS_SQL = """
SELECT stage, batch_day, count(*) AS n_runs, count(*) FILTER (WHERE state = 'success') AS n_success,
       count(*) FILTER (WHERE state = 'failed') AS n_failed, count(*) FILTER (WHERE state = 'running') AS n_running,
       count(DISTINCT site_id) AS n_sites,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS mean_seconds,
       max((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM stage_runs GROUP BY ALL
"""


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs left running with no later try: the ones a restart has to pick up."""
    r = stage_runs(spark, data_dir)
    last_try = F.max("try_number").over(Window.partitionBy("site_id", "batch_day", "stage"))
    return (
        r.withColumn("_last", last_try)
        .where((F.col("state") == "running") & F.col("ended_at").isNull() & (F.col("try_number") >= F.col("_last")))
        .select("run_id", "site_id", "batch_day", "stage", "try_number", "started_at")
    )


STUCK_RUNS_SQL = """
SELECT run_id, site_id, batch_day, stage, try_number, started_at FROM stage_runs r
WHERE state = 'running' AND ended_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM stage_runs o WHERE o.site_id = r.site_id AND o.batch_day = r.batch_day
                  AND o.stage = r.stage AND o.try_number > r.try_number)
"""


# --- requests ------------------------------------------------------------------------------


def decimal_text(x: Column) -> Column:
    """A double as short decimal text: whole numbers without a fraction ('30'), others in
    the shortest form that reads back as the same double, with exponents written out."""
    plain = x.cast("string")
    sign, whole_digit, rest, power = (F.regexp_extract(plain, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits, power = F.concat(whole_digit, F.regexp_replace(rest, "^0$", "")), power.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(sign, digits.substr(F.lit(1), power + 1), F.lit("."), digits.substr(power + 2, F.length(digits)))
    expanded = F.when(power < 0, small).otherwise(large)
    whole = (x == F.floor(x)) & (F.abs(x) < 1e15)
    return F.when(whole, x.cast("bigint").cast("string")).when(plain.contains("E"), expanded).otherwise(plain)


def request_table(site_rows: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One history request per enabled site and active batch day; no access key appears
    here, it is added by the transport at call time."""
    days = _schedule_days(site_rows)
    start = fixed_window_start("batch_day")
    end = start + 86399
    url = F.concat(
        F.lit(base_url),
        F.lit("?lat="), decimal_text(F.col("lat")),
        F.lit("&lon="), decimal_text(F.col("lon")),
        F.lit("&start="), start.cast("string"),
        F.lit("&end="), end.cast("string"),
    )
    return days.select(
        "site_id", "batch_day", "lat", "lon", start.alias("window_start"), end.alias("window_end"), url.alias("url")
    )


def build_requests(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """History-API requests for every enabled site and active batch day."""
    return request_table(sites(spark, data_dir), base_url)


BUILD_REQUESTS_SQL = f"""
WITH c AS (
  SELECT site_id, lat, lon, unnest(generate_series(greatest(active_from, DATE '{SPAN_START}'),
                                         least(coalesce(active_to, DATE '{SPAN_END}'), DATE '{SPAN_END}'),
                                         INTERVAL 1 DAY))::DATE AS batch_day
  FROM sites WHERE enabled AND greatest(active_from, DATE '{SPAN_START}') <= least(coalesce(active_to, DATE '{SPAN_END}'), DATE '{SPAN_END}'))
SELECT site_id, batch_day, lat, lon, (epoch(batch_day::TIMESTAMP) - 10800)::BIGINT AS window_start,
       (epoch(batch_day::TIMESTAMP) - 10800 + 86399)::BIGINT AS window_end,
       '{DEFAULT_BASE_URL}' || '?lat=' || CASE WHEN lat = floor(lat) THEN lat::BIGINT::VARCHAR ELSE lat::VARCHAR END
         || '&lon=' || CASE WHEN lon = floor(lon) THEN lon::BIGINT::VARCHAR ELSE lon::VARCHAR END
         || '&start=' || ((epoch(batch_day::TIMESTAMP) - 10800)::BIGINT)::VARCHAR
         || '&end=' || ((epoch(batch_day::TIMESTAMP) - 10800 + 86399)::BIGINT)::VARCHAR AS url
FROM c
"""


def site_load_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled site and month of its schedule: scheduled days, days with a successful
    load in the run log, and their share (the site's delivery reliability)."""
    days = _schedule_days(sites(spark, data_dir)).select("site_id", "batch_day")
    loaded = (
        stage_runs(spark, data_dir)
        .where((F.col("stage") == "load") & (F.col("state") == "success"))
        .select("site_id", "batch_day")
        .distinct()
        .withColumn("ok", F.lit(1))
    )
    per = days.join(loaded, ["site_id", "batch_day"], "left").groupBy(
        "site_id", F.date_format("batch_day", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_scheduled"), F.count("ok").alias("n_loaded"))
    return per.withColumn("uptime", F.col("n_loaded") / F.col("n_scheduled"))


SITE_LOAD_UPTIME_SQL = f"""
WITH c AS (
  SELECT site_id, unnest(generate_series(greatest(active_from, DATE '{SPAN_START}'),
                                         least(coalesce(active_to, DATE '{SPAN_END}'), DATE '{SPAN_END}'),
                                         INTERVAL 1 DAY))::DATE AS batch_day
  FROM sites WHERE enabled AND greatest(active_from, DATE '{SPAN_START}') <= least(coalesce(active_to, DATE '{SPAN_END}'), DATE '{SPAN_END}')),
l AS (SELECT DISTINCT site_id, batch_day FROM stage_runs WHERE stage = 'load' AND state = 'success')
SELECT c.site_id, strftime(c.batch_day, '%Y-%m') AS month, count(*) AS n_scheduled,
       count(l.site_id) AS n_loaded, count(l.site_id) / count(*) AS uptime
FROM c LEFT JOIN l USING (site_id, batch_day) GROUP BY ALL
"""
