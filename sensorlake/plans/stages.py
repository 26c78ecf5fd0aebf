"""The pipeline's stages as Spark jobs over many sites and days at once.

* ingest: land one raw document per site and batch day from recorded API responses;
* clean: raw documents → validated local-time readings → processed layer;
* load: processed run files → repaired, typed, deduplicated → replace warehouse days.

The ``(spark, data_dir)`` functions run a stage against the given tables: anything they
write (processed files, quarantine, decisions, a copy of the warehouse to load into) goes
to a new folder under the session's shared folder, so the inputs are never modified.
The returned DataFrame reads back what was written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parsing import is_complete_json
from sensorlake.functions.timefuncs import fixed_window_start
from sensorlake.operators.clean import clean_documents, quarantine
from sensorlake.operators.conform import conform, repair_time, union_by_name
from sensorlake.operators.dedup import one_per_key
from sensorlake.operators.load import LoadResult, load_batch, stored, upsert_batch
from sensorlake.operators.responses import response_quarantine
from sensorlake.plans.operations import pending_loads
from sensorlake.schemas import PROCESSED, RAW_TABLE, READING_COLUMNS
from sensorlake.session import job_folder, repeated_names_allowed
from sensorlake.sources import lake, warehouse
from sensorlake.sources.api import Transport, as_responses, fetch
from sensorlake.sources.tables import (
    api_responses,
    drifted_readings,
    raw_documents,
    sites,
    staged_readings,
    stage_runs,
    warehouse_readings,
)

# --- building blocks ---------------------------------------------------------------------


def clean(docs: DataFrame, processed_root: str, quarantine_root: str) -> DataFrame:
    """Clean raw documents into the processed layer and set aside documents without a
    position or readings. Returns the written processed rows as read back.

    Cleaning a run again replaces what it wrote before in both places, also where it has
    nothing to write any more."""
    _write_cleaned(docs, clean_documents(docs), processed_root, quarantine_root)
    return lake.read_processed(docs.sparkSession, processed_root)


def _write_cleaned(docs: DataFrame, rows: DataFrame, processed_root: str, quarantine_root: str) -> None:
    runs = docs.select("batch_day", "run_tag")
    lake.write_runs(quarantine(docs), quarantine_root, runs)
    lake.write_processed(rows, processed_root, runs)


def clean_batch(docs: DataFrame, processed_root: str, quarantine_root: str) -> DataFrame:
    """Clean raw documents like :func:`clean`, and return the rows of the processed layer as a load batch.

    The layer has files for each run, and opening thousands of small files takes far longer than
    reading their rows. The batch is therefore also kept by itself, in few files, so that a load need
    not store it again. The cleaned rows are all that a new layer holds; one with earlier runs is read
    back."""
    spark = docs.sparkSession
    new = not lake.path_exists(spark, processed_root)
    rows = stored(prepare(clean_documents(docs)), job_folder(spark, "cleaned"))
    _write_cleaned(docs, rows, processed_root, quarantine_root)
    return rows if new else stored(prepare(lake.read_processed(spark, processed_root)), job_folder(spark, "layer"))


def prepare(staged: DataFrame) -> DataFrame:
    """Processed rows to a load batch: typed, time-repaired, ``batch_day`` as text."""
    typed = conform(staged)
    return repair_time(typed).withColumn("batch_day", F.col("batch_day").cast("string"))


def warehouse_copy(spark: SparkSession, data_dir: str, root: str) -> str:
    """A new warehouse table under ``root`` holding the current ``warehouse_readings``."""
    table = f"air_quality_{uuid.uuid4().hex[:10]}"
    warehouse.ensure_table(spark, table, f"{root}/warehouse")
    warehouse.copy_into(spark, table, warehouse_readings(spark, data_dir))
    return table


def _load(spark: SparkSession, data_dir: str, batch: DataFrame, name: str, days: DataFrame | None = None) -> LoadResult:
    root = job_folder(spark, name)
    table = warehouse_copy(spark, data_dir, root)
    return load_batch(spark, batch, table, days)


def _days(spark: SparkSession, *days: str) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "batch_day string")


# --- clean stage ---------------------------------------------------------------------------


def clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw document cleaned into the processed layer (ZSTD Parquet by batch day and
    run tag), read back."""
    root = job_folder(spark, "clean")
    out = clean(raw_documents(spark, data_dir), f"{root}/processed", f"{root}/quarantine")
    return out.select(*[f.name for f in PROCESSED.fields])


def processed_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings written twice with the same run tags (the second write replaces
    the first) and read back with batch day and run tag from the folders."""
    root = job_folder(spark, "processed")
    rows = clean_documents(raw_documents(spark, data_dir))
    lake.write_processed(rows, root)
    lake.write_processed(rows, root)
    return lake.read_processed(spark, root).select(*[f.name for f in PROCESSED.fields])


def raw_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw documents written as line-delimited JSON per batch day, twice, and read back
    with the declared schema."""
    root = job_folder(spark, "raw")
    docs = raw_documents(spark, data_dir).select(*[f.name for f in RAW_TABLE.fields])
    lake.write_raw(docs, root)
    lake.write_raw(docs, root)
    return lake.read_raw(spark, root)


# --- load stage ----------------------------------------------------------------------------


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All typed and legacy run files loaded into a copy of the warehouse: their batch
    days replaced unless rejected. Returns the whole table afterwards."""
    frames = [staged_readings(spark, data_dir), drifted_readings(spark, data_dir)]
    batch = repair_time(union_by_name(frames)).withColumn("batch_day", F.col("batch_day").cast("string"))
    result = _load(spark, data_dir, batch, "load")
    return warehouse.read_table(spark, result.table)


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw document cleaned into the processed layer, then loaded into a copy of
    the warehouse replacing the batch days it covers."""
    root = job_folder(spark, "end-to-end")
    batch = clean_batch(raw_documents(spark, data_dir), f"{root}/processed", f"{root}/quarantine")
    table = warehouse_copy(spark, data_dir, root)
    result = load_batch(spark, batch, table, is_stored=True)
    return warehouse.read_table(spark, result.table)


def daily_batch_run(spark: SparkSession, data_dir: str, day: str = "2025-10-26") -> DataFrame:
    """The scheduled daily run for one batch day: clean its raw documents, write its
    processed files and replace that day in (a copy of) the warehouse."""
    root = job_folder(spark, f"daily-{day}")
    docs = raw_documents(spark, data_dir).where(F.col("batch_day") == F.lit(day).cast("date"))
    clean(docs, f"{root}/processed", f"{root}/quarantine")
    processed = lake.read_processed(spark, f"{root}/processed", [day])
    table = warehouse_copy(spark, data_dir, root)
    result = load_batch(spark, prepare(processed), table, _days(spark, day))
    result.decisions.write.mode("overwrite").parquet(f"{root}/decisions")
    return warehouse.read_table(spark, result.table)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending batch day (from the run log) cleaned and loaded in one job; a run-log
    row is recorded per processed site and day."""
    root = job_folder(spark, "backfill")
    table = warehouse_copy(spark, data_dir, root)
    load_pending(raw_documents(spark, data_dir), sites(spark, data_dir), stage_runs(spark, data_dir), table, root)
    return warehouse.read_table(spark, table)


def load_pending(docs: DataFrame, site_rows: DataFrame, runs: DataFrame, table: str, root: str) -> DataFrame:
    """Clean and load the documents of every batch day that ``runs`` leaves pending.

    Returns what happened to each pending site and day whose documents gave readings, with the
    columns of the run log, as written under ``root``. Added to ``runs``, it keeps the next call
    from repeating the successful days. ``rows_out`` counts the elements of the pair's documents.
    """
    spark = docs.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    pending = pending_loads(site_rows, runs).select("batch_day", "site_id", "n_load_tries")
    docs = docs.join(pending.select("batch_day").distinct(), "batch_day", "left_semi")
    batch = clean_batch(docs, f"{root}/processed", f"{root}/quarantine")
    result = load_batch(spark, batch, table, is_stored=True)
    usable = docs.where(F.col("coord").isNotNull() & (F.size("list") > 0))
    pairs = usable.groupBy("site_id", "batch_day").agg(F.sum(F.size("list")).alias("n"))
    decisions = result.decisions.select(F.col("batch_day").cast("date").alias("batch_day"), "accepted")
    tag = F.lit(started.strftime("%Y%m%dT%H%M%S"))
    log = pairs.join(decisions, "batch_day").join(pending, ["site_id", "batch_day"]).select(
        F.xxhash64("site_id", "batch_day", tag).alias("run_id"),
        "site_id",
        "batch_day",
        F.lit("load").alias("stage"),
        (F.coalesce("n_load_tries", F.lit(0)) + 1).cast("int").alias("try_number"),
        F.when(F.col("accepted"), "success").otherwise("failed").alias("state"),
        tag.alias("run_tag"),
        F.lit(started).alias("started_at"),
        F.current_timestamp().alias("ended_at"),
        F.when(F.col("accepted"), F.col("n")).otherwise(0).cast("long").alias("rows_out"),
    )
    log.write.mode("append").parquet(f"{root}/run_log")
    return spark.read.schema(log.schema).parquet(f"{root}/run_log")


def backfill_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a backfill leaves to the next one: every site and day still pending, and why.

    A day is ``rejected`` if its readings would break the warehouse's key, and has ``no_readings``
    if the site's documents gave none."""
    root = job_folder(spark, "backfill")
    table = warehouse_copy(spark, data_dir, root)
    site_rows, runs = sites(spark, data_dir), stage_runs(spark, data_dir)
    log = load_pending(raw_documents(spark, data_dir), site_rows, runs, table, root)
    failed = log.where("state = 'failed'").select("site_id", "batch_day", F.lit("rejected").alias("reason"))
    left = pending_loads(site_rows, runs.unionByName(log)).join(failed, ["site_id", "batch_day"], "left")
    return left.withColumn("reason", F.coalesce("reason", F.lit("no_readings")))


def _staged_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    s = staged_readings(spark, data_dir).where(F.col("batch_day") == day)
    return repair_time(conform(s)).withColumn("batch_day", F.col("batch_day").cast("string"))


def replace_day(spark: SparkSession, data_dir: str, day: str = "2025-10-27") -> DataFrame:
    """One local day of (a copy of) the warehouse replaced with that batch day's staged
    rows, deduplicated by key, if the whole batch passes the key checks."""
    result = _load(spark, data_dir, _staged_day(spark, data_dir, day), "replace-day", _days(spark, day))
    return warehouse.read_table(spark, result.table)


def replace_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A day replaced twice with the same batch, then another day replaced with an empty
    batch: the first two equal one replacement, the last clears its day."""
    root = job_folder(spark, "replace-day-rerun")
    table = warehouse_copy(spark, data_dir, root)
    batch = _staged_day(spark, data_dir, "2025-10-27")
    load_batch(spark, batch, table, _days(spark, "2025-10-27"))
    load_batch(spark, batch, table, _days(spark, "2025-10-27"))
    load_batch(spark, batch.limit(0), table, _days(spark, "2025-09-15"))
    return warehouse.read_table(spark, table)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest staged reading of every key merged into (a copy of) the warehouse by
    key, without deleting whole days."""
    root = job_folder(spark, "upsert")
    table = warehouse_copy(spark, data_dir, root)
    s = repair_time(conform(staged_readings(spark, data_dir)))
    latest = one_per_key(s, prefer_greatest=["run_tag"])
    skipped = upsert_batch(spark, latest.select(*READING_COLUMNS), table)
    skipped.write.mode("overwrite").parquet(f"{root}/skipped")
    return warehouse.read_table(spark, table)


def restore_warehouse_version(spark: SparkSession, data_dir: str, bad_month: str = "2026-02") -> DataFrame:
    """Staged readings loaded month by month, and the load of a bad month undone.

    Every load makes a version of (a copy of) the warehouse. The table returns to the one before
    ``bad_month``; without such a load it stays as it is."""
    table = warehouse_copy(spark, data_dir, job_folder(spark, "versions"))
    batch = repair_time(conform(staged_readings(spark, data_dir))).withColumn("batch_day", F.col("batch_day").cast("string"))
    month = F.left("batch_day", F.lit(7))
    # One load for each calendar month.
    for (name,) in batch.select(month).distinct().orderBy(month).collect():
        load_batch(spark, batch.where(month == name), table, note=name)
    bad = warehouse.versions(spark, table).where(F.col("note") == bad_month).first()
    if bad:
        warehouse.restore(spark, table, bad.version - 1)
    return warehouse.read_table(spark, table)


# --- processed layer maintenance ---------------------------------------------------------------

STAGED_LAYER_COLUMNS = ["batch_day", "run_tag", "file_path", *READING_COLUMNS]


def compact_layer(spark: SparkSession, rows: DataFrame, table: str, location: str) -> DataFrame:
    """Rewrite processed rows into few ZSTD files per batch day at a new ``location``,
    then point ``table`` at it in one catalog change, so readers of the table see either
    the old files or the new ones. Run tags and file paths stay row values."""
    rows.hint("rebalance", "batch_day").write.mode("overwrite").option("compression", "zstd").partitionBy(
        "batch_day"
    ).parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        # No partition list in the catalog: the folders are discovered at read time, so
        # moving the location swaps every partition at once.
        spark.catalog.createTable(table, path=location, source="parquet", schema=rows.schema)
    return spark.table(table)


def compact_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed layer rewritten per batch day into few large files, rows unchanged."""
    root = job_folder(spark, "compact")
    rows = staged_readings(spark, data_dir).select(*STAGED_LAYER_COLUMNS)
    part_last = [c for c in STAGED_LAYER_COLUMNS if c != "batch_day"] + ["batch_day"]
    table = f"processed_{uuid.uuid4().hex[:10]}"
    out = compact_layer(spark, rows.select(*part_last), table, f"{root}/v1")
    return out.select(*STAGED_LAYER_COLUMNS)


# --- ingest stage ----------------------------------------------------------------------------


def landed_responses(responses: DataFrame) -> DataFrame:
    """Responses that may land: HTTP 200 and one complete JSON object whose ``coord`` is
    an object and whose ``list`` is an array (possibly empty)."""
    doc = F.try_parse_json("body")

    def kind(path: str):
        return F.schema_of_variant(F.variant_get(doc, path, "variant"))

    ok = (
        (F.col("status") == 200)
        & is_complete_json("body")
        & kind("$").startswith("OBJECT")
        & kind("$.coord").startswith("OBJECT")
        & kind("$.list").startswith("ARRAY")
    )
    with repeated_names_allowed(responses.sparkSession):
        return responses.where(F.coalesce(ok, F.lit(False))).withColumn(
            "n_elements", F.size(F.variant_get(doc, "$.list", "array<variant>"))
        )


def ingest(responses: DataFrame, raw_root: str) -> DataFrame:
    """Land one document per (site_id, batch_day): the landed response of the latest run
    (then attempt, request time, id). Pairs with nothing landable keep whatever was
    landed before. Returns one summary row per pair."""
    landed = landed_responses(responses)
    best = landed.groupBy("site_id", "batch_day").agg(
        F.max(F.struct("run_tag", "attempt", "requested_at", "response_id", "n_elements", "body")).alias("b")
    )
    chosen = best.select("site_id", "batch_day", "b.*")
    lake.land_bodies(chosen.withColumnsRenamed({"response_id": "doc_id", "requested_at": "landed_at"}), raw_root)
    counts = responses.groupBy("site_id", "batch_day").agg(F.count(F.lit(1)).alias("n_responses"))
    start = fixed_window_start("batch_day")
    return counts.join(chosen.select("site_id", "batch_day", "response_id", "n_elements"), ["site_id", "batch_day"], "left").select(
        "site_id",
        "batch_day",
        start.alias("window_start"),
        (start + 86399).alias("window_end"),
        "n_responses",
        F.col("response_id").alias("landed_response_id"),
        F.col("n_elements").cast("int").alias("n_elements"),
    )


def ingest_from_api(requests: DataFrame, transport: Transport, run_tag: str, raw_root: str, **options: int) -> DataFrame:
    """Call the API for every request and land what it answers; see :func:`ingest`.

    The answers are written before they land, so that no call is repeated for a later step.
    ``options`` are those of :func:`sensorlake.sources.api.fetch`."""
    spark = requests.sparkSession
    path = f"{job_folder(spark, 'fetch')}/responses"
    answers = as_responses(fetch(requests, transport, **options), run_tag)
    answers.write.parquet(path)
    return ingest(spark.read.schema(answers.schema).parquet(path), raw_root)


def ingest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded API responses landed as raw documents; one summary row per site and day
    (pairs that landed nothing have a NULL landed response)."""
    root = job_folder(spark, "ingest")
    summary = ingest(api_responses(spark, data_dir), f"{root}/raw")
    summary.write.mode("overwrite").parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def api_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded API responses landed, cleaned and loaded into (a copy of) the warehouse.

    Only the answer that landed for a site and day reaches the table. Written next to it are a
    summary of what landed, the responses and documents set aside with a reason, the processed
    layer, and for each batch day whether it was loaded."""
    root = job_folder(spark, "api-to-warehouse")
    responses = api_responses(spark, data_dir)
    ingest(responses, f"{root}/raw").write.parquet(f"{root}/summary")
    response_quarantine(responses).write.parquet(f"{root}/unreadable")
    batch = clean_batch(lake.read_raw(spark, f"{root}/raw"), f"{root}/processed", f"{root}/quarantine")
    table = warehouse_copy(spark, data_dir, root)
    load_batch(spark, batch, table, is_stored=True).decisions.write.parquet(f"{root}/decisions")
    return warehouse.read_table(spark, table)
