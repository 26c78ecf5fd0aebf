"""Raw and processed layers of the lake: writers and readers.

* Raw layer: one JSON document per line, one folder per batch day
  (``batch_day=YYYY-MM-DD``). Rewriting a day replaces only that day's folder. A document has
  its fields itself or, if it came from the API, the unchanged body of the response.
* Processed layer: ZSTD Parquet in ``batch_day=.../run_tag=...`` folders. A rerun with
  the same run tag replaces its folder; a new tag adds one.

Writers use dynamic partition overwrite, so only the partitions present in the data
change, and a ``rebalance`` hint so each partition gets few, evenly sized files even
when one day or point holds much of the data. Run folders on a disk are written and replaced
by :mod:`sensorlake.sources.run_files` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.responses import body_documents
from sensorlake.schemas import PROCESSED, RAW_DOCUMENT, RAW_TABLE, READING
from sensorlake.session import shared_root, spread_partitioned_writes
from sensorlake.sources.run_files import disk_path, replace_folders

# Timestamps keep microseconds and an explicit offset in the JSON text.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RAW_FIELDS = T.StructType([f for f in RAW_TABLE.fields if f.name != "batch_day"])
RAW_READ_SCHEMA = T.StructType([*RAW_FIELDS.fields, T.StructField("body", T.StringType()), T.StructField("batch_day", T.DateType())])

PROCESSED_READ_SCHEMA = T.StructType(
    [*READING.fields, T.StructField("batch_day", T.DateType()), T.StructField("run_tag", T.StringType())]
)


def _overwrite_partitions(df: DataFrame, *cols: str):
    return (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
    )


def write_raw(docs: DataFrame, root: str, replace: bool = True) -> None:
    """Write raw documents (the columns of ``RAW_TABLE``) as line-delimited JSON, one
    folder per batch day. With ``replace`` the days present in ``docs`` are replaced and
    others untouched; without it the documents are added as new files (a landing)."""
    cols = [f.name for f in RAW_FIELDS.fields]
    writer = _overwrite_partitions(docs.select(*cols, "batch_day"), "batch_day")
    if not replace:
        writer = writer.mode("append")
    with spread_partitioned_writes(docs.sparkSession):
        writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", "false").json(root)


def raw_rows(files: DataFrame) -> DataFrame:
    """Rows read from the raw layer with ``RAW_READ_SCHEMA`` as documents: those that landed as
    the body of an API response are taken out of it."""
    parts = RAW_DOCUMENT.names
    named = body_documents(files.withColumnsRenamed({c: f"own_{c}" for c in parts}))
    return named.select(*(F.coalesce(f"own_{c}", c).alias(c) if c in parts else c for c in RAW_TABLE.names))


def read_raw(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Read the raw layer with the declared nested schema (no inference)."""
    df = (
        spark.read.schema(RAW_READ_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(root)
    )
    if days is not None:
        df = df.where(F.col("batch_day").isin([F.lit(d).cast("date") for d in days]))
    return raw_rows(df)


LANDED = ["doc_id", "site_id", "run_tag", "landed_at", "body"]


def land_bodies(landed: DataFrame, root: str) -> None:
    """Write landed response bodies (the columns of ``LANDED`` and ``batch_day``) into the raw layer.

    Each is a JSON document in its batch day's folder that holds the unchanged body next to its
    site, run tag and arrival time. The sites present replace their document of that day;
    others keep theirs."""
    spark = landed.sparkSession
    rows = landed.select(*LANDED, "batch_day")
    if path_exists(spark, root):
        shared_root(spark)
        before = spark.read.schema(RAW_READ_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(root)
        before = before.join(rows.select("batch_day").distinct(), "batch_day", "left_semi")
        kept = before.join(rows.select("site_id", "batch_day"), ["site_id", "batch_day"], "left_anti")
        # The files that hold the kept rows are about to be replaced.
        rows = rows.unionByName(kept.checkpoint(), allowMissingColumns=True)
    with spread_partitioned_writes(spark):
        _overwrite_partitions(rows, "batch_day").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(root)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


# Set in the only row of a run that was repeated and has no rows any more.
EMPTY_RUN = T.StructField("empty_run", T.BooleanType())


def _replace_runs(rows: DataFrame, root: str) -> None:
    spark, run = rows.sparkSession, ("batch_day", "run_tag")
    if disk := disk_path(spark, root):
        replace_folders(rows, disk, *run)
    else:
        with spread_partitioned_writes(spark):
            _overwrite_partitions(rows, *run).option("compression", "zstd").parquet(root)


def write_runs(rows: DataFrame, root: str, runs: DataFrame | None = None) -> None:
    """Write rows as ZSTD Parquet per ``batch_day`` and ``run_tag``, replacing earlier files
    of the same runs.

    ``runs`` names all runs that were done, with or without rows. One that has files from
    before and no rows now gets a single row marked ``empty_run`` instead, which
    :func:`read_runs` leaves out.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("batch_day", F.col("batch_day").cast("date"))
    run = [F.col("batch_day").cast("date").alias("batch_day"), F.col("run_tag")]
    if runs is not None and path_exists(spark, root):
        shared_root(spark)
        before = spark.read.schema("batch_day date, run_tag string").parquet(root)
        # Set operations match a NULL run tag with itself.
        emptied = before.select(*run).intersect(runs.select(*run)).subtract(rows.select(*run)).checkpoint()
        if not emptied.isEmpty():
            _replace_runs(emptied.withColumn(EMPTY_RUN.name, F.lit(True)), root)
    _replace_runs(rows, root)


def read_runs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`write_runs` wrote."""
    df = spark.read.schema(T.StructType([EMPTY_RUN, *schema.fields])).parquet(root)
    return df.where(F.col(EMPTY_RUN.name).isNull())


def write_processed(readings: DataFrame, root: str, runs: DataFrame | None = None) -> None:
    """Write cleaned readings (``batch_day``, ``run_tag`` and the reading columns) as
    ZSTD Parquet per batch day and run tag; see :func:`write_runs` for ``runs``."""
    write_runs(readings.select(*[f.name for f in READING.fields], "batch_day", "run_tag"), root, runs)


def read_processed(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """All run files of the processed layer (of ``days`` if given), with ``batch_day`` and
    ``run_tag`` recovered from the folders and ``file_path`` from the file metadata."""
    df = read_runs(spark, root, PROCESSED_READ_SCHEMA)
    if days is not None:
        df = df.where(F.col("batch_day").isin([F.lit(d).cast("date") for d in days]))
    return df.select(*[f.name for f in PROCESSED.fields], F.col("_metadata.file_path").alias("file_path"))


# A day in a lake path: 'batch_day=YYYY-MM-DD' folders or the flat '/YYYY-MM-DD/' layout.
_DAY_IN_PATH = r"(?:batch_day=|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def folder_readiness(spark: SparkSession, root: str, days: DataFrame, kind: str = "json") -> DataFrame:
    """Whether each requested day (``days.batch_day`` as 'YYYY-MM-DD') has a readable file
    under ``root``: (batch_day, n_files, ready, reason).

    Each file is checked on the executors from its bytes: a JSON file is readable when
    every non-blank line is one complete JSON value (what a line-delimited read needs);
    a Parquet file when it starts and ends with the format's magic bytes (a truncated
    or foreign file does not). An empty but valid file counts as ready: readability, not
    content, is what the clean and load stages wait for.
    """
    from sensorlake.functions.parsing import is_complete_json

    glob = "*.parquet" if kind == "parquet" else "*.json"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "content")
        .withColumn("batch_day", F.regexp_extract("path", _DAY_IN_PATH, 1))
    )
    if kind == "parquet":
        magic = F.lit("PAR1").cast("binary")
        ok = (F.col("length") >= 12) & (F.substring("content", 1, 4) == magic) & (
            F.substring("content", -4, 4) == magic
        )
    else:
        lines = F.filter(F.split(F.col("content").cast("string"), "\n"), lambda x: F.trim(x) != "")
        ok = F.forall(lines, lambda x: is_complete_json(x))
    per_file = files.select("batch_day", ok.alias("ok"))
    per_day = per_file.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("n_files"), F.max(F.col("ok").cast("int")).alias("n_ok")
    )
    out = days.select("batch_day").distinct().join(per_day, "batch_day", "left")
    ready = F.coalesce(F.col("n_ok"), F.lit(0)) == 1
    return out.select(
        "batch_day",
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        ready.alias("ready"),
        F.when(ready, "ok").when(F.col("n_files") > 0, "unreadable").otherwise("missing").alias("reason"),
    )
