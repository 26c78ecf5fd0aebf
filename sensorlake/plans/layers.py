"""Reports that follow readings from one layer of the lake to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.timefuncs import wall_clock_day
from sensorlake.operators.clean import clean_documents
from sensorlake.operators.conform import repair_time
from sensorlake.plans.documents import CLEAN_STAGE_SQL
from sensorlake.plans.staging import UNION_BY_NAME_SQL, WALL_SQL, all_run_files
from sensorlake.schemas import KEY
from sensorlake.sources.tables import raw_documents, warehouse_readings

_WHOLE_KEY = " AND ".join(f"{c} IS NOT NULL" for c in KEY)


def superseded_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed run files, and which of them later runs have made unnecessary."""
    return superseded_files(repair_time(all_run_files(spark, data_dir)))


def superseded_files(rows: DataFrame) -> DataFrame:
    """Per run file, how many of its keys occur again in a later run of the same batch day.

    A file all of whose readings do can be archived without loss. Files are not compared with
    each other: each key knows the last run that has it.
    """
    file = ["file_path", "batch_day", "run_tag"]
    keys = rows.groupBy(*file, *KEY).agg(F.count("*").alias("n"))
    last = F.max("run_tag").over(Window.partitionBy("batch_day", *KEY))
    keys = keys.select(*file, "n", F.expr(_WHOLE_KEY).alias("whole"), (last > F.col("run_tag")).alias("again"))
    files = keys.groupBy(*file).agg(
        F.count_if("whole").alias("n_keys"),
        F.count_if(F.col("whole") & F.col("again")).alias("n_covered"),
        F.coalesce(F.sum(F.when(~F.col("whole"), F.col("n"))), F.lit(0)).alias("n_unkeyed"),
    )
    return files.withColumn("superseded", (F.col("n_unkeyed") == 0) & (F.col("n_covered") == F.col("n_keys")))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where readings went missing between the raw documents and the warehouse, by local day."""
    return reconcile(
        clean_documents(raw_documents(spark, data_dir), distinct=False),
        repair_time(all_run_files(spark, data_dir)),
        warehouse_readings(spark, data_dir),
    )


def reconcile(raw: DataFrame, processed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count the distinct keys of each layer per day, and those that the next layer lacks.

    Each key is brought together once, with a mark for every layer that has it.
    """
    layers = {"raw": raw, "processed": processed, "warehouse": warehouse}
    tagged = [rows.select(*KEY, *(F.lit(name == own).alias(name) for name in layers)) for own, rows in layers.items()]
    keys = reduce(DataFrame.union, tagged).where(_WHOLE_KEY)
    keys = keys.groupBy(*KEY).agg(*(F.max(name).alias(name) for name in layers))
    r, p, w = map(F.col, layers)
    return keys.groupBy(wall_clock_day("ts_local").alias("day")).agg(
        F.count_if(r).alias("n_raw"),
        F.count_if(p).alias("n_processed"),
        F.count_if(w).alias("n_warehouse"),
        F.count_if(r & ~p).alias("n_not_processed"),
        F.count_if(p & ~w).alias("n_not_loaded"),
        F.count_if(w & ~r & ~p).alias("n_without_source"),
    )


_PROCESSED_SQL = f"SELECT file_path, batch_day, run_tag, coalesce(ts_local, {WALL_SQL}) AS ts_local, lat, lon FROM ({UNION_BY_NAME_SQL})"

SUPERSEDED_RUN_FILES_SQL = f"""
WITH u AS ({_PROCESSED_SQL}), k AS (SELECT DISTINCT * FROM u WHERE {_WHOLE_KEY}),
c AS (SELECT k.*, EXISTS (SELECT 1 FROM k o WHERE o.batch_day = k.batch_day AND o.run_tag > k.run_tag
                          AND o.ts_local = k.ts_local AND o.lat = k.lat AND o.lon = k.lon) AS again FROM k),
n AS (SELECT file_path, batch_day, run_tag, count(*) FILTER (WHERE NOT ({_WHOLE_KEY})) AS n_unkeyed FROM u GROUP BY ALL)
SELECT file_path, batch_day, run_tag, count(again) AS n_keys, count(*) FILTER (WHERE again) AS n_covered, any_value(n_unkeyed) AS n_unkeyed,
       any_value(n_unkeyed) = 0 AND count(again) = count(*) FILTER (WHERE again) AS superseded
FROM n LEFT JOIN c USING (file_path, batch_day, run_tag) GROUP BY ALL
"""

LAYER_RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT ts_local, lat, lon FROM ({CLEAN_STAGE_SQL}) WHERE {_WHOLE_KEY}),
p AS (SELECT DISTINCT ts_local, lat, lon FROM ({_PROCESSED_SQL}) WHERE {_WHOLE_KEY}),
w AS (SELECT DISTINCT ts_local, lat, lon FROM warehouse_readings WHERE {_WHOLE_KEY}),
a AS (SELECT ts_local, 1 AS r, 0 AS p, 0 AS w, 0 AS rp, 0 AS pw, 0 AS alone FROM r UNION ALL SELECT ts_local, 0, 1, 0, 0, 0, 0 FROM p
      UNION ALL SELECT ts_local, 0, 0, 1, 0, 0, 0 FROM w
      UNION ALL SELECT ts_local, 0, 0, 0, 1, 0, 0 FROM r ANTI JOIN p USING (ts_local, lat, lon)
      UNION ALL SELECT ts_local, 0, 0, 0, 0, 1, 0 FROM p ANTI JOIN w USING (ts_local, lat, lon)
      UNION ALL SELECT ts_local, 0, 0, 0, 0, 0, 1 FROM w ANTI JOIN p USING (ts_local, lat, lon) ANTI JOIN r USING (ts_local, lat, lon))
SELECT strftime(ts_local, '%Y-%m-%d') AS day, sum(r) AS n_raw, sum(p) AS n_processed, sum(w) AS n_warehouse,
       sum(rp) AS n_not_processed, sum(pw) AS n_not_loaded, sum(alone) AS n_without_source
FROM a GROUP BY ALL
"""
