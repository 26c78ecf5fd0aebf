"""Taking over lakes that single daily runs wrote, without moving their files first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.responses import response_quarantine, response_readings
from sensorlake.schemas import READING
from sensorlake.session import shared_root, small_files, spread_partitioned_writes
from sensorlake.sources import adopted


def clean_day_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean every ``response.json`` below ``root`` into a processed layer under ``out``.

    Each file is one day's document of its lake. Returns the written readings with ``lake`` and
    ``batch_day``; rows equal in every column appear once. Files that are no readable document are
    listed with their path and the reason under ``out``/unreadable.
    """
    shared_root(spark)
    with small_files(spark):
        files = adopted.read_day_files(spark, root).checkpoint()  # opening so many files takes longest
    readings = response_readings(files, ("lake", "batch_day"))
    with spread_partitioned_writes(spark):
        response_quarantine(files, ("path", "lake", "batch_day")).write.mode("overwrite").parquet(f"{out}/unreadable")
        rows = readings.hint("rebalance", "batch_day").write.mode("overwrite").option("compression", "zstd")
        rows.partitionBy("batch_day").parquet(f"{out}/processed")
    return spark.read.schema(readings.schema).parquet(f"{out}/processed").select("lake", "batch_day", *READING.names)
