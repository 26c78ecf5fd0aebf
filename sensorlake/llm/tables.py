"""Helpers for rows that several jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import job_folder


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the folder that all executors share.

    Reading it back starts a new plan, so that loops don't grow theirs, and needs no
    executor that wrote it. The tables belong to the run and can go with its folder.
    """
    path = job_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key from the content of a row.

    It is the same each time a lost task is computed again. Rows that repeat these
    columns share it, and so share every decision taken under the key.
    """
    return F.xxhash64(*columns)
