"""Load stage operators: bring run files of any column set and type to warehouse types,
then fill missing local-time columns from each other.

``conform`` dispatches on each column's source type, so typed run files, files from the
legacy text exporter and files lacking columns all become the same relation, which is
what ``union_by_name`` needs: no ``mergeSchema`` (it fails on type drift) and no
string-vs-double unions that raise under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.parsing import (
    double_to_int_rounded,
    text_to_double,
    text_to_int_rounded,
    text_to_local_timestamp,
)
from sensorlake.functions.timefuncs import parse_wall_clock, wall_clock_day, wall_clock_string
from sensorlake.schemas import READING, RUN_COLUMNS

# Target types of the processed layer: run columns as text, then the readings.
PROCESSED_TYPES = T.StructType([T.StructField(c, T.StringType()) for c in RUN_COLUMNS] + READING.fields)


def _to_type(df: DataFrame, name: str, target: T.DataType) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(target)
    src = df.schema[name].dataType
    c = F.col(name)
    if src == target:
        return c
    if isinstance(target, T.DoubleType):
        return text_to_double(c) if isinstance(src, T.StringType) else c.try_cast("double")
    if isinstance(target, T.IntegerType):
        if isinstance(src, T.StringType):
            return text_to_int_rounded(c)
        if isinstance(src, (T.DoubleType, T.FloatType, T.DecimalType)):
            return double_to_int_rounded(c.cast("double"))
        return c.try_cast("int")
    if isinstance(target, T.TimestampNTZType):
        if isinstance(src, T.StringType):
            return text_to_local_timestamp(c)
        return c.try_cast("timestamp_ntz")
    if isinstance(target, T.StringType):
        return c.cast("string")
    return c.try_cast(target)


def conform(df: DataFrame, schema: T.StructType = PROCESSED_TYPES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Columns of ``schema`` in order, converted tolerantly from whatever type they have;
    a missing column becomes NULL. ``extra`` columns are kept as text after them."""
    cols = [_to_type(df, f.name, f.dataType).alias(f.name) for f in schema.fields]
    cols += [_to_type(df, e, T.StringType()).alias(e) for e in extra]
    return df.select(*cols)


def union_by_name(frames: list[DataFrame], schema: T.StructType = PROCESSED_TYPES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of run files matched by column name, each conformed first."""
    return reduce(lambda a, b: a.unionByName(b), [conform(f, schema, extra) for f in frames])


def repair_time(df: DataFrame) -> DataFrame:
    """Fill NULL local-time columns from each other; present values are never corrected.

    ``ts_local`` falls back to ``ts_local_str`` read exactly as 'YYYY-MM-DD HH:MM:SS';
    ``ts_local_str`` to the original ``ts_local`` without its fraction; ``day_local`` to
    the date of the repaired ``ts_local``.
    """
    ts = F.coalesce(F.col("ts_local"), parse_wall_clock("ts_local_str"))
    ts_str = F.coalesce(F.col("ts_local_str"), wall_clock_string("ts_local"))
    fixed = df.withColumn("ts_local_str", ts_str).withColumn("ts_local", ts)
    return fixed.withColumn("day_local", F.coalesce(F.col("day_local"), wall_clock_day("ts_local")))
