"""Lakes that single daily runs wrote, read where they lie.

Such a lake has a folder for each day. Its raw layer holds ``raw/{day}/response.json``, the
answer of the API as it came, and its processed layer ``processed/{day}/data_{run}.parquet``, one
file for each run, with whatever columns that run had. Day and run are only in the paths.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.conform import conform

RUN_FILE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/data_([^/]+)\.parquet$"
DAY_FILE = r"(?:([^/]+)/)?raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/response\.json$"


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _below(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _hadoop_path(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(p))


def _by_types(spark: SparkSession, paths: list[str], names: str) -> list[DataFrame]:
    """The files below the paths, in as few relations as their column types allow.

    Spark merges the columns from the footers of the files, which its tasks read. Files that
    have a column with another type can't be merged; the folders are then halved until only
    files of like types are left together.
    """
    files = spark.read.option("mergeSchema", True).option("recursiveFileLookup", True).option("ignoreCorruptFiles", False).option("pathGlobFilter", names)
    try:
        return [files.parquet(*paths)]
    except Exception as e:
        if isinstance(e, PySparkException) and e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []  # no files
        if broken := re.search(r"reading file (\S+\.parquet)", str(e)):
            raise ValueError(f"not readable as Parquet: {broken[1]}") from e
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
    while len(paths) == 1:
        paths = _below(spark, paths[0])
    half = len(paths) // 2
    return _by_types(spark, paths[:half], names) + _by_types(spark, paths[half:], names)


def read_run_files(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """All run files below ``root`` that ``glob`` names, as one relation with the types of the processed layer.

    Values are converted tolerantly, and columns that a file lacks are NULL. ``batch_day`` and
    ``run_tag`` come from the path, and ``file_path`` is the part of it below ``root``. A file that
    can't be read ends the read with an error that names it.

    Finding the columns takes the footers alone, so it depends on the number of files, not on
    their size. It is quick if types change rarely in the order of the days.
    """
    fs, p = _hadoop_path(spark, root)
    folder = fs.makeQualified(p).toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    names = {
        "batch_day": F.regexp_extract(path, RUN_FILE, 1),
        "run_tag": F.regexp_extract(path, RUN_FILE, 2),
        "file_path": F.substr(path, F.locate(folder, path) + len(folder)),
    }
    frames = [conform(df.withColumns(names), extra=("exporter",)) for df in _by_types(spark, [root], glob)]
    if not frames:
        return conform(spark.createDataFrame([], "batch_day string"), extra=("exporter",))
    return reduce(DataFrame.unionByName, frames)


def read_day_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw files below ``root``: (path, lake, batch_day, body).

    A file is one document, on one line or many. ``lake`` is the name of the folder that
    holds the raw layer, so that lakes can lie side by side. Spark doesn't list empty files.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="response.json")
    path = F.col("_metadata.file_path")
    lake, day = (F.regexp_extract(path, DAY_FILE, i) for i in (1, 2))
    return files.select(path.alias("path"), lake.alias("lake"), day.cast("date").alias("batch_day"), F.col("value").alias("body"))
