"""Parquet files of many small runs, written to a disk that all tasks see.

To set permissions, Hadoop starts several processes for each file and folder that it makes on a
disk. With thousands of small runs, that takes far longer than writing their rows. Here the tasks
write the files themselves, with Arrow.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import spread_partitioned_writes


def disk_path(spark: SparkSession, path: str) -> str | None:
    """The path on a disk (``file:``), or None for any other store."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _folder(name: str) -> Column:
    """``name=value`` as Spark names and reads the folder of a partition."""
    value, special = F.col(name).cast("string"), r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
    signs = F.transform(F.split(value, ""), lambda x: F.when(x.rlike(special), F.concat(F.lit("%"), F.hex(x))).otherwise(x))
    value = F.when(value.rlike(special), F.array_join(signs, "")).when(value != "", value)
    return F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit("__HIVE_DEFAULT_PARTITION__")))


def write_files(rows: DataFrame, root: str) -> DataFrame:
    """Write the rows of each ``file``, a path below ``root``, as ZSTD Parquet.

    All rows of a file must be in one task. A file appears once it is whole, so a task may be
    repeated. Returns the files when they are read, which starts the writing.
    """

    def write(batches):
        def close():
            out.close()
            fs.move(part, f"{top}/{file}")
            return pa.RecordBatch.from_pydict({"file": [file]})

        fs, top = FileSystem.from_uri(root)
        file = out = None
        for batch in batches:
            names, start = pc.run_end_encode(batch["file"]), 0
            data = batch.drop_columns(["file"])
            for name, end in zip(names.values.to_pylist(), names.run_ends.to_pylist(), strict=True):
                if name != file:
                    if out:
                        yield close()
                    file, folder = name, f"{top}/{name}".rsplit("/", 1)[0]
                    fs.create_dir(folder)
                    part = f"{folder}/.{uuid.uuid4().hex}"
                    out = pq.ParquetWriter(part, data.schema, filesystem=fs, compression="zstd")
                out.write_batch(data.slice(start, end - start))
                start = end
        if out:
            yield close()

    return rows.sortWithinPartitions("file").mapInArrow(write, "file string")


def replace_folders(rows: DataFrame, root: str, *cols: str) -> None:
    """Write rows below the disk folder ``root`` in a folder for each value of ``cols``, as Spark partitions them.

    Folders that are there already are replaced, once all rows are written; what they held is kept
    under ``_replaced``, which readers leave out.
    """
    load = uuid.uuid4().hex[:12]
    new, old = f"{root}/_new/{load}", f"{root}/_replaced/{load}"
    os.makedirs(new)
    placed = rows.hint("rebalance", *cols).withColumn("file", F.concat(
        F.concat_ws("/", *map(_folder, cols)), F.lit("/part-"), F.spark_partition_id(), F.lit(".parquet")))

    def place(batches):
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                if os.path.exists(f"{new}/{folder}"):  # else placed by an earlier try
                    moves = [(root, old)] if os.path.exists(f"{root}/{folder}") else []
                    for start, end in [*moves, (new, root)]:
                        os.makedirs(os.path.dirname(f"{end}/{folder}"), exist_ok=True)
                        os.rename(f"{start}/{folder}", f"{end}/{folder}")
            yield batch

    spark = rows.sparkSession
    with spread_partitioned_writes(spark):
        write_files(placed.drop(*cols), new).write.parquet(f"{new}/_files")
        files = spark.read.schema("file string").parquet(f"{new}/_files")
        files.select(F.regexp_extract("file", "(?s)^(.*)/", 1).alias("folder")).distinct().mapInArrow(place, "folder string").count()
