"""Session helpers: where a job may write its tables.

Jobs write staged and result tables under the shared folder the cluster names in
``spark.checkpoint.dir``. Only on a local master, where every task sees the same disk,
is a private temporary folder created when that setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, for one job's tables."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Within the block, the session has another value for ``key``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def spread_partitioned_writes(spark: SparkSession):
    """Within the block, adaptive execution does not merge shuffle partitions.

    The cost of a write partitioned into many folders (days, runs) grows with the number
    of folders, not with bytes: merging small shuffle partitions would leave one task
    creating every folder's file in turn. Skewed partitions are still split by the
    ``rebalance`` hint the writers use.
    """
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def small_files(spark: SparkSession):
    """Within the block, a task reads many small files, not only a few."""
    return setting(spark, "spark.sql.files.openCostInBytes", "65536")


def repeated_names_allowed(spark: SparkSession):
    """Plans made within the block read JSON objects that repeat a name; the last value counts."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (for jobs that run
    library functions there), once per Spark context, by adding a zip of it with
    ``addPyFile``. On a cluster where the package is installed on every node this only
    adds a redundant copy."""
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="sensorlake-pkg-")
    archive = os.path.join(out_dir, "sensorlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
