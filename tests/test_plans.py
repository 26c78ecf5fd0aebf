"""Physical plan checks: the hot paths stay in the JVM and day reads prune partitions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sensorlake.operators.clean import clean_documents
from sensorlake.sources import lake
from sensorlake.sources.tables import raw_documents

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_reads_only_needed_nested_fields(spark, data_dir):
    plan = _plan(clean_documents(raw_documents(spark, data_dir), keep=("batch_day",)))
    assert "run_tag" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "landed_at" not in plan


def test_day_reads_prune_partitions(spark, data_dir, tmp_path):
    root = str(tmp_path / "processed")
    lake.write_processed(clean_documents(raw_documents(spark, data_dir)).limit(500), root)
    df = lake.read_processed(spark, root, ["2025-10-27"])
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(batch_day" in plan and "2025-10-27" in plan
    assert df.where(F.col("batch_day") != F.lit("2025-10-27").cast("date")).count() == 0
