"""Readers for the lake and warehouse tables kept as one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_runs")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_documents")


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_readings")


def drifted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drifted_readings")


def warehouse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_readings")
