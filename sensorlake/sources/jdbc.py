"""Relational warehouse sink over JDBC.

The load's rows are written in parallel by Spark into a staging table; then, on one
connection from the driver, the target's affected days are deleted and the staged rows
inserted in a single transaction, so a failure leaves the target as it was (Spark's own
JDBC writer commits per partition and could leave a day half loaded). Credentials travel
only in connection properties and are scrubbed from error messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import READING_COLUMNS

# Column types of the warehouse table and its key.
TABLE_DDL = """(
    day_local    VARCHAR(10),
    ts_local_str VARCHAR(19),
    ts_local     TIMESTAMP,
    lat          DOUBLE PRECISION,
    lon          DOUBLE PRECISION,
    aqi          INTEGER,
    aqi_category VARCHAR(16),
    co_ugm3      DOUBLE PRECISION,
    no_ugm3      DOUBLE PRECISION,
    no2_ugm3     DOUBLE PRECISION,
    o3_ugm3      DOUBLE PRECISION,
    so2_ugm3     DOUBLE PRECISION,
    pm25_ugm3    DOUBLE PRECISION,
    pm10_ugm3    DOUBLE PRECISION,
    nh3_ugm3     DOUBLE PRECISION,
    PRIMARY KEY (ts_local, lat, lon)
)"""


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _scrub(text: str, properties: dict[str, str]) -> str:
    for k in ("password", "user"):
        if properties.get(k):
            text = text.replace(properties[k], "***")
    return text


def ensure_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> None:
    """Create the schema and the keyed warehouse table when missing."""
    conn = _connect(spark, url, properties)
    try:
        stmt = conn.createStatement()
        if "." in table:
            stmt.executeUpdate(f"CREATE SCHEMA IF NOT EXISTS {table.split('.')[0]}")
        stmt.executeUpdate(f"CREATE TABLE IF NOT EXISTS {table} {TABLE_DDL}")
    finally:
        conn.close()


def replace_days_jdbc(
    rows: DataFrame, days: list[str], url: str, table: str, properties: dict[str, str]
) -> None:
    """Replace ``days`` (local days) of the JDBC ``table`` with ``rows`` (one per key, as
    decided by :func:`sensorlake.operators.load.decide_days` and deduplicated) in one
    transaction."""
    spark = rows.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    rows.select(*READING_COLUMNS).write.jdbc(url, staging, mode="overwrite", properties=properties)
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        ps = conn.prepareStatement(f"DELETE FROM {table} WHERE day_local = ?")
        for d in days:
            ps.setString(1, d)
            ps.executeUpdate()
        cols = ", ".join(READING_COLUMNS)
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception as e:
        conn.rollback()
        raise RuntimeError(_scrub(f"JDBC load failed and was rolled back: {e}", properties)) from None
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            conn.close()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read the table back with ``ts_local`` as a zone-less timestamp."""
    return (
        spark.read.option("preferTimestampNTZ", "true")
        .jdbc(url, table, properties=properties)
        .select(*READING_COLUMNS)
    )
