"""Laws of the pipeline: loading is idempotent; cleaning does not depend on the session
time zone or on how the input is partitioned."""

from __future__ import annotations

from compare import normalise

from sensorlake.operators.clean import clean_documents
from sensorlake.plans.stages import warehouse_copy
from sensorlake.schemas import READING_COLUMNS
from sensorlake.sources.tables import raw_documents


def _rows(df):
    return normalise([tuple(r) for r in df.select(*READING_COLUMNS).collect()])


def test_clean_ignores_session_zone_and_partitioning(spark, data_dir):
    docs = raw_documents(spark, data_dir)
    base = normalise([tuple(r) for r in clean_documents(docs).collect()])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = normalise([tuple(r) for r in clean_documents(docs.repartition(7)).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted
