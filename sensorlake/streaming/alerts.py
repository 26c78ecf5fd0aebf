"""Alerts of poor air, raised from the landing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.clean import clean_documents
from sensorlake.streaming.jobs import _read_or_empty, _write_epoch, raw_stream, run_available

PLACE = ["lat", "lon", "day_local"]
ALERT = "lat double, lon double, doc_id long, alerted_at timestamp, first_ts timestamp_ntz, worst_aqi int, day_local string, epoch long"
COLUMNS = [*PLACE, "doc_id", "alerted_at", "first_ts", "worst_aqi"]


def first_triggers(found: DataFrame) -> DataFrame:
    """Of the documents that trigger an alert for a position and day, the one that landed first."""
    rest = COLUMNS[len(PLACE) :]
    first = found.groupBy(*PLACE).agg(F.min(F.struct("alerted_at", *(c for c in rest if c != "alerted_at"))).alias("a"))
    return first.select(*PLACE, *(f"a.{c}" for c in rest))


def triggers(docs: DataFrame, min_aqi: int) -> DataFrame:
    """The first document that shows ``min_aqi`` or more, for each position and local day."""
    rows = clean_documents(docs, keep=("doc_id", "landed_at"), distinct=False)
    poor = rows.where((F.col("aqi") >= min_aqi) & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("ts_local").isNotNull())
    per_document = poor.groupBy(*PLACE, "doc_id", F.col("landed_at").alias("alerted_at"))
    return first_triggers(per_document.agg(F.min("ts_local").alias("first_ts"), F.max("aqi").alias("worst_aqi")))


class PoorAirAlerts:
    """``foreachBatch`` sink that sends one alert for each position and local day.

    What was sent is the state: an alert goes out only if no earlier micro-batch has sent one
    for its position and day, which is looked up in the folders of the micro-batch's days alone.
    A micro-batch that runs again after a stop overwrites what it wrote before. ``send`` gets the
    new alerts after they are on record; it may get those of the last micro-batch again after a
    stop, with the same position and day, so that a receiver can tell.

    Documents may be read out of their order of landing. If one turns up that landed before the
    one that an alert names, it is kept as well, and the list of alerts names it.
    """

    def __init__(self, root: str, min_aqi: int, send=None):
        self.root, self.min_aqi, self.send = root, min_aqi, send

    def __call__(self, docs: DataFrame, epoch_id: int) -> None:
        spark = docs.sparkSession
        found = triggers(docs, self.min_aqi)
        # One entry for each calendar day that the micro-batch reaches.
        days = [r.day_local for r in found.select("day_local").distinct().collect()]
        seen = _read_or_empty(spark, f"{self.root}/triggers", ALERT).where(F.col("day_local").isin(days) & (F.col("epoch") < epoch_id))
        seen = first_triggers(seen).select(*PLACE, F.struct("alerted_at", "doc_id").alias("known"))
        # A position may be NaN, which joins treat as equal to itself.
        found = found.join(seen, PLACE, "left").where(F.col("known").isNull() | (F.struct("alerted_at", "doc_id") < F.col("known")))
        _write_epoch(found.withColumn("sent", F.col("known").isNull()).drop("known"), f"{self.root}/triggers", epoch_id, "day_local")
        if self.send:
            new = _read_or_empty(spark, f"{self.root}/triggers", f"{ALERT}, sent boolean").where(F.col("day_local").isin(days) & (F.col("epoch") == epoch_id))
            self.send(new.where("sent").select(*COLUMNS))


def poor_air_alerts(spark: SparkSession, raw_root: str, root: str, min_aqi: int = 4, max_files_per_trigger: int = 8, send=None) -> DataFrame:
    """Raise alerts for everything that has landed; returns all alerts so far."""
    stream = raw_stream(spark, raw_root, max_files_per_trigger).writeStream.foreachBatch(PoorAirAlerts(root, min_aqi, send))
    run_available(stream.option("checkpointLocation", f"{root}/checkpoint"))
    return first_triggers(_read_or_empty(spark, f"{root}/triggers", ALERT)).select(*COLUMNS)
