"""Alarms for sites that stop delivering, raised from the landing stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.streaming.jobs import _read_or_empty, _write_epoch, raw_stream, run_available

LANDINGS = "site_id long, span long, first timestamp, last timestamp, epoch long"
STATE = "site_id long, last_seen timestamp, alarmed boolean, epoch long"


def _hours(since: Column, until: Column) -> Column:
    return (F.unix_micros(until) - F.unix_micros(since)) / 3.6e9


def silences(landings: DataFrame, watched: DataFrame, now: Column | str, max_silence: float) -> DataFrame:
    """Silences of over ``max_silence`` hours after a landing of a site.

    ``landings`` holds the first and last landing of each site within spans of that many
    hours; a longer silence can only lie between two spans. ``watched`` holds the sites that
    count, with the end of their activity in ``ends``. ``now`` ends a silence that lasts.
    """
    series = Window.partitionBy("site_id").orderBy("span")
    spans = landings.groupBy("site_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last_seen"))
    spans = spans.withColumn("resumed_at", F.lead("first").over(series)).join(watched, "site_id")
    hours = _hours(F.col("last_seen"), F.least(F.coalesce("resumed_at", now), "ends"))
    return spans.select("site_id", "last_seen", "resumed_at", hours.alias("silent_hours")).where(F.col("silent_hours") > max_silence)


def watched_sites(sites: DataFrame) -> DataFrame:
    """The enabled sites, with the instant at which their last active day ends in UTC."""
    ends = F.timestamp_seconds((F.unix_date("active_to") + 1).cast("long") * 86_400)
    return sites.where("enabled").select("site_id", ends.alias("ends"))


class SiteOutages:
    """``foreachBatch`` sink that raises one alarm for each outage, while the site is still silent.

    The state has a row per site with its last usable landing and whether the silence since then
    has raised its alarm; a row without a site holds the latest landing of all, which is the
    clock. Each micro-batch reads the state that the one before wrote, and writes its own
    beside it, so one that runs again after a stop finds the same and overwrites its own
    results. ``send`` gets the new alarms once they are on record. After a stop it may get those
    of the last micro-batch again, with the same site and ``last_seen``.

    Documents that are read after later ones of their site raise no alarm, but count in the list
    of outages, as the landings of all micro-batches are kept in short form.
    """

    def __init__(self, root: str, sites: DataFrame, max_silence: float, send=None):
        self.root, self.watched, self.max_silence, self.send = root, watched_sites(sites), max_silence, send

    def _spans(self, landed: DataFrame) -> DataFrame:
        span = F.floor(F.unix_micros("landed_at") / F.lit(self.max_silence * 3.6e9))
        return landed.groupBy("site_id", span.alias("span")).agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))

    def __call__(self, docs: DataFrame, epoch_id: int) -> None:
        spark = docs.sparkSession
        before = _read_or_empty(spark, f"{self.root}/state", STATE).where(F.col("epoch") == (epoch_id + 1) % 2).drop("epoch")
        _write_epoch(self._spans(docs.where("coord IS NOT NULL AND size(list) > 0")), f"{self.root}/landings", epoch_id)
        new = _read_or_empty(spark, f"{self.root}/landings", LANDINGS).where(F.col("epoch") == epoch_id)

        latest = docs.agg(F.max("landed_at").alias("last_seen")).unionByName(before.where("site_id IS NULL").select("last_seen"))
        now = latest.agg(F.max("last_seen")).first()[0]
        known = before.where("site_id IS NOT NULL")
        ahead = new.join(known, "site_id", "left").where("last_seen IS NULL OR last > last_seen")
        ahead = ahead.select("site_id", F.greatest("first", "last_seen").alias("first"), "last")
        # What is known of a site goes in as a landing, so that silences since then are found.
        landed = ahead.select("site_id", F.explode(F.array("first", "last")).alias("landed_at"))
        landed = landed.unionByName(known.select("site_id", F.col("last_seen").alias("landed_at")))
        found = silences(self._spans(landed), self.watched, F.lit(now), self.max_silence)
        told = known.where("alarmed").select("site_id", "last_seen")
        alarms = found.select("site_id", "last_seen").join(told, ["site_id", "last_seen"], "left_anti")
        _write_epoch(alarms.withColumn("raised_at", F.lit(now)), f"{self.root}/alarms", epoch_id)

        last = landed.groupBy("site_id").agg(F.max("landed_at").alias("last_seen"))
        silent = found.select("site_id", "last_seen", F.lit(True).alias("alarmed"))
        state = last.join(silent, ["site_id", "last_seen"], "left").withColumn("alarmed", F.coalesce("alarmed", F.lit(False)))
        clock = spark.range(1).select(F.lit(None).cast("long").alias("site_id"), F.lit(now).alias("last_seen"), F.lit(False).alias("alarmed"))
        _write_epoch(state.unionByName(clock), f"{self.root}/state", epoch_id % 2)
        if self.send:
            self.send(raised_alarms(spark, self.root).where(F.col("epoch") == epoch_id).drop("epoch"))


def raised_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Every alarm with the micro-batch that raised it, and the latest landing at that time."""
    return _read_or_empty(spark, f"{root}/alarms", "site_id long, last_seen timestamp, raised_at timestamp, epoch long")


def site_outages(
    spark: SparkSession, raw_root: str, root: str, sites: DataFrame, max_silence: float = 48.0, max_files_per_trigger: int = 8, send=None
) -> DataFrame:
    """Raise alarms for everything that has landed; returns all outages so far.

    A site that has delivered a usable document (with a position and readings) is out once it has
    been silent for over ``max_silence`` hours. ``resumed_at`` is NULL while it still is.
    """
    stream = raw_stream(spark, raw_root, max_files_per_trigger).writeStream.foreachBatch(SiteOutages(root, sites, max_silence, send))
    run_available(stream.option("checkpointLocation", f"{root}/checkpoint"))
    now = _read_or_empty(spark, f"{root}/state", STATE).where("site_id IS NULL").agg(F.max("last_seen")).first()[0]
    landings = _read_or_empty(spark, f"{root}/landings", LANDINGS)
    return silences(landings, watched_sites(sites), F.lit(now).cast("timestamp"), max_silence)
