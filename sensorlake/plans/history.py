"""Histories of sites, put together from every document that was ever fetched for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefuncs import local_wall_clock
from sensorlake.operators.clean import explode_elements, flatten, null_if_negative, null_outside
from sensorlake.schemas import POLLUTANT_COLUMNS
from sensorlake.sources.tables import raw_documents, sites


def site_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly history of every site in the raw documents."""
    return hourly_history(raw_documents(spark, data_dir), sites(spark, data_dir))


def hourly_history(docs: DataFrame, registered: DataFrame) -> DataFrame:
    """One row for each site and instant, with the best known value of each measure.

    Readings belong to the site that was asked for, not to the position that the answer names,
    and are told apart by their instant, so the hour that clocks repeat in autumn counts twice.
    Each value comes from the document landed last that has it (ties: the greater ``doc_id``),
    and from the last such element within a document, so that a faulty rerun erases nothing.
    NaN, negative pollutants and an index outside 1 to 5 are no values.
    """
    origin = ["site_id", "doc_id", "landed_at"]
    elements = explode_elements(docs.where("coord IS NOT NULL"), origin)
    flat = flatten(elements, [*origin, "pos"]).where("dt IS NOT NULL")
    values = {"aqi": null_outside("aqi_raw").cast("int")}
    values |= {c: F.when(~F.isnan(c), null_if_negative(c)) for c in POLLUTANT_COLUMNS}
    # Dealt by site and hour once; counting documents then needs no further shuffle.
    rows = flat.select(*origin, "pos", "dt", *(v.alias(c) for c, v in values.items())).repartition("site_id", "dt")

    def latest(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("landed_at", "doc_id", "pos", F.col(c).alias("value"))))

    per_document = rows.groupBy("site_id", "dt", "doc_id").agg(*(latest(c).alias(c) for c in values))
    hours = per_document.groupBy("site_id", "dt").agg(*(F.max(c).alias(c) for c in values), F.count("*").alias("n_documents"))
    return hours.join(registered.select("site_id", "lat", "lon"), "site_id", "left").select(
        "site_id",
        F.timestamp_seconds("dt").alias("ts_utc"),
        local_wall_clock("dt").alias("ts_local"),
        "lat",
        "lon",
        *(F.col(f"{c}.value").alias(c) for c in values),
        "n_documents",
    )


def _latest_sql(c: str, raw: str, valid: str) -> str:
    return f"arg_max({raw}, (landed_at, doc_id, pos)) FILTER ({raw} {valid} AND NOT isnan({raw}::DOUBLE)) AS {c}"


SITE_HOURLY_HISTORY_SQL = f"""
WITH e AS (SELECT site_id, doc_id, landed_at, generate_subscripts(list, 1) AS pos, unnest(list) AS e FROM raw_documents WHERE coord IS NOT NULL),
h AS (SELECT site_id, e.dt AS dt, count(DISTINCT doc_id) AS n_documents, {_latest_sql("aqi", "e.main.aqi", "BETWEEN 1 AND 5")},
             {", ".join(_latest_sql(c, f'e.components."{c.removesuffix("_ugm3").replace("pm25", "pm2_5")}"', ">= 0") for c in POLLUTANT_COLUMNS)}
      FROM e WHERE e.dt IS NOT NULL GROUP BY ALL)
SELECT h.* EXCLUDE (dt), to_timestamp(dt) AS ts_utc, timezone('Europe/Kiev', to_timestamp(dt)) AS ts_local, s.lat, s.lon
FROM h LEFT JOIN sites s USING (site_id)
"""
