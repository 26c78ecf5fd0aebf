"""Reports on how long and by what people are exposed, from the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.timefuncs import elapsed_seconds, exists_locally
from sensorlake.schemas import POLLUTANT_COLUMNS
from sensorlake.sources.tables import warehouse_readings

POSITION = ["lat", "lon"]
POOR = 4

# From which value on (in µg/m³) a pollutant reaches the levels 2 to 5 of the air-quality index.
LEVEL_BOUNDS = {
    "so2_ugm3": (20, 80, 250, 350),
    "no2_ugm3": (40, 70, 150, 200),
    "pm10_ugm3": (20, 50, 100, 200),
    "pm25_ugm3": (10, 25, 50, 75),
    "o3_ugm3": (60, 100, 140, 180),
    "co_ugm3": (4400, 9400, 12400, 15400),
}


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A series without holes for every position of the warehouse."""
    return fill_gaps(warehouse_readings(spark, data_dir))


def fill_gaps(readings: DataFrame) -> DataFrame:
    """One row for each position and whole local hour from its first to its last one.

    ``observed`` tells whether there is a reading. A missing value, NaN included, is
    interpolated between the nearest ones before and after it, by rows; outside of them it
    stays NULL. Readings between whole hours are left out.
    """
    whole = "minute(ts_local) = 0 AND extract(SECOND FROM ts_local) = 0"
    hourly = readings.where(whole).select(*POSITION, "ts_local", *POLLUTANT_COLUMNS)
    span = hourly.groupBy(*POSITION).agg(F.min("ts_local").alias("first"), F.max("ts_local").alias("last"))
    hours = span.select(*POSITION, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("ts_local"))
    rows = hours.where(exists_locally("ts_local")).join(hourly.withColumn("observed", F.lit(True)), [*POSITION, "ts_local"], "left")
    series = Window.partitionBy(*POSITION).orderBy("ts_local")
    rows = rows.withColumn("i", F.row_number().over(series))
    # Both neighbours are the last known value seen so far, once from each end of the series.
    known = {c: F.when(F.col(c).isNotNull() & ~F.isnan(c), F.struct("i", F.col(c).alias("v"))) for c in POLLUTANT_COLUMNS}
    for end, order in (("before", F.col("i")), ("after", F.col("i").desc())):
        so_far = Window.partitionBy(*POSITION).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns({f"{end}_{c}": F.last(x, ignorenulls=True).over(so_far) for c, x in known.items()})

    def filled(c: str) -> Column:
        a, b = F.col(f"before_{c}"), F.col(f"after_{c}")
        share = (F.col("i") - a["i"]) / (b["i"] - a["i"])
        between = a["v"] + (b["v"] - a["v"]) * share
        # Rounding must not carry it past its neighbours.
        between = F.greatest(F.least(a["v"], b["v"]), F.least(F.greatest(a["v"], b["v"]), between))
        return F.when(a["i"] == F.col("i"), a["v"]).when(a.isNotNull() & b.isNotNull(), between).alias(c)

    return rows.select(*POSITION, "ts_local", F.coalesce("observed", F.lit(False)).alias("observed"), *map(filled, POLLUTANT_COLUMNS))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken spell of poor air in the warehouse."""
    return episodes(warehouse_readings(spark, data_dir))


def episodes(readings: DataFrame, min_aqi: int = POOR) -> DataFrame:
    """The longest runs of readings of a position that all have ``min_aqi`` or more, each at most an hour after the one before."""
    series = Window.partitionBy(*POSITION).orderBy("ts_local")
    poor = F.coalesce(F.col("aqi") >= min_aqi, F.lit(False))
    rows = readings.select(*POSITION, "ts_local", "aqi", "pm25_ugm3", poor.alias("poor"))
    goes_on = F.lag("poor").over(series) & (elapsed_seconds(F.lag("ts_local").over(series), "ts_local") <= 3600)
    rows = rows.withColumn("starts", (F.col("poor") & ~F.coalesce(goes_on, F.lit(False))).cast("int"))
    rows = rows.withColumn("episode", F.sum("starts").over(series)).where("poor")
    return rows.groupBy(*POSITION, "episode").agg(
        F.min("ts_local").alias("start_ts"),
        F.max("ts_local").alias("end_ts"),
        F.count("*").alias("n_readings"),
        F.max("aqi").alias("worst_aqi"),
        F.avg("pm25_ugm3").alias("mean_pm25"),
        F.max("pm25_ugm3").alias("max_pm25"),
    ).drop("episode")


def daily_index_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pollutants behind the worst hour of each position and local day."""
    return index_drivers(warehouse_readings(spark, data_dir))


def index_drivers(readings: DataFrame) -> DataFrame:
    """For each position and local day the hour with the greatest index, the earliest of several,
    and the names of the pollutants that reach the highest level in it."""
    names = sorted(LEVEL_BOUNDS)
    worst = F.min(F.when(F.col("aqi").isNotNull(), F.struct((-F.col("aqi")).alias("worse"), "ts_local", "aqi", *names)))
    days = readings.groupBy(*POSITION, "day_local").agg(worst.alias("w"))

    def level(c: str) -> Column:
        value = F.col(f"w.{c}")
        reached = reduce(Column.__add__, [(value >= b).cast("int") for b in LEVEL_BOUNDS[c]])
        return F.when(~F.isnan(value), reached + 1)

    levels = F.array(*(F.struct(level(c).alias("level"), F.lit(c).alias("name")) for c in names))
    days = days.withColumn("levels", levels).withColumn("driver_level", F.array_max(F.transform("levels", lambda x: x["level"])))
    drivers = F.transform(F.filter("levels", lambda x: x["level"] == F.col("driver_level")), lambda x: x["name"])
    return days.select(
        *POSITION,
        "day_local",
        F.col("w.ts_local").alias("worst_ts"),
        F.col("w.aqi").cast("int").alias("worst_aqi"),
        "driver_level",
        F.when(F.col("driver_level").isNotNull(), drivers).alias("drivers"),
    )


_ELAPSED_SQL = "least(epoch_us({b}) - epoch_us({a}), epoch_us(timezone('Europe/Kiev', {b})) - epoch_us(timezone('Europe/Kiev', {a})))"

POLLUTION_EPISODES_SQL = f"""
WITH o AS (SELECT *, coalesce(aqi >= {POOR}, false) AS poor, lag(ts_local) OVER w AS before, lag(coalesce(aqi >= {POOR}, false)) OVER w AS was
           FROM warehouse_readings WINDOW w AS (PARTITION BY lat, lon ORDER BY ts_local)),
e AS (SELECT *, count(*) FILTER (WHERE poor AND NOT coalesce(was AND {_ELAPSED_SQL.format(a="before", b="ts_local")} <= 3600000000, false))
                OVER (PARTITION BY lat, lon ORDER BY ts_local) AS episode FROM o)
SELECT lat, lon, min(ts_local) AS start_ts, max(ts_local) AS end_ts, count(*) AS n_readings, max(aqi) AS worst_aqi,
       avg(pm25_ugm3) AS mean_pm25, max(pm25_ugm3) AS max_pm25
FROM e WHERE poor GROUP BY lat, lon, episode
"""


def _filled_sql(c: str) -> str:
    side = lambda agg, frame: f"{agg}(CASE WHEN NOT isnan({c}) THEN {{}} END IGNORE NULLS) OVER (PARTITION BY lat, lon ORDER BY ts_local ROWS BETWEEN {frame})"
    before, after = side("last_value", "UNBOUNDED PRECEDING AND CURRENT ROW"), side("first_value", "CURRENT ROW AND UNBOUNDED FOLLOWING")
    share = f"(i - {before.format('i')})::DOUBLE / ({after.format('i')} - {before.format('i')})"
    return (
        f"CASE WHEN NOT isnan({c}) THEN {c} ELSE {before.format(c)} + ({after.format(c)} - {before.format(c)}) * {share} END AS {c}"
    )


GAP_FILLED_SERIES_SQL = f"""
WITH r AS (SELECT * FROM warehouse_readings WHERE date_trunc('hour', ts_local) = ts_local),
h AS (SELECT lat, lon, unnest(generate_series(min(ts_local), max(ts_local), INTERVAL 1 HOUR)) AS ts_local FROM r GROUP BY lat, lon),
s AS (SELECT h.*, r.ts_local IS NOT NULL AS observed, {", ".join(f"r.{c}" for c in POLLUTANT_COLUMNS)},
             row_number() OVER (PARTITION BY h.lat, h.lon ORDER BY h.ts_local) AS i
      FROM h LEFT JOIN r USING (lat, lon, ts_local) WHERE h.ts_local <> TIMESTAMP '2026-03-29 03:00:00')
SELECT lat, lon, ts_local, observed, {", ".join(map(_filled_sql, POLLUTANT_COLUMNS))} FROM s
"""

_LEVELS_SQL = {
    c: f"CASE WHEN NOT isnan({c}) THEN 1 + {' + '.join(f'({c} >= {b})::INT' for b in bounds)} END" for c, bounds in sorted(LEVEL_BOUNDS.items())
}

DAILY_INDEX_DRIVERS_SQL = f"""
WITH d AS (SELECT DISTINCT lat, lon, day_local FROM warehouse_readings),
w AS (SELECT * FROM warehouse_readings WHERE aqi IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY lat, lon, day_local ORDER BY aqi DESC, ts_local) = 1),
l AS (SELECT *, greatest({", ".join(_LEVELS_SQL.values())}) AS driver_level FROM w)
SELECT d.lat, d.lon, d.day_local, l.ts_local AS worst_ts, l.aqi AS worst_aqi, l.driver_level,
       CASE WHEN l.driver_level IS NOT NULL THEN list_filter([{", ".join(f"CASE WHEN {x} = driver_level THEN '{c}' END" for c, x in _LEVELS_SQL.items())}], lambda x: x IS NOT NULL) END AS drivers
FROM d LEFT JOIN l ON d.lat = l.lat AND d.lon = l.lon AND d.day_local IS NOT DISTINCT FROM l.day_local
"""
