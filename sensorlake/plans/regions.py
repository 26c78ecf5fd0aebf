"""Poor air over regions: events that span positions, and maps between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, with_unit_vector
from sensorlake.functions.timefuncs import steady_seconds
from sensorlake.operators.components import components
from sensorlake.session import shared_root
from sensorlake.sources.tables import warehouse_readings

POSITION = ["lat", "lon"]
HOUR, DAY = 3600, 86_400


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of poor air in the warehouse that neighbouring positions share."""
    return smog_events(warehouse_readings(spark, data_dir))


def smog_events(readings: DataFrame, min_aqi: int = 4, reach_km: float = 50.0) -> DataFrame:
    """Readings of ``min_aqi`` or more, joined with those at most an hour and ``reach_km`` away.

    An event holds all readings that are linked directly or through others. It is named by the
    time and position of its earliest reading (ties: the smallest position).

    No pairs of readings are made. The readings of a position and day become spells without
    gaps over an hour; two spells hold linked readings just when they overlap or follow
    within the hour. Spells in a grid cell in which everything is within reach are joined by
    sorting them. Only spells of different cells are compared, and only the links between
    the joined ones remain for the search for connected events.
    """
    shared_root(readings.sparkSession)
    poor = readings.where(F.col("aqi") >= min_aqi).select(*POSITION, "ts_local", "aqi", steady_seconds("ts_local").alias("t"))
    poor = poor.withColumn("day", F.floor(F.col("t") / DAY))
    series = Window.partitionBy(*POSITION, "day").orderBy("t", "ts_local")
    starts = F.coalesce(F.col("t") - F.lag("t").over(series) > HOUR, F.lit(True)).cast("int")
    poor = poor.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(series))
    spells = poor.groupBy(*POSITION, "day", "spell").agg(
        F.min("t").alias("since"), F.max("t").alias("until"), F.min("ts_local").alias("start_ts"), F.max("ts_local").alias("end_ts"),
        F.count("*").alias("n_readings"), F.max("aqi").alias("worst_aqi"),
    )

    # The diagonal of a cell is just below the reach.
    side = chord_for_km(reach_km) / math.sqrt(3) * (1 - 1e-9)
    spells = with_unit_vector(spells, prefix="u_").withColumn("cell", F.array(*(F.floor(F.col(f"u_{a}") / side) for a in "xyz")))
    local = Window.partitionBy("cell", "day").orderBy("since", "start_ts", *POSITION)
    so_far = F.max("until").over(local.rowsBetween(Window.unboundedPreceding, -1))
    spells = spells.withColumn("starts", F.coalesce(F.col("since") - so_far > HOUR, F.lit(True)).cast("int"))
    spells = spells.withColumn("run", F.sum("starts").over(local))
    runs = spells.groupBy("cell", "day", "run").agg(
        F.min(F.struct("start_ts", *POSITION)).alias("node"), F.min("since").alias("since"), F.max("until").alias("until")
    )
    spells = spells.join(runs.select("cell", "day", "run", "node"), ["cell", "day", "run"])
    spells = spells.select("node", "cell", "day", "since", "until", *POSITION, "end_ts", "n_readings", "worst_aqi").checkpoint()

    meets = f"b_since - until <= {HOUR} AND since - b_until <= {HOUR}"
    other = lambda df, *more: df.select("cell", "day", *(F.col(c).alias(f"b_{c}") for c in ("node", "since", "until", *more)))
    next_day = runs.withColumn("day", F.col("day") + 1)
    links = next_day.join(other(runs), ["cell", "day"]).where(meets).select(F.col("node").alias("a"), F.col("b_node").alias("b"))
    # Each pair is found from the side of one cell, on the same day or an adjacent one.
    facing = facing_cells(spells.select("cell", *POSITION).distinct(), reach_km)
    probes = spells.drop("cell").join(facing, POSITION)
    days = F.array(F.lit(0), F.when(F.col("since") - F.col("day") * DAY <= HOUR, -1), F.when((F.col("day") + 1) * DAY - F.col("until") <= HOUR, 1))
    probes = probes.withColumn("shift", F.explode(F.array_compact(days))).withColumn("day", F.col("day") + F.col("shift"))
    near = haversine_km(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon")) <= reach_km
    across = probes.join(other(spells, *POSITION), ["cell", "day"]).where(meets).where(near)
    links = links.unionByName(across.select(F.col("node").alias("a"), F.col("b_node").alias("b")).distinct())

    events = spells.join(components(links), "node", "left").withColumn("event", F.coalesce("component", "node"))
    totals = [F.max("end_ts").alias("end_ts"), F.sum("n_readings").alias("n_readings"), F.max("worst_aqi").alias("worst_aqi")]
    events = events.groupBy("event", *POSITION).agg(*totals).groupBy("event").agg(*totals, F.count("*").alias("n_positions"))
    return events.select("event.*", "end_ts", "n_readings", "n_positions", F.col("worst_aqi").cast("int").alias("worst_aqi"))


def facing_cells(places: DataFrame, reach_km: float) -> DataFrame:
    """For each position, the ``cell`` of every position within reach, of the cells greater than its own.

    This is the same on all days. Most cells around a position are empty or hold nothing within
    reach, so spells that go only to these cells are copied far less often."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    around = F.transform(steps, lambda x: F.transform(steps, lambda y: F.transform(steps, lambda z: F.array(
        F.col("cell")[0] + x, F.col("cell")[1] + y, F.col("cell")[2] + z))))
    probes = places.withColumn("near", F.explode(F.flatten(F.flatten(around)))).where("near > cell").drop("cell").withColumnRenamed("near", "cell")
    near = haversine_km(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon")) <= reach_km
    others = places.select("cell", *(F.col(c).alias(f"b_{c}") for c in POSITION))
    return probes.join(others, "cell").where(near).select(*POSITION, "cell").distinct()


def pollution_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level of fine particles between the positions of the warehouse, for each day."""
    return interpolated_map(warehouse_readings(spark, data_dir))


def interpolated_map(readings: DataFrame, value: str = "pm25_ugm3", step: float = 0.25, reach_km: float = 100.0) -> DataFrame:
    """Daily means of the positions, spread over a grid of ``step`` degrees.

    A grid point gets the mean of the positions within reach, weighted by the inverse square of
    their distance; positions exactly on it count alone. Grid points without any have no row.
    Each position makes its own grid points, so work grows with the positions and not with
    the size of the map. ``step`` must divide 90.
    """
    known = readings.where(F.col(value).isNotNull() & ~F.isnan(value))
    levels = known.groupBy(F.to_date("ts_local").alias("day"), *POSITION).agg(F.avg(value).alias("level"))
    angle = reach_km / EARTH_RADIUS_KM
    high = math.degrees(angle)
    # The widest that a circle of this radius gets in longitude; around a pole, it has all of them.
    wide = F.when(F.abs("lat") + high < 89.9, F.degrees(F.asin(math.sin(angle) / F.cos(F.radians("lat"))))).otherwise(180.0)
    rows, columns = round(90 / step), round(360 / step)
    first = F.floor((F.col("lon") - wide) / step)
    last = F.least(F.ceil((F.col("lon") + wide) / step), first + columns - 1)
    places = levels.withColumn("columns", F.sequence(first, last)).withColumn(
        "row", F.explode(F.sequence(F.greatest(F.floor((F.col("lat") - high) / step), F.lit(-rows)), F.least(F.ceil((F.col("lat") + high) / step), F.lit(rows))))
    )
    places = places.withColumn("column", F.explode("columns")).select(
        "day", "level", *(F.col(c).alias(f"p_{c}") for c in POSITION),
        (F.col("row") * step).alias("lat"), (F.pmod(F.col("column") + columns // 2, F.lit(columns)) * step - 180).alias("lon"),
    )
    places = places.withColumn("km", haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))).where(F.col("km") <= reach_km)
    weight = F.when(F.col("km") > 0, 1 / F.pow("km", F.lit(2)))
    points = places.groupBy("day", *POSITION).agg(
        F.avg(F.when(F.col("km") == 0, F.col("level"))).alias("here"), (F.sum(weight * F.col("level")) / F.sum(weight)).alias("around"),
        F.min("level").alias("least"), F.max("level").alias("most"), F.count("*").alias("n_positions"), F.min("km").alias("nearest_km"),
    )
    # Rounding must not carry the mean past its parts.
    level = F.greatest("least", F.least("most", F.coalesce("here", "around")))
    return points.select("day", *POSITION, level.alias("pm25"), "n_positions", "nearest_km")


_KM_SQL = """2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
  + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""

POLLUTION_MAP_SQL = f"""
WITH l AS (SELECT ts_local::DATE AS day, lat, lon, avg(pm25_ugm3) AS level FROM warehouse_readings
           WHERE pm25_ugm3 IS NOT NULL AND NOT isnan(pm25_ugm3) GROUP BY ALL),
g AS (SELECT i * 0.25::DOUBLE AS lat, j * 0.25::DOUBLE AS lon FROM range(-360, 361) a(i), range(-720, 720) b(j)),
n AS (SELECT g.lat, g.lon, p.lat AS p_lat, p.lon AS p_lon, {_KM_SQL.format(a="p", b="g")} AS km
      FROM g, (SELECT DISTINCT lat, lon FROM l) p WHERE km <= 100)
SELECT day, n.lat, n.lon, coalesce(avg(level) FILTER (km = 0), sum(level / km ** 2) FILTER (km > 0) / sum(1 / km ** 2) FILTER (km > 0)) AS pm25,
       count(*) AS n_positions, min(km) AS nearest_km
FROM n JOIN l ON l.lat = p_lat AND l.lon = p_lon GROUP BY ALL
"""
