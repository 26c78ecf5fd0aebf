"""Spatial queries over the registered monitoring points.

Both searches use the unit-vector grid of :mod:`sensorlake.functions.geo`: candidates
are found by an equi-join on grid cells, never by pairing every position with every
site. Exact duplicates of a position are collapsed before the join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.geo import chord_for_km, haversine_km, neighbour_cells, with_unit_vector
from sensorlake.session import shared_root
from sensorlake.sources.tables import raw_documents, sites

# Grid sides (chord on the unit sphere) tried from fine to coarse; the last one holds the
# whole sphere in the 27 cells around any point, so every position is settled.
NEAREST_LEVELS = (1e-4, 1e-3, 1e-2, 1e-1, 1.0, 2.5)


def nearest_points(positions: DataFrame, points: DataFrame) -> DataFrame:
    """For each distinct (lat, lon) of ``positions``, the ``points`` row (lat, lon,
    site_id) at the least great-circle distance; ties go to the smallest site_id.

    Level by level, a position is joined with the points in its 27 neighbouring cells. If
    the best candidate lies within the cell side (as a chord) it is the true nearest,
    because anything outside those cells is farther than one side. Unsettled positions
    go on to the next, coarser level.
    """
    # One candidate per exact point position: the smallest site id there.
    pts = points.groupBy(F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")).agg(F.min("site_id").alias("site_id"))
    pts = with_unit_vector(pts, "p_lat", "p_lon", prefix="p_")
    shared_root(positions.sparkSession)
    # Unsettled positions and each level's answers are checkpointed: a level reads only
    # the positions the finer levels could not settle, without recomputing them.
    todo = with_unit_vector(positions.select("lat", "lon").distinct(), prefix="q_").checkpoint()
    settled = []
    for i, side in enumerate(NEAREST_LEVELS):
        cells = pts.select("*", *[F.floor(F.col(f"p_{a}") / side).cast("long").alias(f"c{a}") for a in "xyz"])
        probes = todo.select("*", F.explode(neighbour_cells("q_", side)).alias("cell")).select(
            "*", *[F.col(f"cell.c{a}").alias(f"c{a}") for a in "xyz"]
        ).drop("cell")
        cand = probes.join(cells, ["cx", "cy", "cz"], "inner")
        chord = F.sqrt(
            F.pow(F.col("q_x") - F.col("p_x"), 2) + F.pow(F.col("q_y") - F.col("p_y"), 2) + F.pow(F.col("q_z") - F.col("p_z"), 2)
        )
        dist = haversine_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
        best = cand.groupBy("lat", "lon").agg(
            F.min(F.struct(dist.alias("distance_km"), F.col("site_id"), chord.alias("chord"))).alias("b")
        )
        last = i == len(NEAREST_LEVELS) - 1
        ok = best.where(F.lit(last) | (F.col("b.chord") <= side)).checkpoint()
        settled.append(ok.select("lat", "lon", F.col("b.site_id").alias("site_id"), F.col("b.distance_km").alias("distance_km")))
        if last:
            break
        todo = todo.join(ok.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
        if todo.isEmpty():
            break
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position seen in raw documents with the nearest enabled registered point."""
    coords = raw_documents(spark, data_dir).where(F.col("coord").isNotNull()).select(
        F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    enabled = sites(spark, data_dir).where(F.col("enabled")).select("site_id", "lat", "lon")
    return nearest_points(coords, enabled)


NEAREST_SITE_SQL = """
WITH q AS (SELECT DISTINCT coord.lat AS lat, coord.lon AS lon FROM raw_documents
           WHERE coord IS NOT NULL AND coord.lat IS NOT NULL AND coord.lon IS NOT NULL),
d AS (SELECT q.lat, q.lon, s.site_id,
             2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(s.lat - q.lat) / 2), 2)
               + cos(radians(q.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - q.lon) / 2), 2)))) AS distance_km
      FROM q, sites s WHERE s.enabled)
SELECT lat, lon, arg_min(site_id, (distance_km, site_id)) AS site_id, min(distance_km) AS distance_km
FROM d GROUP BY ALL
"""


def _cells_within(prefix: str, side: float, reach: int) -> F.Column:
    """Array of the cells within ``reach`` cells of a point's cell along every axis."""
    cx, cy, cz = [F.floor(F.col(f"{prefix}{a}") / side).cast("long") for a in "xyz"]
    offsets = F.array(*[F.lit(o) for o in range(-reach, reach + 1)])
    return F.flatten(
        F.transform(
            offsets,
            lambda dx: F.flatten(
                F.transform(
                    offsets,
                    lambda dy: F.transform(
                        offsets,
                        lambda dz: F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy"), (cz + dz).alias("cz")),
                    ),
                )
            ),
        )
    )


def colocated_groups(points: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Connected components of sites within ``radius_km`` of each other (directly or
    through a chain): ``group_id`` is the smallest site_id of the group.

    Positions fall into grid cells small enough that any two points of one cell are
    within the radius, so a cell is one group without comparing its points: each cell is
    represented by its smallest site id. Only points of different cells within reach are
    compared (an equi-join on cell keys), each position once, giving links between cells.
    Labels then spread over the cell graph (checkpointed per round) until nothing changes:
    a cell takes the smallest label of its neighbours, then the label of the cell that its
    label names, so that the way a label has come doubles each round along a chain. A
    location holding many registrations costs one cell, not pairs.
    """
    shared_root(points.sparkSession)
    reach_chord = chord_for_km(radius_km)
    # A cube of this side has a diagonal just under the radius (as a chord).
    side = reach_chord / math.sqrt(3) * (1 - 1e-9)
    reach = math.ceil(math.sqrt(3))
    pos = with_unit_vector(points.select("site_id", "lat", "lon"), prefix="u_")
    pos = pos.select("*", *[F.floor(F.col(f"u_{a}") / side).cast("long").alias(f"c{a}") for a in "xyz"])
    cell_rep = pos.groupBy("cx", "cy", "cz").agg(F.min("site_id").alias("rep"))
    pos = pos.join(cell_rep, ["cx", "cy", "cz"]).checkpoint()
    places = pos.drop("site_id").distinct()
    probes = places.select(
        F.col("rep").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.explode(_cells_within("u_", side, reach)).alias("cell"),
    ).select("a", "a_lat", "a_lon", *[F.col(f"cell.c{a}").alias(f"c{a}") for a in "xyz"])
    pairs = probes.join(places.select("cx", "cy", "cz", "rep", "lat", "lon"), ["cx", "cy", "cz"]).where(F.col("a") < F.col("rep"))
    near = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon")) <= radius_km
    edges = pairs.where(near).select("a", F.col("rep").alias("b")).distinct()
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = cell_rep.select(F.col("rep").alias("v"), F.col("rep").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels, edges.a == labels.v).select(F.col("b").alias("v"), F.col("label").alias("offer"))
        new = labels.join(offers.groupBy("v").agg(F.min("offer").alias("offer")), "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label")
        ).checkpoint()
        further = new.select(F.col("v").alias("label"), F.col("label").alias("further"))
        new = new.join(further, "label").select("v", F.col("further").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    site_labels = pos.select("site_id", "rep").join(labels.withColumnRenamed("v", "rep"), "rep")
    # The label is the smallest representative of the group, which is its smallest site_id.
    sizes = site_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return site_labels.join(sizes, "label").select("site_id", F.col("label").alias("group_id"), "group_size")


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered points within 2 km of each other, directly or through a chain."""
    return colocated_groups(sites(spark, data_dir).select("site_id", "lat", "lon"))
