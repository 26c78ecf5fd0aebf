"""Great-circle distances and a 3-D grid for exact neighbour searches without all pairs.

Positions are mapped to unit vectors on the sphere. Two points whose chord is at most
``s`` lie in the same or adjacent cells of a cubic grid of side ``s``, so a search for
neighbours within ``s`` only has to look at the 27 cells around a point: an equi-join on
the cell key instead of a cross join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), km.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius :data:`EARTH_RADIUS_KM`."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2 * math.sin(min(math.pi, km / EARTH_RADIUS_KM) / 2)


def with_unit_vector(df: DataFrame, lat: str = "lat", lon: str = "lon", prefix: str = "") -> DataFrame:
    """Add the unit vector (x, y, z) of each position."""
    p, l_ = F.radians(F.col(lat)), F.radians(F.col(lon))
    return (
        df.withColumn(f"{prefix}x", F.cos(p) * F.cos(l_))
        .withColumn(f"{prefix}y", F.cos(p) * F.sin(l_))
        .withColumn(f"{prefix}z", F.sin(p))
    )


def cell_of(prefix: str, side: float) -> list[Column]:
    """Integer cell coordinates of a unit vector in a grid of the given side."""
    return [F.floor(F.col(f"{prefix}{a}") / side).cast("long") for a in "xyz"]


def neighbour_cells(prefix: str, side: float) -> Column:
    """Array of the 27 cells around (and including) a point's cell, as structs (cx, cy, cz)."""
    cx, cy, cz = cell_of(prefix, side)
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    return F.flatten(
        F.transform(
            offsets,
            lambda dx: F.flatten(
                F.transform(
                    offsets,
                    lambda dy: F.transform(
                        offsets,
                        lambda dz: F.struct(
                            (cx + dx).alias("cx"), (cy + dy).alias("cy"), (cz + dz).alias("cz")
                        ),
                    ),
                )
            ),
        )
    )
