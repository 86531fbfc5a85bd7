"""Proximity join on the sphere as an equi-join.

A condition like ``distance(a, b) <= max_km`` plans as a nested loop over
both inputs. Instead each point becomes a 3-D position (km) on the sphere
of radius 6371 km and is bucketed into cubes of side ``max_km``. A chord
is never longer than its arc, so two points within ``max_km`` along the
surface lie in the same or adjacent cubes: the left side is expanded to
its 27 neighbouring cubes, equi-joined on the cube id and filtered by the
exact great-circle distance. No pair is lost, and the shuffle carries 27
copies of the smaller station table rather than a cross product.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.expressions import EARTH_RADIUS_KM, haversine_km
from wellspring.session import write_scratch

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cube(lat: F.Column, lon: F.Column, side_km: float) -> list[F.Column]:
    phi, lmb = F.radians(lat), F.radians(lon)
    x = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lmb)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lmb)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(phi)
    return [F.floor(c / F.lit(side_km)).cast("bigint") for c in (x, y, z)]


def within_distance(
    left: DataFrame, right: DataFrame, max_km: float, left_prefix: str = "l_", right_prefix: str = "r_"
) -> DataFrame:
    """All (left, right) row pairs whose points are at most ``max_km`` apart.

    Both inputs need ``latitude`` and ``longitude``; rows missing either are
    never within distance. Output columns are the inputs' columns with the
    given prefixes, plus ``distance_km`` (unrounded).
    """
    if max_km <= 0:
        raise ValueError("max_km must be positive")
    lcols = [F.col(c).alias(left_prefix + c) for c in left.columns]
    rcols = [F.col(c).alias(right_prefix + c) for c in right.columns]
    l = left.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*lcols)
    r = right.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*rcols)
    lx, ly, lz = _cube(F.col(left_prefix + "latitude"), F.col(left_prefix + "longitude"), max_km)
    rx, ry, rz = _cube(F.col(right_prefix + "latitude"), F.col(right_prefix + "longitude"), max_km)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS])
    l = l.withColumn("_off", F.explode(offsets)).select(
        "*",
        (lx + F.col("_off")[0]).alias("_cx"),
        (ly + F.col("_off")[1]).alias("_cy"),
        (lz + F.col("_off")[2]).alias("_cz"),
    ).drop("_off")
    r = r.select("*", rx.alias("_cx"), ry.alias("_cy"), rz.alias("_cz"))
    j = l.join(r, ["_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")
    d = haversine_km(
        F.col(left_prefix + "latitude"),
        F.col(left_prefix + "longitude"),
        F.col(right_prefix + "latitude"),
        F.col(right_prefix + "longitude"),
    )
    return j.withColumn("distance_km", d).where(F.col("distance_km") <= max_km)


def nearest(left: DataFrame, right: DataFrame, k: int, key: str, start_km: float = 25.0) -> DataFrame:
    """The ``k`` rows of ``right`` nearest to each row of ``left``; equal distances by ``key``, which is unique on both sides.

    Columns as of ``within_distance``. The search radius starts at ``start_km`` and
    doubles for rows that have too few neighbours within it, so each join
    meets only rows close to each other. All ``k`` lie within the radius that holds
    that many, so none is missed. Fewer are returned if ``right`` has fewer.
    """
    found = None
    radius = start_km
    while True:
        last = radius >= pi * EARTH_RADIUS_KM  # no two points are further apart
        order = Window.partitionBy(f"l_{key}").orderBy("distance_km", f"r_{key}")
        near = within_distance(left, right, radius).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
        near = write_scratch(near, "nearest")
        full = near.where(F.col("_n") == k).select(F.col(f"l_{key}").alias(key))
        done = near if last else near.join(full, near[f"l_{key}"] == full[key], "left_semi")
        found = done if found is None else found.union(done)
        left = write_scratch(left.join(full, key, "left_anti"), "without-neighbours")
        if last or left.isEmpty():
            return found.drop("_n")
        radius *= 2
