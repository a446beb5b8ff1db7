"""Distances on the globe and searches among positions, without comparing all pairs.

Positions are also handled as points on the unit sphere. There a straight line between two
points grows with their distance on the ground everywhere, poles and date line included, and
space divides into cubes that Spark can join on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.joins import DEFAULT_BROADCAST_ROWS

EARTH_RADIUS_M = 6_371_000.0

# Each level divides a cube into four parts per side; those of the last are about 200 m wide.
LEVELS = 8
# Cubes a little beyond the best distance stay in the search, so that rounding loses none.
SLACK = 1e-9


def present(lat: str, lon: str) -> Column:
    """Whether both coordinates are present as numbers."""
    return F.coalesce(F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres."""
    rise, turn = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    part = rise * rise + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * turn * turn
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def on_sphere(lat: Column, lon: Column) -> Column:
    """``x, y, z`` of a position on the unit sphere."""
    a, b = F.radians(lat), F.radians(lon)
    return F.struct((F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z"))


def cube(point: Column, side: float) -> Column:
    """The cube of a given side that holds a point, as three whole numbers."""
    return F.struct(*[F.floor((point[c] + 1) / F.lit(side)).alias(c) for c in "xyz"])


def squared(a: Column, b: Column) -> Column:
    """Squared straight distance between two points."""
    return sum((a[c] - b[c]) * (a[c] - b[c]) for c in "xyz")


def squared_to_cube(point: Column, cube: Column, side: float) -> Column:
    """Squared straight distance from a point to the nearest spot of a cube, 0 inside it."""

    def gap(c: str) -> Column:
        low = cube[c] * F.lit(side) - 1
        return F.greatest(low - point[c], point[c] - low - F.lit(side), F.lit(0.0))

    return sum(gap(c) * gap(c) for c in "xyz")


def nearest(targets: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place`` and ``distance_m``, the place nearest to each target at any distance.

    ``targets`` has ``keys``, which name a row, and ``lat, lon``; ``places`` has ``place, lat,
    lon``. Ties go to the smallest place; without places both are NULL. The search narrows
    down from the whole globe: of the cubes that hold places, each step keeps those that may
    hold a nearer one than the nearest known so far. So a target is compared with a few cubes
    per level, however many places there are and however far off they lie.
    """
    places = places.select("place", F.struct("lat", "lon").alias("position"), on_sphere(F.col("lat"), F.col("lon")).alias("at"))
    few = places.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
    sized = F.broadcast if few else (lambda table: table)
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in "xyz"])
    near = targets.select(*keys, F.struct("lat", "lon").alias("own"), on_sphere(F.col("lat"), F.col("lon")).alias("point"), root.alias("parent"))
    of_target = Window.partitionBy(*keys)
    for level in range(1, LEVELS + 1):
        side = 2.0 * 4.0**-level
        cubes = places.groupBy(cube(F.col("at"), side).alias("cube")).agg(F.min("at").alias("one"))
        # The root holds everything, the far faces of the sphere included.
        parent = root if level == 1 else F.struct(*[F.floor(F.col("cube")[c] / 4).alias(c) for c in "xyz"])
        near = near.join(sized(cubes.withColumn("parent", parent)), "parent")
        near = near.withColumn("best", F.min(squared(F.col("point"), F.col("one"))).over(of_target))
        near = near.where(squared_to_cube(F.col("point"), F.col("cube"), side) <= F.col("best") * (1 + SLACK) + SLACK**2)
        near = near.select(*keys, "own", "point", F.col("cube").alias("parent"))
    found = near.join(sized(places.withColumn("parent", cube(F.col("at"), side))), "parent")
    metres = distance_m(F.col("own.lat"), F.col("own.lon"), F.col("position.lat"), F.col("position.lon"))
    best = found.groupBy(*keys).agg(F.min(F.struct(metres.alias("distance_m"), "place")).alias("best"))
    return targets.join(best.select(*keys, "best.place", "best.distance_m"), keys, "left")
