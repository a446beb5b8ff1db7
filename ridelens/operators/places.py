"""Where rides meet stations: zones without a station, and the places of each station."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import duration_minutes, trip_date
from ridelens.operators.components import components
from ridelens.operators.geo import EARTH_RADIUS_M, cube, distance_m, nearest, on_sphere, present
from ridelens.operators.stations import station_key
from ridelens.workspace import materialize


def ride_ends(rides: DataFrame) -> DataFrame:
    """``side, station_key, lat, lon, at``: both ends of every ride that have a position."""
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            station_key(f"{side}_station_name").alias("station_key"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lng").alias("lon"),
            F.col(at).alias("at"),
        )
        for side, at in (("start", "started_at"), ("end", "ended_at"))
    ]
    return rides.select(F.inline(F.array(*sides))).where(present("lat", "lon"))


def expansion_zones(rides: DataFrame, stations: DataFrame, cell: float = 0.005) -> DataFrame:
    """Grid cells where rides start or end away from any station, with the nearest station.

    Such an end has a position but no station name. Cells are ``cell`` degrees wide, and the
    distance runs from the middle of the cell. ``stations`` has ``station_key, lat, lon``.
    """
    dockless = ride_ends(rides).where("station_key is null or station_key = ''")
    cells = dockless.groupBy(
        F.floor(F.col("lat") / F.lit(cell)).alias("cell_lat"), F.floor(F.col("lon") / F.lit(cell)).alias("cell_lng")
    ).agg(F.count_if(F.col("side") == "start").alias("starts"), F.count_if(F.col("side") == "end").alias("ends"))
    middle = [((F.col(c) + 0.5) * F.lit(cell)).alias(name) for c, name in (("cell_lat", "lat"), ("cell_lng", "lon"))]
    cells = materialize(cells.select("*", *middle), "dockless-cells")
    places = stations.where(present("lat", "lon")).select(F.col("station_key").alias("place"), "lat", "lon")
    return nearest(cells, places, ["cell_lat", "cell_lng"]).select(
        "cell_lat", "cell_lng", "starts", "ends", F.col("place").alias("nearest_station"), "distance_m"
    )


# Positions in one cube of this part of the reach are always within reach of each other,
# and those within reach are at most two cubes apart.
CUBE_PART = 0.55
# Two cubes are compared by parts of them that get finer: name, side as a part of the reach, and next part.
SMALL_PART = CUBE_PART / 16
PARTS = (("cube", CUBE_PART, "quarter"), ("quarter", CUBE_PART / 4, "small"), ("small", SMALL_PART, "spot"))


def near_cubes(positions: DataFrame, reach: float) -> DataFrame:
    """``a, b``: cubes of one station between which some two positions are within reach.

    One position per cube decides most pairs of cubes. Those still open are compared by one
    position for each of their quarters, then of their small cubes, and in the end by all
    positions. Each time only parts that can hold the answer to an open pair are divided.
    """
    quarter = F.struct(*[F.floor(F.col("small")[c] / 4).alias(c) for c in "xyz"])
    positions = positions.select("*", quarter.alias("quarter"), F.struct("lat", "lon").alias("spot"))
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    around = F.array(*[F.struct(*[(F.col("cube_a")[c] + d).alias(c) for c, d in zip("xyz", step)]) for step in steps])
    apart = distance_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    ends = ["station_key", "cube_a", "cube_b"]

    def sides(part: str, finer: str) -> list[DataFrame]:
        """One position for every ``finer`` part of a ``part``, with columns named for each side of a pair."""
        ones = positions.select("station_key", F.col(part).alias("part"), F.col(finer).alias("finer"), "lat", "lon")
        if finer != "spot":  # positions are distinct already
            # Two numbers are aggregated by hash, where a struct of them would have all positions sorted.
            ones = ones.groupBy("station_key", "part", "finer").agg(F.min("lat").alias("lat"), F.min_by("lon", "lat").alias("lon"))
        return [ones.select("station_key", *[F.col(c).alias(f"{c}_{side}") for c in ("part", "finer", "lat", "lon")]) for side in "ab"]

    left, right = [table.withColumnRenamed(f"part_{side}", f"cube_{side}") for table, side in zip(sides("cube", "cube"), "ab")]
    pairs = left.withColumn("cube_b", F.explode(around)).join(right, ["station_key", "cube_b"])
    linked = []
    for part, side, finer in PARTS:
        parts = [F.col(f"finer_{s}").alias(f"part_{s}") for s in "ab"]
        pairs = materialize(pairs.select(*ends, *parts, apart.alias("apart")), "station-cubes")
        linked.append(pairs.where(F.col("apart") <= reach).select(*ends).distinct())
        # Two parts span at most this much more than their two positions are apart.
        margin = 4 * side * reach
        unsure = pairs.where((F.col("apart") > reach) & (F.col("apart") <= reach + margin)).join(linked[-1], ends, "leftanti")
        left, right = sides(part, finer)
        pairs = unsure.join(left, ["station_key", "part_a"]).join(right, ["station_key", "part_b"])
    linked.append(pairs.where(apart <= reach).select(*ends).distinct())
    return reduce(DataFrame.unionByName, linked).select(
        *[F.struct("station_key", F.col(f"cube_{s}").alias("cube")).alias(s) for s in "ab"]
    )


def station_places(rides: DataFrame, reach: float = 100.0) -> DataFrame:
    """One row per real site of each station, whatever positions its rides report.

    Positions of one station belong to one site if a chain of them joins them with no step
    above ``reach`` metres. Sites are numbered by their uses, ties by their smallest position.
    Rides are reduced to distinct positions first; positions that lie close together share a
    cube and are joined without being compared.
    """
    uses = ride_ends(rides).where("station_key != ''").groupBy("station_key", "lat", "lon").agg(
        F.count("*").alias("uses"), F.min(trip_date("at")).alias("first"), F.max(trip_date("at")).alias("last")
    )
    at = on_sphere(F.col("lat"), F.col("lon"))
    unit = reach / EARTH_RADIUS_M
    positions = uses.withColumn("at", at).select(
        "*", cube(F.col("at"), CUBE_PART * unit).alias("cube"), cube(F.col("at"), SMALL_PART * unit).alias("small")
    )
    positions = materialize(positions, "station-positions")
    node = F.struct("station_key", "cube")
    roots = components(near_cubes(positions, reach))
    sited = positions.withColumn("node", node).join(roots, "node", "left").withColumn("site", F.coalesce("root", "node"))
    sites = sited.groupBy("station_key", "site").agg(
        (F.sum(F.col("lat") * F.col("uses")) / F.sum("uses")).alias("lat"),
        (F.sum(F.col("lon") * F.col("uses")) / F.sum("uses")).alias("lon"),
        F.sum("uses").alias("uses"),
        F.count("*").alias("positions"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.min(F.struct(sited["lat"], sited["lon"])).alias("smallest"),
    )
    order = Window.partitionBy("station_key").orderBy(F.desc("uses"), "smallest")
    return sites.select(
        "station_key", F.row_number().over(order).alias("place"), "lat", "lon", "uses", "positions", "first_seen", "last_seen"
    )


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Bikes that start elsewhere than they last ended, so somebody moved them in between.

    ``rides`` has ``bikeid, started_at, ended_at, start_station_id, end_station_id``. Each bike's
    rides are followed in order of time; a ride without an end station leads nowhere.
    """
    order = ["started_at", "ended_at", "start_station_id", "end_station_id"]
    in_order = Window.partitionBy("bikeid").orderBy(*[F.asc_nulls_first(c) for c in order])
    following = rides.where("started_at is not null").select(
        "bikeid",
        F.col("end_station_id").alias("from_station_id"),
        F.lead("start_station_id").over(in_order).alias("to_station_id"),
        F.col("ended_at").alias("parked_at"),
        F.lead("started_at").over(in_order).alias("taken_at"),
    )
    return following.where("from_station_id != to_station_id").withColumn("idle_min", duration_minutes("parked_at", "taken_at"))
