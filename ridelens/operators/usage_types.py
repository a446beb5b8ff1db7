"""Types of stations by their daily rhythm, from distributed k-means on hourly profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.stations import station_key
from ridelens.workspace import materialize

HOURS = 48
# Independent starts that run side by side; the best one counts.
STARTS = 24
MAX_ROUNDS = 200


def station_profiles(rides: DataFrame) -> DataFrame:
    """``station_key, uses, profile``: shares of departures in hours 0 to 23, then of arrivals."""
    sides = [
        F.struct(station_key(f"{side}_station_name").alias("station_key"), (F.hour(at) + shift).alias("slot"))
        for side, at, shift in (("start", "started_at", 0), ("end", "ended_at", 24))
    ]
    slots = rides.select(F.inline(F.array(*sides))).where("station_key != '' and slot is not null")
    counts = slots.groupBy("station_key").agg(F.count("*").alias("uses"), *[F.count_if(F.col("slot") == k).alias(f"n{k}") for k in range(HOURS)])
    return counts.select("station_key", "uses", F.array(*[F.col(f"n{k}") / F.col("uses") for k in range(HOURS)]).alias("profile"))


def matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy(zero_copy_only=False).reshape(-1, HOURS)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each of ``starts x k`` centres; unused centres are infinitely far."""
    flat = centres.reshape(-1, HOURS)
    return np.stack([np.nan_to_num(((points - c) ** 2).sum(axis=1), nan=np.inf) for c in flat], axis=1).reshape(len(points), *centres.shape[:2])


def draw(keys: np.ndarray, seed: int) -> np.ndarray:
    """A number between 0 and 1 per key and seed, the same in any order of rows."""
    mixed = keys.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53


def seeded(profiles: DataFrame, k: int) -> np.ndarray:
    """First centres of every start: stations drawn with a chance that grows with their distance to those drawn."""
    centres = np.full((STARTS, k, HOURS), np.nan)
    for step in range(k):

        def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, keys = matrix(batch.column("profile")), batch.column("draw").to_numpy()
                far = squared_distances(points, centres).min(axis=2) if step else np.ones((len(points), STARTS))
                for start in range(STARTS):
                    # The first to arrive wins; waiting times shrink with the distance.
                    times = -np.log(draw(keys, start * k + step + 1) + 1e-300) / np.maximum(far[:, start], 1e-300)
                    times[far[:, start] <= 1e-24] = np.inf
                    if len(times) and np.isfinite(times.min()):
                        i = int(times.argmin())
                        yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "time": [times[i]], "profile": [points[i]]})

        winners = profiles.mapInArrow(race, "start int, time double, profile array<double>")
        # One row per start.
        for start, profile in winners.groupBy("start").agg(F.min(F.struct("time", "profile"))["profile"]).collect():
            centres[start, step] = profile
    return centres


def moved(profiles: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of the profiles nearest to each centre, and each start's sum of squared distances."""
    starts, k, _ = centres.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((starts, k, HOURS + 2))
        for batch in batches:
            points = matrix(batch.column("profile"))
            far = squared_distances(points, centres)
            nearest = far.argmin(axis=2)
            for start in range(starts):
                for c in range(k):
                    mine = nearest[:, start] == c
                    total[start, c] += [*points[mine].sum(axis=0), mine.sum(), far[mine, start, c].sum()]
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    # One row per number of the centres, however many stations there are.
    rows = profiles.mapInArrow(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = rows.sort_values("place")["value"].to_numpy().reshape(starts, k, HOURS + 2)
    members = total[:, :, HOURS : HOURS + 1]
    return np.where(members > 0, total[:, :, :HOURS] / np.maximum(members, 1), np.nan), total[:, :, HOURS + 1].sum(axis=1)


def station_usage_types(rides: DataFrame, k: int = 5) -> DataFrame:
    """``station_key, uses, type, type_profile``: at most ``k`` types of stations with a similar day.

    Several starts of k-means run side by side over the stations' profiles, each pass serving
    all; the one with the smallest squared distances is followed until no station changes its
    type. Draws depend on the stations' names alone. Types are numbered by their profiles.
    """
    profiles = materialize(station_profiles(rides).withColumn("draw", F.xxhash64("station_key")), "station-profiles")
    if profiles.isEmpty():
        return profiles.select("station_key", "uses", F.lit(1).alias("type"), F.col("profile").alias("type_profile"))
    centres = seeded(profiles, k)
    for _ in range(MAX_ROUNDS):
        better, costs = moved(profiles, centres)
        shift = np.nanmax(np.abs(better - centres), axis=(1, 2), initial=0)
        centres = better
        if shift.max() < 1e-12:
            break
    best = centres[int(np.argmin(np.round(costs, 12)))]
    best = np.array(sorted(c for c in best.tolist() if not np.isnan(c[0])))

    @F.arrow_udf("int")
    def nearest_type(column: pa.Array) -> pa.Array:
        return pa.array(squared_distances(matrix(column), best[None])[:, 0].argmin(axis=1).astype(np.int32))

    typed = profiles.select("station_key", "uses", nearest_type("profile").alias("at"))
    return typed.select("station_key", "uses", (F.col("at") + 1).alias("type"), F.get(F.lit(best.tolist()), F.col("at")).alias("type_profile"))
