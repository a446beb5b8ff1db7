"""Streaming jobs over the trips table: daily counts, current rides, the dashboard cube and empty stations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import cleaning
from ridelens.operators.joins import join_small
from ridelens.operators.stations import station_stock_needs
from ridelens.plans.common import daily_weather
from ridelens.sources.weather import DEFAULT_STATION
from ridelens.streaming.cube_refresh import run_cube_stream
from ridelens.streaming.current_rides import run_current_rides_stream
from ridelens.streaming.daily_counts import run_daily_count_stream
from ridelens.streaming.station_balance import run_station_balance_stream
from ridelens.sources.tables import rides
from ridelens.workspace import materialize, shared_folder


def _trips_source(root: str) -> str:
    """The trips table as a stream source.

    The file source lists a folder or a glob; the brace glob names exactly the trips table
    among the other tables of ``root``.
    """
    return f"{root.rstrip('/')}/{{rides.parquet}}"


def _progress_folder(spark: SparkSession, root: str, job: str) -> str:
    """The folder below the shared one where a job keeps its progress over ``root``."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/ridelens-streams/{job}-{name}"


def stream_daily_trip_counts(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Stream the trips files, keeping daily counts and progress in a folder.

    Runs with the same ``progress`` folder go on where the last one stopped and read only
    new files. Without one, each tables folder has its own under the shared folder.
    """
    return run_daily_count_stream(spark, _trips_source(root), progress or _progress_folder(spark, root, "daily-counts"))


def current_rides(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Stream the trips files into a table with one current row per ride.

    ``progress`` works as in ``stream_daily_trip_counts``.
    """
    return run_current_rides_stream(spark, _trips_source(root), progress or _progress_folder(spark, root, "current-rides"))


def cube_refresh(spark: SparkSession, root: str, progress: str | None = None, station: str = DEFAULT_STATION) -> DataFrame:
    """Stream the trips files into the dashboard cube, counting each ride once, and store the cube.

    ``progress`` works as in ``stream_daily_trip_counts``.
    """
    cube = run_cube_stream(spark, _trips_source(root), progress or _progress_folder(spark, root, "dashboard-cube"))
    return materialize(join_small(cube, daily_weather(spark, root, station).select("date", "avgTemp"), "date", "left"), "dashboard-cube").select(
        "date", "hour", "member_casual", "start_station_name", "rides", "timed_rides", "duration_sum_min", "avgTemp"
    )


def live_station_balance(spark: SparkSession, root: str, progress: str | None = None, patience_minutes: int = 30) -> DataFrame:
    """Stream the trips files into warnings about stations that stayed without bikes.

    Each station starts the day with the bikes that are enough on nine days of ten, at least
    one, so warnings mark the unusual days. ``progress`` works as in ``stream_daily_trip_counts``.
    """
    needs = station_stock_needs(cleaning.current_rides(rides(spark, root)))
    usual = F.greatest(F.ceil(F.percentile("bikes_needed", F.lit(0.9))), F.lit(1))
    stock = materialize(needs.groupBy("station_key").agg(usual.cast("long").alias("bikes")), "station-stock")
    folder = progress or _progress_folder(spark, root, f"station-balance-{patience_minutes}")
    return run_station_balance_stream(spark, _trips_source(root), stock, folder, patience_minutes)
