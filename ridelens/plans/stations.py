"""Station jobs: rankings by name, traffic by identity, density of starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import cleaning
from ridelens.operators import breaks, forecast, places, usage_types
from ridelens.operators import stations as ops
from ridelens.functions.columns import parse_legacy_time
from ridelens.plans.common import daily_weather
from ridelens.workspace import materialize, run_folder
from ridelens.sources import layouts, tables


def station_frequency(spark: SparkSession, root: str, column: str = "start_station_name") -> DataFrame:
    """Trips per station name on one side."""
    return ops.station_frequency(tables.rides(spark, root), column)


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per real station over both record layouts, and return the table."""
    trips = layouts.union_ride_layouts(tables.rides(spark, root), tables.legacy_rides(spark, root))
    return materialize(ops.station_directory(trips), "station-directory")


def top_stations(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest start stations by name, missing names left out."""
    return ops.top_stations(tables.rides(spark, root), n)


def top_stations_with_unknown(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest start stations, missing names counted as Unknown station."""
    return ops.top_stations_with_unknown(tables.rides(spark, root), n)


def top_start_and_end_stations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` start and top ``n`` end stations by name."""
    return ops.top_start_and_end_stations(tables.rides(spark, root), n)


def endpoint_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips starting and ending at each station identity."""
    return ops.endpoint_counts(tables.rides(spark, root))


def station_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Starts, ends and traffic per station identity for All, Member and Casual."""
    return ops.station_traffic(tables.rides(spark, root))


def scale_station_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Station traffic with a square-root marker size per rider segment."""
    return ops.scale_station_traffic(ops.station_traffic(tables.rides(spark, root)))


def station_traffic_map(spark: SparkSession, root: str) -> DataFrame:
    """Station layer of the flow map, stored as a table and returned as stored."""
    out = f"{run_folder(spark, 'station_layer')}/stations"
    ops.station_traffic_map(tables.rides(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def net_outflow_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by starts minus ends."""
    return ops.net_outflow_hotspots(tables.rides(spark, root))


def start_density(spark: SparkSession, root: str, cell: float = 0.005) -> DataFrame:
    """Starts per grid cell for all days, weekdays and weekends, stored as a table."""
    out = f"{run_folder(spark, 'start_density')}/density"
    ops.start_density(tables.rides(spark, root), cell).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def net_outflow_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Starts, ends and net outflow per station identity and hour of day."""
    return ops.net_outflow_by_hour(tables.rides(spark, root))


def station_stock_needs(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks that each station needs per day, counting each ride once."""
    return ops.station_stock_needs(cleaning.current_rides(tables.rides(spark, root)))


def expansion_zones(spark: SparkSession, root: str, cell: float = 0.005) -> DataFrame:
    """Areas where rides start or end away from any station, with the nearest station."""
    rides = cleaning.current_rides(tables.rides(spark, root))
    return places.expansion_zones(rides, station_directory(spark, root), cell)


def station_places(spark: SparkSession, root: str, reach: float = 100.0) -> DataFrame:
    """One row per real site of each station, joining positions up to ``reach`` metres apart."""
    return places.station_places(cleaning.current_rides(tables.rides(spark, root)), reach)


def demand_breaks(spark: SparkSession, root: str, penalty: float = 12.0) -> DataFrame:
    """Weeks in which a station's share of all rides shifted for good."""
    return breaks.demand_breaks(cleaning.current_rides(tables.rides(spark, root)), penalty)


def station_usage_types(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Group stations into at most ``k`` types by the hours of their departures and arrivals."""
    return usage_types.station_usage_types(cleaning.current_rides(tables.rides(spark, root)), k)


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Bikes of the older layout that were moved between two rides; exact copies of a ride count once."""
    rides = tables.legacy_rides(spark, root).distinct()
    times = [parse_legacy_time(c).alias(name) for c, name in (("starttime", "started_at"), ("stoptime", "ended_at"))]
    return places.bike_relocations(rides.select("bikeid", "start_station_id", "end_station_id", *times))


def station_demand_forecast(spark: SparkSession, root: str, cutoff: str = "2022-12-04") -> DataFrame:
    """Expected and actual departures per station for the 28 days from ``cutoff`` on."""
    rides = cleaning.current_rides(tables.rides(spark, root))
    return forecast.station_demand_forecast(rides, daily_weather(spark, root), dt.date.fromisoformat(cutoff))
