"""Named Parquet tables under one folder, and the column sets of the trip layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the current trip layout, in stored order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "source_file",
]

# The six columns that identify a directed origin-destination flow.
FLOW_KEY = [
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_name",
    "end_lat",
    "end_lng",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def rides(spark: SparkSession, root: str) -> DataFrame:
    """Current-layout trip records, one row per delivered record (copies included)."""
    return read_table(spark, root, "rides")


def legacy_rides(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout trip records with text times."""
    return read_table(spark, root, "legacy_rides")


def trip_archives(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded files as a binary listing: path, modification_time, length, content."""
    return read_table(spark, root, "trip_archives")


def weather_responses(spark: SparkSession, root: str) -> DataFrame:
    """Saved replies of the daily-observations web service."""
    return read_table(spark, root, "weather_responses")
