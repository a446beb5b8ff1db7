"""The older trip export: one trips table across layouts, and a check of its text times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import legacy_time_form, parse_legacy_time

UNION_COLUMNS = [
    "layout",
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "date",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "usertype",
]


def legacy_as_trips(legacy: DataFrame) -> DataFrame:
    """Older-layout rows under the current column names, times parsed, no rider type."""
    started = parse_legacy_time("starttime")
    return legacy.select(
        F.lit("legacy").alias("layout"),
        F.lit(None).cast("string").alias("ride_id"),
        F.lit(None).cast("string").alias("rideable_type"),
        started.alias("started_at"),
        parse_legacy_time("stoptime").alias("ended_at"),
        F.to_date(started).alias("date"),
        "start_station_name",
        F.col("start_station_id").cast("string").alias("start_station_id"),
        "end_station_name",
        F.col("end_station_id").cast("string").alias("end_station_id"),
        F.col("start_station_latitude").cast("double").alias("start_lat"),
        F.col("start_station_longitude").cast("double").alias("start_lng"),
        F.col("end_station_latitude").cast("double").alias("end_lat"),
        F.col("end_station_longitude").cast("double").alias("end_lng"),
        F.lit(None).cast("string").alias("member_casual"),
        "usertype",
    )


def current_as_trips(rides: DataFrame) -> DataFrame:
    """Current-layout rows in the combined column order."""
    return rides.select(
        F.lit("current").alias("layout"),
        "ride_id",
        "rideable_type",
        "started_at",
        "ended_at",
        F.to_date("started_at").alias("date"),
        "start_station_name",
        "start_station_id",
        "end_station_name",
        "end_station_id",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "member_casual",
        F.lit(None).cast("string").alias("usertype"),
    )


def union_ride_layouts(rides: DataFrame, legacy: DataFrame) -> DataFrame:
    """All rows of both layouts with common names; copies stay. A narrow union, no shuffle."""
    return current_as_trips(rides).unionByName(legacy_as_trips(legacy))


def legacy_time_audit(legacy: DataFrame) -> DataFrame:
    """``field, form, values``: legacy time values counted by text form (incl. bad)."""
    values = legacy.select(
        F.inline(
            F.array(
                F.struct(F.lit("starttime").alias("field"), F.col("starttime").alias("text")),
                F.struct(F.lit("stoptime").alias("field"), F.col("stoptime").alias("text")),
            )
        )
    )
    return (
        values.select("field", legacy_time_form("text").alias("form"))
        .groupBy("field", "form")
        .agg(F.count(F.lit(1)).alias("values"))
    )
