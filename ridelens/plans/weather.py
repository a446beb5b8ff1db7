"""Weather jobs: flatten saved replies, derive daily temperature, check coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import weather as ops
from ridelens.plans.common import daily_weather, observations
from ridelens.workspace import run_folder
from ridelens.sources import tables
from ridelens.sources.csv_io import publish_csv, read_weather_csv
from ridelens.sources.weather import DEFAULT_STATION
from ridelens.sources.weather import weather_observations as flatten_replies


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per returned observation of each successful reply; repeats stay."""
    return flatten_replies(tables.weather_responses(spark, root))


def align_min_max(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """``date, TMIN, TMAX`` in degrees for one station, both sides kept."""
    return ops.align_min_max(observations(spark, root), station)


def daily_temperature_per_day(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """``date, avgTemp``: TAVG per day, falling back day by day to mean(TMIN, TMAX)."""
    return ops.daily_temperature(observations(spark, root), station, 10, "per_day")


def daily_temperature_series(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """``date, avgTemp`` from the TAVG series if the station has one, else TMIN/TMAX;
    raises when the fallback series is empty."""
    return ops.daily_temperature(observations(spark, root), station, 10, "series")


def build_daily_weather(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Store the daily weather table for a station and return it as stored.

    Failed and empty replies are ignored; the table is written as Parquet to a new
    run folder, which also cuts the lineage back to the JSON replies.
    """
    out = f"{run_folder(spark, 'daily_weather')}/weather"
    daily_weather(spark, root, station).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measurement: days, first and last date, missing days in 2022."""
    return ops.weather_coverage(flatten_replies(tables.weather_responses(spark, root)))


def weather_csv_round_trip(
    spark: SparkSession, root: str, station: str = DEFAULT_STATION, destination: str | None = None
) -> DataFrame:
    """Write the daily weather table as CSV (header ``date,avgTemp``) and read it back."""
    weather = daily_weather(spark, root, station).select("date", "avgTemp")
    out = publish_csv(weather, destination or run_folder(spark, "weather_csv"))
    return read_weather_csv(spark, out)
