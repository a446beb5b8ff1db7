"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.weather import daily_temperature
from ridelens.sources import tables
from ridelens.sources.weather import DEFAULT_STATION, latest_observations, weather_observations


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Resolved weather observations: the latest reply's value per station, type and day."""
    return latest_observations(weather_observations(tables.weather_responses(spark, root)))


def daily_weather(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """The weather table ``date, avgTemp`` for a station: TAVG, else mean of TMIN and TMAX."""
    return daily_temperature(observations(spark, root), station, divisor=10, fallback="per_day")
