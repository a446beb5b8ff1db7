"""Demand jobs over the trips table and the daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import demand as ops
from ridelens.operators.kpis import apply_dashboard_filters, headline_figures
from ridelens.operators.weather import daily_precipitation, daily_temperature
from ridelens.plans.common import daily_weather, observations
from ridelens.sources import tables
from ridelens.sources.weather import DEFAULT_STATION


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """``date, trip_count`` per start date."""
    return ops.daily_trip_counts(tables.rides(spark, root))


def daily_on_weather_calendar(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """``date, avgTemp, trip_count`` per weather date, 0 for days without trips."""
    return ops.daily_on_weather_calendar(tables.rides(spark, root), daily_weather(spark, root, station))


def daily_trend_7d(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """The headline trend: daily trips and temperature with seven-row rolling means."""
    return ops.daily_trend(tables.rides(spark, root), daily_weather(spark, root, station), 7)


def enrich_with_weather(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Every trip with its ``date`` and that day's ``avgTemp``."""
    return ops.enrich_with_weather(tables.rides(spark, root), daily_weather(spark, root, station))


def daily_mean_temperature(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Mean attached temperature per trip date."""
    return ops.daily_mean_temperature(enrich_with_weather(spark, root, station))


def coverage_counts(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """One-row data check of trips, weather days, daily rows and trip dates."""
    return ops.coverage_counts(tables.rides(spark, root), daily_weather(spark, root, station))


def calendar_grid(spark: SparkSession, root: str) -> DataFrame:
    """Rides per calendar day with year, month, ISO week and weekday, gaps filled with 0."""
    return ops.calendar_grid(tables.rides(spark, root))


def unusual_days(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Daily counts scored against the previous seven daily rows."""
    return ops.unusual_days(ops.daily_trip_counts(tables.rides(spark, root)), threshold)


def ridership_temperature_fit(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Least-squares fit of daily trips on temperature for weekdays and weekends."""
    return ops.ridership_temperature_fit(daily_trend_7d(spark, root, station))


def temperature_band_demand(
    spark: SparkSession, root: str, width: float = 5.0, station: str = DEFAULT_STATION
) -> DataFrame:
    """Mean daily trips per temperature band and day type."""
    return ops.temperature_band_demand(daily_trend_7d(spark, root, station), width)


def weather_smoother(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """A smooth curve of daily trips against temperature for weekdays and weekends."""
    return ops.weather_smoother(daily_trend_7d(spark, root, station))


def weather_precipitation_demand(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Daily trips against rain, snow and temperature, to show which unusual days were storms."""
    seen = observations(spark, root)
    counts = ops.daily_trip_counts(tables.rides(spark, root))
    return ops.precipitation_demand(counts, daily_precipitation(seen, station), daily_temperature(seen, station))


def weather_effect_model(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Rides that a degree, a millimetre of rain or snow, or a weekend adds, others being equal."""
    return ops.weather_effects(weather_precipitation_demand(spark, root, station))


def kpi_summary(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Headline figures for the whole period."""
    return headline_figures(enrich_with_weather(spark, root, station))


def filtered_kpis(
    spark: SparkSession,
    root: str,
    date_from: str | None = None,
    date_to: str | None = None,
    period: str | None = None,
    day_type: str | None = None,
    hours=None,
    rider: str | None = None,
    temp_band: tuple | None = None,
    station: str | None = None,
    weather_station: str = DEFAULT_STATION,
) -> DataFrame:
    """Headline figures for a dashboard selection; absent filters keep every row."""
    kept = apply_dashboard_filters(
        enrich_with_weather(spark, root, weather_station),
        date_from=date_from,
        date_to=date_to,
        period=period,
        day_type=day_type,
        hours=hours,
        rider=rider,
        temp_band=temp_band,
        station=station,
    )
    return headline_figures(kept)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Total rides by rider type, weekday or weekend, and hour of day."""
    return ops.hourly_profile(tables.rides(spark, root))


def trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Per trip: date, hour, weekend flag and duration in minutes."""
    return ops.trip_features(tables.rides(spark, root))


def member_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily member share with a seven-row rolling mean."""
    return ops.member_share_by_day(tables.rides(spark, root))


def dashboard_cube(spark: SparkSession, root: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Pre-aggregated dashboard cells per date, hour, rider type and start station."""
    return ops.dashboard_cube(tables.rides(spark, root), daily_weather(spark, root, station))
