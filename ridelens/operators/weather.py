"""Daily temperature from weather observations.

Inputs are the resolved observations of ``sources.weather.latest_observations``:
at most one value per (station, datatype, date). Values are stored in tenths of a
degree, hence the ``divisor``. All outputs have one row per date, so they are
small dimension tables (at most one row per calendar day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import row_mean, scale_temperature

TEMPERATURE_TYPES = ("TAVG", "TMIN", "TMAX")


def _pivot_day(observations: DataFrame, station: str, types) -> DataFrame:
    """One row per date of the station with one column per measurement type."""
    rows = observations.where(
        (F.col("station") == station) & F.col("datatype").isin(*types)
    )
    return rows.groupBy("date").agg(
        *[F.max(F.when(F.col("datatype") == t, F.col("value"))).alias(t) for t in types]
    )


def align_min_max(observations: DataFrame, station: str, divisor: float = 10) -> DataFrame:
    """Each day's TMIN and TMAX side by side (full outer alignment); NULL where absent."""
    day = _pivot_day(observations, station, ("TMIN", "TMAX"))
    return day.select(
        "date",
        scale_temperature("TMIN", divisor).alias("TMIN"),
        scale_temperature("TMAX", divisor).alias("TMAX"),
    )


def daily_temperature(
    observations: DataFrame,
    station: str,
    divisor: float = 10,
    fallback: str = "per_day",
) -> DataFrame:
    """Daily average temperature ``date, avgTemp`` for one station.

    ``fallback='per_day'``: TAVG where the day has one, else the mean of that day's
    TMIN and TMAX (a lone one is used as is).

    ``fallback='series'``: TAVG dates only if the station has any TAVG at all;
    otherwise the mean of TMIN and TMAX per day, and an error when either of those
    series is empty. Deciding which branch applies runs one small job.
    """
    if fallback == "per_day":
        day = _pivot_day(observations, station, TEMPERATURE_TYPES)
        avg = F.coalesce(
            scale_temperature("TAVG", divisor),
            row_mean(scale_temperature("TMIN", divisor), scale_temperature("TMAX", divisor)),
        )
        return day.select("date", avg.alias("avgTemp"))
    if fallback != "series":
        raise ValueError(f"fallback must be 'per_day' or 'series', not {fallback!r}")

    present = (
        observations.where(
            (F.col("station") == station) & F.col("datatype").isin(*TEMPERATURE_TYPES)
        )
        .groupBy("datatype")
        .count()
        .collect()
    )
    counts = {r["datatype"]: r["count"] for r in present}
    if counts.get("TAVG", 0) > 0:
        day = _pivot_day(observations, station, ("TAVG",))
        return day.select("date", scale_temperature("TAVG", divisor).alias("avgTemp"))
    empty = [t for t in ("TMIN", "TMAX") if counts.get(t, 0) == 0]
    if empty:
        raise ValueError(
            f"station {station} has no TAVG and no {' or '.join(empty)} observations"
        )
    day = _pivot_day(observations, station, ("TMIN", "TMAX"))
    avg = row_mean(scale_temperature("TMIN", divisor), scale_temperature("TMAX", divisor))
    return day.select("date", avg.alias("avgTemp"))


def daily_precipitation(observations: DataFrame, station: str) -> DataFrame:
    """``date, precipitation_mm, snow_mm`` of a station's days with rain or snow readings.

    0 is a dry day and NULL a missing reading. Values are stored in tenths.
    """
    day = _pivot_day(observations, station, ("PRCP", "SNOW"))
    day = day.select("date", (F.col("PRCP") / 10).alias("precipitation_mm"), (F.col("SNOW") / 10).alias("snow_mm"))
    return day.where("precipitation_mm is not null or snow_mm is not null")


def weather_coverage(
    observations: DataFrame,
    start: str = "2022-01-01",
    end: str = "2022-12-31",
) -> DataFrame:
    """Per (station, datatype): distinct days, first and last date, missing days in range.

    Repeated results count once. ``missing_days`` counts dates from ``start`` to
    ``end`` (inclusive) with no result.
    """
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    span = (hi - lo).days + 1
    in_range = F.col("date").between(F.lit(lo), F.lit(hi))
    return (
        observations.groupBy("station", "datatype")
        .agg(
            F.count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct(F.when(in_range, F.col("date"))).alias("_in_range"),
        )
        .select(
            "station",
            "datatype",
            "days",
            "first_date",
            "last_date",
            (F.lit(span) - F.col("_in_range")).cast("bigint").alias("missing_days"),
        )
    )
