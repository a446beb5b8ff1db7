"""Saved weather-service replies to observation rows.

A reply body is JSON: ``{"metadata": {...}, "results": [{date, datatype, station,
attributes, value}, ...]}``. Failed replies (status other than 200) and bodies
without a ``results`` array give no rows. The replies table is small (one row per
request), so parsing it is cheap; the observation table it yields has at most one
row per station, measurement and day once repeats are resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import parse_date

RESULTS_TYPE = (
    "array<struct<date: string, datatype: string, station: string, attributes: string, value: double>>"
)
# Schema of a reply body as a JSON column, and of a saved reply file.
BODY_SCHEMA = f"struct<results: {RESULTS_TYPE}>"
FILE_SCHEMA = f"results {RESULTS_TYPE}"

DEFAULT_STATION = "GHCND:USW00090001"


def weather_observations(responses: DataFrame) -> DataFrame:
    """One row per returned observation of each successful reply; repeats stay.

    Columns: response_id, requested_at, station, datatype, date, attributes, value.
    ``date`` is the first ten characters of the result's date text; ``value`` is raw.
    """
    ok = responses.where(F.col("http_status") == 200).select(
        "response_id",
        "requested_at",
        F.from_json("body", BODY_SCHEMA).getField("results").alias("results"),
    )
    obs = ok.where(F.col("results").isNotNull()).select(
        "response_id", "requested_at", F.inline("results")
    )
    return obs.select(
        "response_id",
        "requested_at",
        "station",
        "datatype",
        parse_date(F.substring("date", 1, 10)).alias("date"),
        "attributes",
        F.col("value").cast("double").alias("value"),
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Resolve repeats: per (station, datatype, date) the latest reply's value wins.

    Identical repeats count once; a later re-fetch with revised values replaces the
    earlier one. Ties on ``requested_at`` fall to the larger response id, so the
    choice is repeatable. Rows without a date are dropped.
    """
    latest = F.max(F.struct("requested_at", "response_id", "value"))
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("station", "datatype", "date")
        .agg(latest.getField("value").alias("value"))
    )


def read_weather_json(
    spark,
    path: str,
    station: str | None = None,
    start: str | None = None,
    end: str | None = None,
    datatypes=None,
) -> DataFrame:
    """Observations from saved reply files (one JSON document per file).

    Selects by station, inclusive date range and measurement types; a reply
    without ``results`` gives no rows. Columns: station, datatype, date,
    attributes, value.
    """
    import datetime as dt

    replies = spark.read.schema(FILE_SCHEMA).option("multiLine", "true").json(path)
    obs = replies.where(F.col("results").isNotNull()).select(F.inline("results"))
    obs = obs.select(
        "station",
        "datatype",
        parse_date(F.substring("date", 1, 10)).alias("date"),
        "attributes",
        F.col("value").cast("double").alias("value"),
    )
    if station is not None:
        obs = obs.where(F.col("station") == station)
    if start is not None:
        obs = obs.where(F.col("date") >= F.lit(dt.date.fromisoformat(start)))
    if end is not None:
        obs = obs.where(F.col("date") <= F.lit(dt.date.fromisoformat(end)))
    if datatypes is not None:
        obs = obs.where(F.col("datatype").isin(*list(datatypes)))
    return obs
