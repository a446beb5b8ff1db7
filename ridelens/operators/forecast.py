"""Expected departures per station for the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import day_type
from ridelens.operators.joins import join_bounded
from ridelens.operators.stations import station_key
from ridelens.workspace import materialize


def station_demand_forecast(rides: DataFrame, weather: DataFrame, cutoff: dt.date, days: int = 28, recent_weeks: int = 8) -> DataFrame:
    """``station_key, date, expected, actual`` for ``days`` days from ``cutoff`` on.

    The whole network's rides on a day follow from its temperature, by a line fitted to the
    days before the cutoff for weekdays and weekends apart, moved to the level of the recent
    weeks. A station gets its recent share of them, which is steadier than its own few rides.
    ``weather`` has ``date, avgTemp`` and stands in for a weather forecast.
    """
    start = F.lit(cutoff)
    rows = rides.select(station_key("start_station_name").alias("station_key"), F.to_date("started_at").alias("date"))
    daily = materialize(rows.where("station_key != '' and date is not null").groupBy("station_key", "date").count(), "daily-departures")
    before, recent = daily.where(F.col("date") < start), F.col("date") >= F.date_sub(start, 7 * recent_weeks)

    # One row per date from here on, and one per day type after fitting.
    network = before.groupBy("date").agg(F.sum("count").alias("rides")).join(weather, "date", "left").withColumn("day_type", day_type("date"))
    lines = network.groupBy("day_type").agg(
        F.coalesce(F.regr_slope("rides", "avgTemp"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.avg(F.when(recent, F.col("rides"))), F.avg("rides")).alias("level"),
        F.coalesce(F.avg(F.when(recent, F.col("avgTemp"))), F.avg("avgTemp")).alias("usual"),
    )
    ahead = network.sparkSession.range(1).select(F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("date"))
    ahead = ahead.join(weather, "date", "left").withColumn("day_type", day_type("date")).join(lines, "day_type", "left")
    warmer = F.coalesce(F.col("avgTemp") - F.col("usual"), F.lit(0.0))
    overall = F.coalesce(F.greatest(F.col("level") + F.col("slope") * warmer, F.lit(0.0)), F.lit(0.0))
    # One array with a figure per day ahead, for every station.
    plan = ahead.agg(F.sort_array(F.collect_list(F.struct("date", overall.alias("rides")))).alias("plan"))

    stations = before.groupBy("station_key").agg(F.sum(F.when(recent, F.col("count")).otherwise(0)).alias("own"))
    total = stations.agg(F.greatest(F.sum("own"), F.lit(1)).alias("every"))
    shares = join_bounded(join_bounded(stations.withColumn("one", F.lit(1)), total.withColumn("one", F.lit(1)), "one"), plan.withColumn("one", F.lit(1)), "one")
    expected = shares.select("station_key", F.col("own") / F.col("every"), F.inline("plan")).toDF("station_key", "share", "date", "rides")
    actual = daily.where((F.col("date") >= start) & (F.col("date") < F.date_add(start, days)))
    return expected.join(actual, ["station_key", "date"], "left").select(
        "station_key", "date", (F.col("share") * F.col("rides")).alias("expected"), F.coalesce("count", F.lit(0)).alias("actual")
    )
