"""The demand statistics report: several small tables written in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import demand, durations, stations
from ridelens.plans.common import daily_weather
from ridelens.sources import tables
from ridelens.workspace import materialize, run_folder


def demand_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Write top start stations, daily trips on the weather calendar, the duration
    summary and the hourly profiles as Parquet tables in one run folder.

    Returns ``table, path, rows`` for each written table, counted from the files.
    Station, daily and hourly tables come from one stored count cube, so the
    trips are scanned once for them and twice more for the exact duration
    quartiles.
    """
    rides = tables.rides(spark, root)
    weather = daily_weather(spark, root)
    out = run_folder(spark, "demand_statistics")
    cube = materialize(demand.demand_cube(rides), "demand_cube")
    start_counts = (
        cube.where(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(F.sum("rides").cast("bigint").alias("trips"))
    )
    parts = {
        "top_stations": stations.top_stations_from_counts(start_counts, 20),
        "daily_on_weather_calendar": demand.weather_calendar(demand.daily_counts_from_cube(cube), weather),
        "duration_summary": durations.duration_summary(rides),
        "hourly_profile": demand.hourly_profile_from_cube(cube),
    }
    summary = None
    for name, frame in parts.items():
        path = f"{out}/{name}"
        frame.write.mode("errorifexists").parquet(path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary
