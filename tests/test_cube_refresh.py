"""The streamed dashboard cube against one built afresh, across restarts and corrections."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ridelens.operators.cleaning import current_rides
from ridelens.streaming.cube_refresh import run_cube_stream

SCHEMA = "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, member_casual string, source_file string"


def built_afresh(rides):
    minutes = F.timestamp_diff("MICROSECOND", "started_at", "ended_at") / 6e7
    timed = F.expr("member_casual is not null") & (minutes > 1) & (minutes <= 120)
    cells = current_rides(rides).groupBy(F.to_date("started_at"), F.hour("started_at"), "member_casual", "start_station_name")
    return cells.agg(F.count("*"), F.count_if(timed), F.round(F.coalesce(F.sum(F.when(timed, minutes)), F.lit(0.0)), 6))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_follows_corrections_across_restarts(spark, scratch):
    draw = random.Random(1)
    source, progress = f"{scratch}/rides", f"{scratch}/progress"

    def deliver(month):
        made = []
        for _ in range(150):
            start = dt.datetime(2022, draw.randrange(1, 4), 1, draw.randrange(24))
            end = draw.choice([None, start + dt.timedelta(seconds=draw.randrange(-50, 9000))])
            made.append((f"r{draw.randrange(200)}", start, end, draw.choice([None, "A", "B"]), draw.choice([None, "member"]), f"2022{month:02}-x.csv"))
        spark.createDataFrame(made + made[:20], SCHEMA).coalesce(1).write.mode("append").parquet(source)

    # The later months come first.
    for months in ([3, 2], [1], [4, 4], []):
        for month in months:
            deliver(month)
        got = run_cube_stream(spark, source, progress, max_files_per_trigger=1)
        want = built_afresh(spark.read.parquet(source))
        assert rows(got.withColumn("duration_sum_min", F.round("duration_sum_min", 6))) == rows(want)


def test_repeated_batch_changes_nothing(spark, scratch):
    ride = [("r", dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1, 0, 30), "A", "member", "202201-x.csv")]
    spark.createDataFrame(ride, SCHEMA).write.parquet(f"{scratch}/rides")
    first = rows(run_cube_stream(spark, f"{scratch}/rides", f"{scratch}/progress"))
    spark.createDataFrame(ride, SCHEMA).write.mode("append").parquet(f"{scratch}/rides")
    assert rows(run_cube_stream(spark, f"{scratch}/rides", f"{scratch}/progress")) == first == [(dt.date(2022, 1, 1), 0, "member", "A", 1, 1, 30.0)]
