"""The dashboard's pre-aggregated table, kept right while rides arrive late, twice or corrected.

Each micro-batch is compared with the versions of its rides stored so far. A ride that is new
or newer is stored; what it adds to its cell, and what its earlier version takes from the cell
where that one stood, is written as changes per cell. The table is the sum of all changes, so no
run reads old rides again except those that were delivered anew. Durations are summed in whole
microseconds, which leaves nothing behind when a ride is taken out.

An attempt counts once it is recorded in ``finished``. A batch that runs twice finds its own
rides stored and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.columns import hour_of_day, trip_date
from ridelens.operators.cleaning import current_rides
from ridelens.operators.joins import join_small

CELL = ["date", "hour", "member_casual", "start_station_name"]
CHANGE = "date date, hour int, member_casual string, start_station_name string, rides long, timed_rides long, micros long"
MINUTE = 60_000_000


def contribution(ride: str, sign: int) -> Column:
    """What a ride adds to its cell, or takes from it."""
    start, end, rider = (F.col(f"{ride}.{c}") for c in ("started_at", "ended_at", "member_casual"))
    micros = F.timestamp_diff("MICROSECOND", start, end)
    timed = F.coalesce(rider.isNotNull() & (micros > MINUTE) & (micros <= 120 * MINUTE), F.lit(False))
    return F.struct(
        trip_date(start).alias("date"),
        hour_of_day(start).alias("hour"),
        rider.alias("member_casual"),
        F.col(f"{ride}.start_station_name").alias("start_station_name"),
        F.lit(sign).cast("long").alias("rides"),
        F.when(timed, sign).otherwise(0).cast("long").alias("timed_rides"),
        F.when(timed, micros * sign).otherwise(0).alias("micros"),
    )


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in ("rides", "timed_rides", "micros")])


def run_cube_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int = 1_000) -> DataFrame:
    """Take in the files under ``source`` that are new since the last run, and return the whole cube.

    Columns: date, hour, member_casual, start_station_name, rides, timed_rides and
    duration_sum_min; the last two cover complete rides of more than 1 and up to 120 minutes.
    """
    trips = spark.read.parquet(source).schema
    stored_schema = f"now struct<{','.join(f'`{f.name}`:{f.dataType.simpleString()}' for f in trips)}>"

    def finished(kind: str, schema: str) -> DataFrame:
        """What all finished attempts wrote; their list has one row per micro-batch."""
        log = spark.read.schema("attempt string").parquet(f"{out_dir}/finished")
        return spark.read.schema(schema).parquet(*[f"{out_dir}/{kind}/{r['attempt']}" for r in log.collect()])

    def take_in(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        delivered = current_rides(batch).select(F.col("ride_id").alias("id"), F.struct(*trips.names).alias("now"))
        known = finished("rides", stored_schema)
        known = join_small(known.select(F.col("now.ride_id").alias("id"), "now"), delivered.select("id"), "id", "leftsemi")
        before = current_rides(known.select("now.*")).select(F.col("ride_id").alias("id"), F.struct(*trips.names).alias("before"))
        both = delivered.join(before, "id", "left").select("now", "before")

        def version(ride: str) -> Column:
            return F.struct(F.substring(f"{ride}.source_file", 1, 6), F.col(f"{ride}.ended_at"), F.col(ride))

        newer = both.where(F.col("before").isNull() | (version("now") > version("before")))
        newer.write.mode("errorifexists").parquet(f"{out_dir}/rides/{attempt}")
        stored = spark.read.schema(f"{stored_schema}, before {stored_schema.removeprefix('now ')}").parquet(f"{out_dir}/rides/{attempt}")
        parts = F.array(contribution("now", 1), F.when(F.col("before").isNotNull(), contribution("before", -1)))
        changes = summed(stored.select(F.explode(parts).alias("part")).where("part is not null").select("part.*"))
        changes.write.mode("errorifexists").parquet(f"{out_dir}/changes/{attempt}")
        record(attempt)

    def record(attempt: str) -> None:
        spark.range(1).select(F.lit(attempt).alias("attempt")).coalesce(1).write.mode("append").parquet(f"{out_dir}/finished")

    # An attempt without rides, so that there is always something to read.
    start = f"start-{uuid.uuid4().hex}"
    spark.createDataFrame([], stored_schema).write.parquet(f"{out_dir}/rides/{start}")
    spark.createDataFrame([], CHANGE).write.parquet(f"{out_dir}/changes/{start}")
    record(start)
    stream = spark.readStream.schema(trips).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(source)
    query = (
        stream.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return summed(finished("changes", CHANGE)).where("rides > 0").select(
        *CELL, "rides", "timed_rides", (F.col("micros") / MINUTE).alias("duration_sum_min")
    )
