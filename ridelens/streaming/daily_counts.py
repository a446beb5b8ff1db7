"""Daily trip counts kept current while trip files arrive.

Trip files are read as a stream (``maxFilesPerTrigger`` files per micro-batch).
The running count per date lives in Spark's state store, with no watermark: a
record that arrives months late still adds to its date, and the state holds one
row per date, so it stays small. Progress (source offsets and state) is kept in
the checkpoint folder, so a restart resumes where it stopped without losing or
double counting records.

Each micro-batch publishes the complete count table to its own folder
``daily_counts/<batch>-<attempt>``; nothing is ever overwritten. Files of an attempt
appear one by one, so a crash can leave a part of a table behind. An attempt is
therefore recorded in ``finished`` once its write has returned, and readers take the
recorded attempt of the latest batch only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.columns import trip_date


def daily_count_stream(trips: DataFrame) -> DataFrame:
    """The streaming aggregation ``date, trip_count`` over a streaming trips frame."""
    dated = trips.select(trip_date("started_at").alias("date")).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("trip_count"))


def run_daily_count_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Process every file available under ``source`` and return the current counts.

    Re-running with the same ``out_dir`` resumes from its checkpoint, so only new
    files are read.
    """
    schema = spark.read.parquet(source).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(source)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{out_dir}/daily_counts/{attempt}")
        finished = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
        finished.coalesce(1).write.mode("append").parquet(f"{out_dir}/finished")

    query = (
        daily_count_stream(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_counts(spark, out_dir)


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete count table: the recorded attempt of the highest batch id."""
    finished = spark.read.schema("batch_id bigint, attempt string").parquet(f"{out_dir}/finished")
    latest = finished.agg(F.max(F.struct("batch_id", "attempt"))["attempt"]).first()[0]
    return spark.read.parquet(f"{out_dir}/daily_counts/{latest}").select("date", F.col("trip_count").cast("bigint").alias("trip_count"))
