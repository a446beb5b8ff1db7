"""One current row per ride while monthly deliveries arrive.

Each micro-batch is reduced to its current row per ride and appended to ``versions``. The
current table is the greatest version of each ride, and taking the greatest again changes
nothing. So rows that a failed attempt left behind, or that are delivered twice, do no harm,
and the order of arrival does not matter. Nothing is kept in memory between batches, and no
ride is too late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.cleaning import current_rides


def run_current_rides_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int = 1_000) -> DataFrame:
    """Read the files under ``source`` that are new since the last run, and write the current table.

    Every run writes a new version of the table below ``out_dir`` and returns it.
    """
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(source)
    versions = f"{out_dir}/versions"

    def append(batch: DataFrame, batch_id: int) -> None:
        current_rides(batch).write.mode("append").parquet(versions)

    query = (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = f"{out_dir}/current_rides/{uuid.uuid4().hex}"
    current_rides(spark.read.schema(schema).parquet(versions)).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)
