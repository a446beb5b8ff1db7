"""Where jobs write their output tables and intermediate results.

Each run gets a fresh folder under the shared folder named by the session's
``spark.checkpoint.dir`` (the folder every executor can reach). Outside a
cluster, in local mode only, a new temporary folder is used when that setting
is unset. Jobs only ever write into fresh folders they made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up in local mode if unset."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ridelens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "job outputs and checkpoints are written there"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job``."""
    return f"{shared_folder(spark)}/ridelens-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan only
    once; use it for small intermediate tables that several later steps read.
    """
    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
