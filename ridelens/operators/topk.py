"""Top-k rows per group in two stages, so a huge group never sorts in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.workspace import materialize


def ranked(df: DataFrame, order_cols: list, rank_col: str = "rank") -> DataFrame:
    """Number all rows from 1 in a total order, in many tasks.

    Rows are range-partitioned by the order and stored with their part's number, so that
    each part is ranked on its own after the rows of the parts before it.
    """
    parted = materialize(df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()), "range-parts")
    # One row per part.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = starts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    return parted.withColumn("_place", place).join(F.broadcast(starts), "_part").select(
        (F.col("_start") + F.col("_place")).cast("bigint").alias(rank_col), *df.columns
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    k: int,
    rank_col: str = "rank",
    salt_buckets: int | None = None,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in a total order, numbered from 1.

    Stage one ranks within (group, salt) where the salt hashes ``salt_cols`` (the
    row's identifying columns), so a group's rows spread over ``salt_buckets``
    (by default as many as shuffle partitions) tasks and each keeps at most ``k``. Stage two ranks the at most
    ``salt_buckets * k`` survivors of each group. ``order_cols`` must order rows
    totally (include the key as a tie-breaker) for the result to be repeatable.
    """
    if salt_buckets is None:
        salt_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_on = salt_cols or [c for c in df.columns if c not in group_cols]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return local.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
