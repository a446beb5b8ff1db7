"""Proportional stratified interleaving: shards that all carry the corpus mixture.

Each source's rows are put in a seeded random order. A row's rank in its source,
divided by the source's size, is its fractional rank. Rows sorted by fractional
rank hold every source in proportion at every point, so cutting that order into
equal pieces gives shards with the same mixture.

Both rankings are exact and run in many tasks. Rows fall into bins by the sort key,
each bin is ranked on its own, and the rows before the bin are added from a table
with one count per bin. A source holding most rows is just many bins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.text import seeded_key

ROWS_PER_BIN = 50_000


def interleaved_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    keys: list[str],
    stratum: Column,
    keep: dict[str, Column] | None = None,
    seed: int = 17,
    rows_per_bin: int = ROWS_PER_BIN,
) -> DataFrame:
    """``keys, <keep>, shard, slot``: one row per input row, shard sizes at most one apart.

    ``keys`` name the columns that identify a row and drive its random order, ``keep``
    adds expressions to the output. ``slot`` numbers the rows of a shard from 0 without
    gaps. NULL is a stratum of its own; repeated rows each get a slot; an empty table
    gives no rows. Input columns not named are left out, so their names never clash.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    total = docs.count()
    bits = max(0, math.ceil(math.log2(max(1, total / rows_per_bin))))
    bins = 2**bits
    rows = docs.select(
        F.struct(*keys).alias("_id"),
        F.struct(*[c.alias(n) for n, c in (keep or {}).items()] or [F.lit(0).alias("_none")]).alias("_keep"),
        F.xxhash64(F.lit(seed), stratum).alias("_stratum"),
        seeded_key(seed, *[F.col(k) for k in keys]).alias("_key"),
    ).withColumn("_bin", F.shiftright("_key", 63 - bits) if bits else F.lit(0).cast("long"))

    in_stratum = Window.partitionBy("_stratum")
    before = in_stratum.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bin_starts = (
        rows.groupBy("_stratum", "_bin")
        .agg(F.count("*").alias("_n"))
        .select(
            "_stratum",
            "_bin",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
            F.sum("_n").over(in_stratum).alias("_size"),
        )
    )
    in_bin = Window.partitionBy("_stratum", "_bin").orderBy("_key", "_id", "_keep")
    ranked = (
        rows.withColumn("_rank", F.row_number().over(in_bin) - 1)
        .join(bin_starts, ["_stratum", "_bin"])
        .withColumn("_fraction", (F.col("_start") + F.col("_rank") + 0.5) / F.col("_size"))
        .withColumn("_slice", F.floor(F.col("_fraction") * bins))
    )

    # One row per slice: at most 2 * total / rows_per_bin rows.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_starts = (
        ranked.groupBy("_slice")
        .agg(F.count("*").alias("_n"))
        .select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    in_slice = Window.partitionBy("_slice").orderBy("_fraction", "_stratum", "_key", "_id", "_keep")
    place = F.col("_before") + F.row_number().over(in_slice) - 1
    return (
        ranked.join(slice_starts, "_slice")
        .withColumn("_place", place)
        .withColumn("shard", F.expr(f"cast(_place * {n_shards} div {max(1, total)} as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {n_shards - 1}) div {n_shards}"))
        .select("_id.*", *([F.col("_keep")[n].alias(n) for n in keep] if keep else []), "shard", "slot")
    )
