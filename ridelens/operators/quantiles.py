"""Exact, linearly interpolated quantiles per group without gathering a group.

Spark's exact ``percentile`` keeps every distinct value of a group in one task.
For durations measured in microseconds a busy group has about as many distinct
values as rows, which does not fit one task at scale. Instead:

1. Count rows per (group, bin), where bins are fixed-width slices of the value
   (one second for durations). This is a partial aggregation; its output has at
   most one row per occupied bin.
2. Running totals over the bins of each group locate the bin holding each rank
   the quantiles need (two neighbouring ranks per quantile).
3. Only rows inside those few bins are read again, reduced to (value, count), and
   ranked within their bin. A one-second bin of microsecond values holds at most
   a million distinct values, whatever the table size.
4. The two neighbouring values are interpolated at position (n - 1) * q.

The bins holding the needed ranks (at most two per quantile and group) feed
several later steps, so they are written once to the session's shared
checkpoint folder; the table is
then scanned exactly twice, once for the histogram and once for the few bins
that hold the quantiles. Building the result therefore runs the first job.

The result equals the textbook definition (numpy's default, DuckDB's
``quantile_cont``) because bins preserve the value order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.joins import DEFAULT_BROADCAST_ROWS
from ridelens.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    bin_width: float,
    mean_col: str | None = None,
) -> DataFrame:
    """Per group: ``n`` and one column per named quantile (e.g. ``{'median': 0.5}``).

    With ``mean_col`` the group's mean value is added under that name, taken from
    the same histogram pass.

    ``bin_width`` is in the value's unit; any positive width gives the exact answer,
    and a width matching the value's resolution keeps every bin bounded.
    """
    g = list(group_cols)
    names = list(quantiles)
    # Group keys become one non-NULL number so every join below is a plain
    # equi-join on column names (NULL groups stay a group of their own).
    key = F.xxhash64(*[x for c in g for x in (F.col(c), F.col(c).isNull())]) if g else F.lit(0).cast("long")
    data = df.select(
        *g, key.alias("_key"), F.col(value_col).cast("double").alias("_v")
    ).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    binned = data.withColumn("_bin", F.floor(F.col("_v") / F.lit(float(bin_width))))

    # 1. occupied bins (first scan)
    hist = binned.groupBy("_key", *g, "_bin").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_s")
    )

    # 2. running totals per group; each bin lists the needed ranks it holds
    by_group = Window.partitionBy("_key")
    running = by_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = hist.select(
        "_key",
        *g,
        "_bin",
        (F.sum("_c").over(running) - F.col("_c")).alias("_start"),
        F.sum("_c").over(running).alias("_end"),
        F.sum("_c").over(by_group).alias("_n"),
        F.sum("_s").over(by_group).alias("_sum"),
    )
    wanted = []
    for k, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        for side, rank in (("lo", lo), ("hi", hi)):
            wanted.append(
                F.struct(
                    F.lit(k).alias("name"),
                    F.lit(side).alias("side"),
                    rank.alias("rank"),
                    (pos - lo).alias("frac"),
                )
            )
    holds = F.filter(
        F.array(*wanted), lambda t: (t["rank"] >= F.col("_start")) & (t["rank"] < F.col("_end"))
    )
    # One row per bin that holds a needed rank (at most two per quantile and
    # group); stored once, it feeds both joins below.
    bins = totals.select("_key", *g, "_bin", "_start", "_n", "_sum", holds.alias("_holds"))
    bins = materialize(bins.where(F.size("_holds") > 0), "quantile_bins")
    located = bins.select("_key", *g, "_bin", "_start", "_n", "_sum", F.explode("_holds").alias("_t")).select(
        "_key", *g, "_bin", "_start", "_n", "_sum", "_t.*"
    )

    # One count of the stored bins bounds both lookup sides below: each bin holds
    # at most two ranks per quantile. Beyond the limit they are shuffle-joined.
    small = bins.count() * 2 * len(names) <= DEFAULT_BROADCAST_ROWS

    def lookup(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if small else side

    # 3. second scan: only rows in those bins, reduced to distinct values, ranked in-bin
    needed = bins.select("_key", "_bin", "_start")
    in_bins = binned.select("_key", "_bin", "_v").join(lookup(needed), ["_key", "_bin"])
    values = in_bins.groupBy("_key", "_bin", "_start", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    in_bin = Window.partitionBy("_key", "_bin").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = values.select(
        F.col("_key").alias("_vkey"),
        F.col("_bin").alias("_vbin"),
        "_v",
        (F.col("_start") + F.sum("_vc").over(in_bin) - F.col("_vc")).alias("_vstart"),
        (F.col("_start") + F.sum("_vc").over(in_bin)).alias("_vend"),
    )
    ranks = located.select(
        F.col("_key").alias("_vkey"), F.col("_bin").alias("_vbin"), "_key", *g,
        "_n", "_sum", "name", "side", "rank", "frac",
    )
    picked = values.join(lookup(ranks), ["_vkey", "_vbin"]).where(
        (F.col("rank") >= F.col("_vstart")) & (F.col("rank") < F.col("_vend"))
    )

    # 4. interpolate between the neighbours, all quantiles in one aggregation
    aggs = []
    for k in names:
        this = F.col("name") == k
        aggs += [
            F.max(F.when(this & (F.col("side") == "lo"), F.col("_v"))).alias(f"_{k}_lo"),
            F.max(F.when(this & (F.col("side") == "hi"), F.col("_v"))).alias(f"_{k}_hi"),
            F.max(F.when(this, F.col("frac"))).alias(f"_{k}_f"),
        ]
    wide = picked.groupBy("_key", *g, "_n", "_sum").agg(*aggs)
    out = [
        (F.col(f"_{k}_lo") + (F.col(f"_{k}_hi") - F.col(f"_{k}_lo")) * F.col(f"_{k}_f")).alias(k)
        for k in names
    ]
    extra = [(F.col("_sum") / F.col("_n")).alias(mean_col)] if mean_col else []
    return wide.select(*g, F.col("_n").alias("n"), *extra, *out)
