"""Trip-duration statistics per rider type: summary, box-plot figures and outliers.

All of them run on ``filter_duration``'s output: complete trips of more than one
and at most 120 minutes. Groups are ``member_casual`` values as stored. Quartiles
are exact (see ``quantiles.exact_quantiles``); ``approx_duration_summary`` trades
exactness for a single mergeable sketch per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import hour_of_day, is_weekend, trip_date
from ridelens.operators.cleaning import filter_duration
from ridelens.operators.joins import join_small
from ridelens.operators.quantiles import exact_quantiles
from ridelens.workspace import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
# Durations come from microsecond clock readings; one-second bins keep each bin's
# distinct values bounded while ranking.
SECOND_IN_MINUTES = 1.0 / 60.0


def duration_quartiles(durations: DataFrame, group: str = "member_casual") -> DataFrame:
    """``group, n, p25, median, p75`` of ``duration_min``, linearly interpolated."""
    return exact_quantiles(durations, [group], "duration_min", QUARTILES, SECOND_IN_MINUTES)


def duration_summary(trips: DataFrame, low: float = 1, high: float = 120) -> DataFrame:
    """Per rider type: trips, mean, p25, median, p75 of duration in minutes."""
    durations = filter_duration(trips, low, high)
    stats = exact_quantiles(
        durations, ["member_casual"], "duration_min", QUARTILES, SECOND_IN_MINUTES, mean_col="mean"
    )
    return stats.select(
        "member_casual", F.col("n").alias("trips"), "mean", "p25", "median", "p75"
    )


def approx_duration_summary(
    trips: DataFrame, low: float = 1, high: float = 120, accuracy: int = 10_000
) -> DataFrame:
    """As ``duration_summary`` but with approximate quartiles (observed values).

    ``percentile_approx`` keeps a mergeable sketch per group; with the default
    accuracy the rank error is at most one ten-thousandth of the group size.
    """
    durations = filter_duration(trips, low, high)
    q = F.percentile_approx("duration_min", [0.25, 0.5, 0.75], accuracy)
    stats = durations.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("duration_min").alias("mean"), q.alias("q")
    )
    return stats.select(
        "member_casual",
        "trips",
        "mean",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("p75"),
    )


def stored_fences(durations: DataFrame, whis: float = 1.5) -> DataFrame:
    """Quartiles and fences per group, stored once (one row per group) so the size
    check and the join that follow read them instead of recomputing them."""
    return materialize(box_fences(duration_quartiles(durations), whis), "duration_fences")


def box_fences(quartiles: DataFrame, whis: float = 1.5) -> DataFrame:
    """Add iqr and the fences ``whis`` IQRs beyond the quartiles."""
    iqr = F.col("p75") - F.col("p25")
    return quartiles.select(
        "member_casual",
        "p25",
        "median",
        "p75",
        iqr.alias("iqr"),
        (F.col("p25") - F.lit(whis) * iqr).alias("lower_fence"),
        (F.col("p75") + F.lit(whis) * iqr).alias("upper_fence"),
    )


def duration_box_stats(trips: DataFrame, whis: float = 1.5, low: float = 1, high: float = 120) -> DataFrame:
    """Quartiles, IQR, fences, whiskers and outlier count per rider type.

    Whiskers are the most extreme observed durations within the fences, never
    inside the box; outliers lie strictly outside the fences.
    """
    durations = filter_duration(trips, low, high)
    fences = stored_fences(durations, whis)
    rows = join_small(
        durations.select("member_casual", "duration_min"),
        fences.select("member_casual", "lower_fence", "upper_fence"),
        "member_casual",
    )
    d = F.col("duration_min")
    inside_low = F.min(F.when(d >= F.col("lower_fence"), d))
    inside_high = F.max(F.when(d <= F.col("upper_fence"), d))
    outside = F.count_if((d < F.col("lower_fence")) | (d > F.col("upper_fence")))
    whiskers = rows.groupBy("member_casual").agg(
        inside_low.alias("_wlo"), inside_high.alias("_whi"), outside.alias("outliers")
    )
    return fences.join(whiskers, "member_casual", "inner").select(
        "member_casual",
        "p25",
        "median",
        "p75",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.least(F.col("_wlo"), F.col("p25")).alias("whisker_low"),
        F.greatest(F.col("_whi"), F.col("p75")).alias("whisker_high"),
        "outliers",
    )


def duration_outliers(trips: DataFrame, whis: float = 1.5, low: float = 1, high: float = 120) -> DataFrame:
    """Trips strictly outside their rider type's fences, with the fences.

    Columns: ride_id, member_casual, started_at, duration_min, lower_fence, upper_fence.
    """
    durations = filter_duration(trips, low, high)
    fences = stored_fences(durations, whis)
    rows = join_small(
        durations.select("ride_id", "member_casual", "started_at", "duration_min"),
        fences.select("member_casual", "lower_fence", "upper_fence"),
        "member_casual",
    )
    d = F.col("duration_min")
    return rows.where((d < F.col("lower_fence")) | (d > F.col("upper_fence"))).select(
        "ride_id", "member_casual", "started_at", "duration_min", "lower_fence", "upper_fence"
    )


# Values that a sketch keeps per level: ranks are off by about 0.1 % of the trips, hardly ever by 0.5 %.
SKETCH_SIZE = 1000


def duration_sketches(trips: DataFrame, low: float = 1, high: float = 120) -> DataFrame:
    """``date, hour, member_casual, trips, sketch``: a mergeable quantile sketch of duration per cell."""
    cells = filter_duration(trips, low, high).groupBy(
        trip_date("started_at").alias("date"), hour_of_day("started_at").alias("hour"), "member_casual"
    )
    return cells.agg(F.count("*").alias("trips"), F.kll_sketch_agg_double("duration_min", F.lit(SKETCH_SIZE)).alias("sketch"))


def quartiles_of_sketches(cells: DataFrame, *keys: str) -> DataFrame:
    """``trips, p25, median, p75`` per combination of ``keys``, from rows of ``duration_sketches`` alone."""
    merged = cells.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()]
    return merged.select(*keys, "trips", *values)


def dashboard_selections(cells: DataFrame) -> DataFrame:
    """Each row of ``duration_sketches`` once for every period, day type and rider choice it belongs to."""

    def choices(*options: Column) -> Column:
        return F.explode(F.filter(F.array(*options), lambda x: x.isNotNull()))

    summer = F.when(F.month("date").between(6, 8), "Summer")
    day_type = F.when(is_weekend("date"), "Weekend").otherwise("Weekday")
    rider = F.when(F.col("member_casual").isin("member", "casual"), F.initcap("member_casual"))
    spread = cells.select("*", choices(F.lit("All"), F.concat(F.lit("Q"), F.quarter("date")), summer).alias("period"))
    spread = spread.select("*", choices(F.lit("All"), day_type).alias("day_type"))
    return spread.select("*", choices(F.lit("All"), rider).alias("rider"))
