"""Headline dashboard figures, for the whole period or a filtered selection.

Trips are reduced per date (counts and duration sums) and per station name on
each side; one final single-row aggregate combines those small rows, so no raw
trip row reaches a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import duration_minutes, hour_of_day

QUARTER_MONTHS = {"q1": (1, 3), "q2": (4, 6), "q3": (7, 9), "q4": (10, 12), "summer": (6, 8)}


def headline_figures(enriched: DataFrame) -> DataFrame:
    """One row: rides, mean_duration_min, member_share, top stations, mean_temp.

    ``enriched`` carries ``date`` and ``avgTemp`` per trip. Mean duration covers
    complete trips of more than 1 and at most 120 minutes; member share is members
    among member and casual riders; top stations are the most frequent names (ties
    to the smallest name); mean_temp averages over distinct trip dates with weather.
    """
    d = duration_minutes("started_at", "ended_at")
    complete = (
        F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & F.col("member_casual").isNotNull()
    )
    in_window = complete & (d > 1) & (d <= 120)
    # Two partial aggregations: per date (times, rider, temperature) and per
    # station name on each side. Parquet column pruning gives them disjoint
    # column sets, so together they read each needed column once.
    per_day = enriched.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(in_window, d)).alias("dur_sum"),
        F.count_if(in_window).alias("dur_n"),
        F.count_if(F.col("member_casual") == "member").alias("members"),
        F.count_if(F.col("member_casual").isin("member", "casual")).alias("riders"),
        F.max("avgTemp").alias("temp"),
    )
    names = enriched.select(
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("kind"), F.col("start_station_name").alias("name")),
                F.struct(F.lit("end").alias("kind"), F.col("end_station_name").alias("name")),
            )
        )
    )
    station_counts = (
        names.where(F.col("name").isNotNull())
        .groupBy("kind", "name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parts = per_day.withColumn("kind", F.lit("day")).unionByName(
        station_counts, allowMissingColumns=True
    )

    def top(side: str):
        best = F.min(F.when(F.col("kind") == side, F.struct((-F.col("n")).alias("k"), "name")))
        return best.getField("name")

    is_day = F.col("kind") == "day"
    return parts.agg(
        F.coalesce(F.sum(F.when(is_day, F.col("n"))), F.lit(0)).cast("bigint").alias("rides"),
        F.try_divide(F.sum(F.when(is_day, F.col("dur_sum"))), F.sum(F.when(is_day, F.col("dur_n")))).alias(
            "mean_duration_min"
        ),
        F.try_divide(
            F.sum(F.when(is_day, F.col("members"))).cast("double"),
            F.sum(F.when(is_day, F.col("riders"))),
        ).alias("member_share"),
        top("start").alias("top_start_station"),
        top("end").alias("top_end_station"),
        F.avg(F.when(is_day & F.col("date").isNotNull(), F.col("temp"))).alias("mean_temp"),
    )


def apply_dashboard_filters(
    enriched: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    period: str | None = None,
    day_type: str | None = None,
    hours=None,
    rider: str | None = None,
    temp_band: tuple | None = None,
    station: str | None = None,
) -> DataFrame:
    """Keep rows meeting every given filter; an absent filter keeps all rows.

    Filters on date, hour or temperature drop rows where that value is NULL.
    ``period`` is q1-q4 (calendar quarters) or summer (June to August).
    """
    rows = enriched
    date = F.col("date")
    started = F.col("started_at")
    # Date bounds are also stated on the stored start time, so they reach the
    # Parquet scan and row groups outside the range are skipped.
    if date_from is not None:
        lo = dt.date.fromisoformat(date_from)
        start_of = dt.datetime.combine(lo, dt.time())
        rows = rows.where((started >= F.lit(start_of).cast("timestamp_ntz")) & (date >= F.lit(lo)))
    if date_to is not None:
        hi = dt.date.fromisoformat(date_to)
        end_of = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
        rows = rows.where((started < F.lit(end_of).cast("timestamp_ntz")) & (date <= F.lit(hi)))
    if period is not None:
        if period not in QUARTER_MONTHS:
            raise ValueError(f"period must be one of {sorted(QUARTER_MONTHS)}")
        lo, hi = QUARTER_MONTHS[period]
        rows = rows.where(F.month(date).between(lo, hi))
    if day_type is not None:
        weekend = F.dayofweek(date).isin(1, 7)
        if day_type == "weekend":
            rows = rows.where(weekend)
        elif day_type == "weekday":
            rows = rows.where(~weekend)
        else:
            raise ValueError("day_type must be 'weekday' or 'weekend'")
    if hours is not None:
        rows = rows.where(hour_of_day("started_at").isin(*[int(h) for h in hours]))
    if rider is not None:
        rows = rows.where(F.col("member_casual") == rider)
    if temp_band is not None:
        lo, hi = temp_band
        rows = rows.where(F.col("avgTemp").between(float(lo), float(hi)))
    if station is not None:
        rows = rows.where(F.col("start_station_name") == station)
    return rows

