"""Daily and hourly demand: counts, weather joins, rolling means and calendar views.

Trips are always aggregated to one row per date before meeting the weather table,
so the large table is shuffled once (partially aggregated) and every later step,
including the ordered windows over dates, works on at most one row per day.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import duration_minutes, hour_of_day, is_weekend, trip_date
from ridelens.operators.joins import join_small
from ridelens.workspace import materialize


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add ``date``, the calendar date of ``started_at`` (NULL when it is missing)."""
    return trips.withColumn("date", trip_date("started_at"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """``date, trip_count``: rows per non-NULL start date; days without trips are absent."""
    dated = trips.select(trip_date("started_at").alias("date"))
    return (
        dated.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def daily_on_weather_calendar(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per weather date: ``date, avgTemp, trip_count`` with 0 for days without trips.

    Trip dates without weather are absent. Counts are aggregated before the join.
    """
    return weather_calendar(daily_trip_counts(trips), weather)


def weather_calendar(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily counts (``date, trip_count``) laid on the weather calendar, 0 where absent."""
    return weather.join(counts, "date", "left").select(
        "date",
        "avgTemp",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
    )


def daily_on_trip_calendar(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per trip date: ``date, trip_count, avgTemp`` (NULL without weather).

    The weather table has one row per date, so joining it after counting gives the
    same temperature every trip of that date would carry.
    """
    counts = daily_trip_counts(trips)
    return counts.join(weather, "date", "left").select("date", "trip_count", "avgTemp")


def rolling_daily_means(daily: DataFrame, window: int = 7) -> DataFrame:
    """Add ``trip_count_7d`` and ``avgTemp_7d``: means over the row and up to ``window - 1`` before.

    The frame counts rows, not calendar days, and skips NULL temperatures. The
    input has one row per date, so the single ordered window is small.
    """
    frame = Window.orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    return daily.select(
        "date",
        "trip_count",
        "avgTemp",
        F.avg("trip_count").over(frame).alias(f"trip_count_{window}d"),
        F.avg("avgTemp").over(frame).alias(f"avgTemp_{window}d"),
    )


def daily_trend(trips: DataFrame, weather: DataFrame, window: int = 7) -> DataFrame:
    """The headline demand trend: trip-calendar daily counts with rolling means."""
    return rolling_daily_means(daily_on_trip_calendar(trips, weather), window)


def enrich_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every trip with ``date`` and that date's ``avgTemp`` (NULL if none); row count kept.

    The weather table (one row per day) is broadcast after a size check, so the
    trip table is not shuffled. Trips that already carry ``avgTemp`` keep it and
    only gain ``date``.
    """
    if "avgTemp" in trips.columns:
        dated = trips if "date" in trips.columns else with_trip_date(trips)
        return dated.select(*[c for c in trips.columns if c not in ("date", "avgTemp")], "date", "avgTemp")
    joined = join_small(with_trip_date(trips), weather.select("date", "avgTemp"), "date", "left")
    return joined.select(*trips.columns, "date", "avgTemp")


def daily_mean_temperature(enriched: DataFrame) -> DataFrame:
    """``date, avgTemp``: mean attached temperature per non-NULL trip date."""
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.avg("avgTemp").alias("avgTemp"))
    )


def calendar_grid(trips: DataFrame) -> DataFrame:
    """Rides per day from the first to the last trip date, every day included.

    Columns: date, year, month, iso_week, weekday (1 Monday to 7 Sunday), rides.
    """
    # Every trip date stands for itself and the days without trips up to the next one.
    following = F.lead("date").over(Window.orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("date"))
    days = daily_trip_counts(trips).withColumn("last", last)
    grid = days.select("trip_count", F.posexplode(F.sequence("date", "last")).alias("gap", "date"))
    return grid.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"),
        F.extract(F.lit("DAYOFWEEK_ISO"), F.col("date")).cast("int").alias("weekday"),
        F.when(F.col("gap") == 0, F.col("trip_count")).otherwise(F.lit(0)).cast("bigint").alias("rides"),
    )


def unusual_days(daily_counts: DataFrame, threshold: float = 3.0, window: int = 7) -> DataFrame:
    """Score each day's count against the previous ``window`` daily rows.

    ``mean_7`` and ``std_7`` (sample) are NULL with fewer than two earlier rows;
    ``z`` is NULL when ``std_7`` is NULL or 0; ``unusual`` is ``|z| >= threshold``.
    """
    prev = Window.orderBy("date").rowsBetween(-window, -1)
    n = F.count("trip_count").over(prev)
    mean = F.when(n >= 2, F.avg("trip_count").over(prev))
    std = F.when(n >= 2, F.stddev_samp("trip_count").over(prev))
    scored = daily_counts.select("date", "trip_count", mean.alias("mean_7"), std.alias("std_7"))
    z = F.when(F.col("std_7") != 0, (F.col("trip_count") - F.col("mean_7")) / F.col("std_7"))
    return scored.withColumn("z", z).withColumn(
        "unusual", F.coalesce(F.abs(F.col("z")) >= F.lit(float(threshold)), F.lit(False))
    )


def _with_day_type(daily: DataFrame) -> DataFrame:
    weekend = F.dayofweek("date").isin(1, 7)
    return daily.withColumn(
        "day_type", F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday"))
    )


def ridership_temperature_fit(daily: DataFrame) -> DataFrame:
    """Least-squares line and Pearson's r of daily trips on temperature, per day type.

    Only days with a temperature take part. slope, intercept and correlation are
    NULL below two days or for a constant temperature; correlation is also NULL for
    a constant trip count. Nothing raises on constant input.
    """
    rows = _with_day_type(daily.where(F.col("avgTemp").isNotNull()))
    x, y = F.col("avgTemp"), F.col("trip_count").cast("double")
    stats = rows.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_samp(y, x).alias("cxy"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"),
        F.avg(x).alias("mx"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
        F.avg(y).alias("my"),
    )
    # Rounding can leave a constant series a tiny variance, so the range decides.
    fit_ok = (F.col("days") >= 2) & F.col("x_varies") & (F.col("vx") > 0)
    slope = F.when(fit_ok, F.col("cxy") / F.col("vx"))
    return stats.select(
        "day_type",
        "days",
        slope.alias("slope"),
        F.when(fit_ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit_ok & F.col("y_varies") & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias(
            "correlation"
        ),
    )


def precipitation_demand(daily_counts: DataFrame, precipitation: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily trips beside rain, snow and temperature, with unusual days marked.

    One row per date of ``precipitation``. ``unusual`` is NULL on days without trips.
    All inputs have one row per date.
    """
    scored = unusual_days(daily_counts).select("date", "trip_count", "unusual")
    rows = precipitation.join(scored, "date", "left").join(weather, "date", "left")
    return _with_day_type(rows).select(
        "date",
        "day_type",
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
        "precipitation_mm",
        "snow_mm",
        "avgTemp",
        "unusual",
    )


def weather_effects(daily: DataFrame) -> DataFrame:
    """What a degree, a millimetre of rain or snow, or a weekend adds to a day's rides.

    Ordinary least squares with an intercept on the days of ``precipitation_demand`` that
    have all three readings. Spark sums the centred products of the terms; the driver solves
    the 4 x 4 system. Columns: term, coefficient, std_error, days, r_squared. The figures
    are NULL where the fit has no single solution, std_error also without spare days, and
    r_squared also for a constant trip count.
    """
    terms = ["avgTemp", "precipitation_mm", "snow_mm", "weekend"]
    rows = daily.where("avgTemp is not null and precipitation_mm is not null and snow_mm is not null")
    rows = rows.select(
        *[F.col(c).cast("double").alias(c) for c in terms[:3]],
        (F.col("day_type") == "weekend").cast("double").alias("weekend"),
        F.col("trip_count").cast("double").alias("rides"),
    )
    names = [*terms, "rides"]
    sums = rows.agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(c).alias(f"mean_{c}") for c in names],
        *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in names],
        *[F.covar_pop(a, b).alias(f"{a}*{b}") for a in names for b in names],
    ).first()
    days = sums["days"]
    fitted = _solved_effects(sums, terms) if days >= 5 and all(sums[f"varies_{c}"] for c in terms) else None
    coefficients, errors, r_squared = fitted or ([None] * 5, [None] * 5, None)
    out = [(t, c, e, days, r_squared) for t, c, e in zip(["intercept", *terms], coefficients, errors)]
    schema = "term string, coefficient double, std_error double, days bigint, r_squared double"
    return daily.sparkSession.createDataFrame(out, schema)


def _solved_effects(sums, terms: list[str]):
    """Coefficients, standard errors (intercept first) and r squared; None if not unique."""
    scale = np.array([math.sqrt(sums[f"{t}*{t}"]) for t in terms])
    # Correlations, so that the rank does not depend on the units.
    inner = np.array([[sums[f"{a}*{b}"] for b in terms] for a in terms]) / np.outer(scale, scale)
    if np.linalg.matrix_rank(inner, tol=1e-10, hermitian=True) < len(terms):
        return None
    days, means = sums["days"], np.array([sums[f"mean_{t}"] for t in terms])
    inverse = np.linalg.inv(inner) / np.outer(scale, scale)
    with_rides = np.array([sums[f"{t}*rides"] for t in terms])
    slopes = inverse @ with_rides
    total = sums["rides*rides"] if sums["varies_rides"] else 0.0
    residual = max(0.0, total - float(slopes @ with_rides))
    errors = [None] * 5
    if days > 5:
        variance = residual * days / (days - 5)
        spread = [1 / days + means @ inverse @ means / days, *(np.diag(inverse) / days)]
        errors = [math.sqrt(variance * s) for s in spread]
    coefficients = [sums["mean_rides"] - float(slopes @ means), *map(float, slopes)]
    return coefficients, errors, 1 - residual / total if total else None


def temperature_band_demand(daily: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean daily trips and temperature per temperature band and day type."""
    rows = _with_day_type(daily.where(F.col("avgTemp").isNotNull()))
    band = F.floor(F.col("avgTemp") / F.lit(float(width))) * F.lit(float(width))
    return (
        rows.withColumn("band_low", band.cast("double"))
        .groupBy("day_type", "band_low")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("trip_count").alias("mean_trips"),
            F.avg("avgTemp").alias("mean_temp"),
        )
    )


def weather_smoother(daily: DataFrame, share: float = 2 / 3) -> DataFrame:
    """A smooth curve of daily trips against temperature, for weekdays and weekends apart.

    At each day's temperature, a line is fitted to the ``share`` of days nearest in temperature,
    nearer ones weighing more, and its value there is ``smooth``. Days are first summed per
    temperature, of which there are few however many years the table covers; only those are
    compared with each other.
    """
    rows = _with_day_type(daily.where(F.col("avgTemp").isNotNull())).select("date", "day_type", "avgTemp", "trip_count")
    levels = rows.groupBy("day_type", "avgTemp").agg(F.count("*").alias("days"), F.sum("trip_count").alias("trips"))
    levels = materialize(levels, "temperature-levels")
    others = levels.select("day_type", (F.col("avgTemp")).alias("other"), "days", "trips")
    # At most one row per temperature on either side.
    pairs = levels.select("day_type", "avgTemp").join(others, "day_type").withColumn("x", F.col("other") - F.col("avgTemp"))
    own = Window.partitionBy("day_type", "avgTemp")
    nearest = own.orderBy(F.abs("x")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = pairs.withColumn("reached", F.sum("days").over(nearest)).withColumn("all_days", F.sum("days").over(own))
    needed = F.ceil(F.col("all_days") * F.lit(share) - 1e-9)
    pairs = pairs.withColumn("width", F.min(F.when(F.col("reached") >= needed, F.abs("x"))).over(own))
    near = 1 - F.pow(F.abs("x") / F.col("width"), 3)
    weight = F.when(F.col("width") == 0, (F.col("x") == 0).cast("double")).otherwise(F.pow(F.greatest(near, F.lit(0.0)), 3))
    pairs = pairs.withColumn("w", weight).where("w > 0").withColumn("wd", F.col("w") * F.col("days"))
    # Centred before multiplying, so that counts on a straight line come back unchanged.
    from_mean = F.col("x") - F.sum(F.col("wd") * F.col("x")).over(own) / F.sum("wd").over(own)
    fits = pairs.withColumn("c", from_mean).groupBy("day_type", "avgTemp").agg(
        (F.sum(F.col("w") * F.col("trips")) / F.sum("wd")).alias("mean"),
        F.when(F.count("*") > 1, F.sum(F.col("w") * F.col("trips") * F.col("c")) / F.sum(F.col("wd") * F.col("c") * F.col("c"))).alias("slope"),
        (F.sum(F.col("wd") * F.col("x")) / F.sum("wd")).alias("centre"),
    )
    smooth = F.col("mean") - F.coalesce(F.col("slope") * F.col("centre"), F.lit(0.0))
    curve = fits.select("day_type", "avgTemp", smooth.alias("smooth"))
    return rows.join(curve, ["day_type", "avgTemp"]).select("date", "day_type", "avgTemp", "trip_count", "smooth")


def trip_features(trips: DataFrame) -> DataFrame:
    """Per trip: ride_id, date, hour, is_weekend (false when unknown), duration_min."""
    return trips.select(
        "ride_id",
        trip_date("started_at").alias("date"),
        hour_of_day("started_at").alias("hour"),
        is_weekend("started_at").alias("is_weekend"),
        duration_minutes("started_at", "ended_at").alias("duration_min"),
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Total rides per (member_casual, is_weekend, hour); rows missing either key drop."""
    rows = trips.where(F.col("started_at").isNotNull() & F.col("member_casual").isNotNull())
    return (
        rows.select(
            "member_casual",
            is_weekend("started_at").alias("is_weekend"),
            hour_of_day("started_at").alias("hour"),
        )
        .groupBy("member_casual", "is_weekend", "hour")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def coverage_counts(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """One row: trips, weather_days, daily_rows, trip_dates, trips_without_weather.

    Trips are reduced to one row per date in a single pass; the weather-calendar
    table and the final single-row aggregate are built from those per-day rows.
    """
    per_day = trips.groupBy(trip_date("started_at").alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    dated = per_day.where(F.col("date").isNotNull()).withColumnRenamed("n", "trip_count")
    daily_rows = weather_calendar(dated, weather)
    matched = per_day.join(
        weather.select("date", F.lit(True).alias("has_weather")), "date", "left"
    )
    parts = (
        matched.select(F.lit("day").alias("kind"), "date", "n", "has_weather")
        .unionByName(weather.select(F.lit("weather").alias("kind")), allowMissingColumns=True)
        .unionByName(daily_rows.select(F.lit("daily").alias("kind")), allowMissingColumns=True)
    )
    is_day = F.col("kind") == "day"
    return parts.agg(
        F.coalesce(F.sum(F.when(is_day, F.col("n"))), F.lit(0)).cast("bigint").alias("trips"),
        F.count_if(F.col("kind") == "weather").alias("weather_days"),
        F.count_if(F.col("kind") == "daily").alias("daily_rows"),
        F.count_if(is_day & F.col("date").isNotNull()).alias("trip_dates"),
        F.coalesce(
            F.sum(F.when(is_day & F.col("has_weather").isNull(), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("trips_without_weather"),
    )


def demand_cube(trips: DataFrame) -> DataFrame:
    """Trip counts per (date, hour, member_casual, start_station_name) in one pass.

    The cube is bounded by days x 24 hours x rider types x start stations, far
    smaller than the trips, and answers daily counts, hourly profiles and start
    station rankings without scanning the trips again.
    """
    return trips.groupBy(
        trip_date("started_at").alias("date"),
        hour_of_day("started_at").alias("hour"),
        "member_casual",
        "start_station_name",
    ).agg(F.count(F.lit(1)).alias("rides"))


def daily_counts_from_cube(cube: DataFrame) -> DataFrame:
    """``date, trip_count`` from ``demand_cube``."""
    return (
        cube.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("rides").cast("bigint").alias("trip_count"))
    )


def hourly_profile_from_cube(cube: DataFrame) -> DataFrame:
    """``member_casual, is_weekend, hour, rides`` from ``demand_cube``."""
    rows = cube.where(F.col("date").isNotNull() & F.col("member_casual").isNotNull())
    return (
        rows.groupBy(
            "member_casual",
            F.dayofweek("date").isin(1, 7).alias("is_weekend"),
            "hour",
        )
        .agg(F.sum("rides").cast("bigint").alias("rides"))
    )


def member_share_by_day(trips: DataFrame, window: int = 7) -> DataFrame:
    """Per start date: member and casual rides, member share and its rolling mean.

    ``member_share`` is members among rows whose rider type is exactly member or
    casual (NULL when none); ``member_share_7d`` averages the non-NULL shares of
    the row and up to six earlier daily rows.
    """
    rider = F.col("member_casual")
    per_day = (
        trips.select(trip_date("started_at").alias("date"), "member_casual")
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(rider == "member").alias("members"),
            F.count_if(rider == "casual").alias("casual"),
        )
    )
    share = F.try_divide(F.col("members").cast("double"), F.col("members") + F.col("casual"))
    frame = Window.orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    with_share = per_day.withColumn("member_share", share)
    return with_share.withColumn(f"member_share_{window}d", F.avg("member_share").over(frame))


def dashboard_cube(trips: DataFrame, weather: DataFrame, low: float = 1, high: float = 120) -> DataFrame:
    """Pre-aggregated dashboard table: one row per (date, hour, member_casual, start_station_name).

    Measures: ``rides``; ``duration_sum`` and ``duration_trips`` over complete
    trips of more than ``low`` and at most ``high`` minutes (so mean durations of
    any selection are sums over cells); and the day's ``avgTemp``. Every dashboard
    filter except the end station is a filter on these keys, so selections are
    answered from the cube, whose size is bounded by days x 24 x rider types x
    start stations, without scanning trips. Weather joins the aggregated cells.
    """
    d = duration_minutes("started_at", "ended_at")
    complete = (
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & F.col("member_casual").isNotNull()
    )
    in_window = complete & (d > F.lit(float(low))) & (d <= F.lit(float(high)))
    cells = trips.groupBy(
        trip_date("started_at").alias("date"),
        hour_of_day("started_at").alias("hour"),
        "member_casual",
        "start_station_name",
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(F.when(in_window, d)).alias("duration_sum"),
        F.count_if(in_window).alias("duration_trips"),
    )
    joined = join_small(cells, weather.select("date", "avgTemp"), "date", "left")
    return joined.select(
        "date", "hour", "member_casual", "start_station_name",
        "rides", "duration_sum", "duration_trips", "avgTemp",
    )
