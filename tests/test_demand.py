import datetime as dt

from pyspark.sql import functions as F

from ridelens.operators import demand
from ridelens.operators.kpis import apply_dashboard_filters, headline_figures

# Trips and weather rows below are made up for the tests.
TRIP_SCHEMA = (
    "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, "
    "end_station_name string, member_casual string"
)


def trips_on(spark, days):
    rows = [(str(i), dt.datetime(2022, 1, d, 8), dt.datetime(2022, 1, d, 8, 10), "A", "B", "member")
            for i, d in enumerate(days)]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def weather_on(spark, pairs):
    return spark.createDataFrame([(dt.date(2022, 1, d), t) for d, t in pairs], "date date, avgTemp double")


def test_weather_calendar_against_trip_calendar(spark):
    trips = trips_on(spark, [1, 1, 4])
    weather = weather_on(spark, [(1, 1.0), (2, 2.0), (3, 3.0)])
    j2 = {r["date"].day: r["trip_count"] for r in demand.daily_on_weather_calendar(trips, weather).collect()}
    assert j2 == {1: 2, 2: 0, 3: 0}
    j3 = {r["date"].day: (r["trip_count"], r["avgTemp"]) for r in demand.daily_on_trip_calendar(trips, weather).collect()}
    assert j3 == {1: (2, 1.0), 4: (1, None)}


def test_rolling_means_count_rows_not_days(spark):
    days = [1, 3, 4, 7, 9, 10, 15, 20]
    daily = spark.createDataFrame(
        [(dt.date(2022, 1, d), i + 1, None) for i, d in enumerate(days)],
        "date date, trip_count bigint, avgTemp double",
    )
    got = [r["trip_count_7d"] for r in demand.rolling_daily_means(daily).orderBy("date").collect()]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_rolling_temperature_skips_missing(spark):
    daily = spark.createDataFrame(
        [(dt.date(2022, 1, d), 1, t) for d, t in [(1, None), (2, 10.0), (3, None), (4, 20.0)]],
        "date date, trip_count bigint, avgTemp double",
    )
    got = [r["avgTemp_7d"] for r in demand.rolling_daily_means(daily).orderBy("date").collect()]
    assert got == [None, 10.0, 10.0, 15.0]


def test_calendar_grid_fills_gaps(spark):
    grid = demand.calendar_grid(trips_on(spark, [1, 1, 4])).orderBy("date").collect()
    assert [(r["date"].day, r["rides"]) for r in grid] == [(1, 2), (2, 0), (3, 0), (4, 1)]
    assert grid[1]["weekday"] == 7 and grid[1]["iso_week"] == 52


def test_unusual_days_needs_two_earlier_rows(spark):
    counts = spark.createDataFrame(
        [(dt.date(2022, 1, d), c) for d, c in [(1, 10), (2, 12), (3, 11), (4, 100), (5, 10), (6, 10)]],
        "date date, trip_count bigint",
    )
    rows = demand.unusual_days(counts).orderBy("date").collect()
    assert rows[0]["mean_7"] is None and rows[1]["std_7"] is None
    assert rows[3]["unusual"] is True and rows[2]["unusual"] is False


def test_fit_handles_constant_counts(spark):
    daily = spark.createDataFrame(
        [(dt.date(2022, 1, d), 5, float(d)) for d in (3, 4, 5, 6)],
        "date date, trip_count bigint, avgTemp double",
    )
    row = demand.ridership_temperature_fit(daily).first()
    assert row["slope"] == 0.0 and row["correlation"] is None


def test_kpis_and_empty_selection(spark):
    rows = [
        ("1", dt.datetime(2022, 1, 1, 8), dt.datetime(2022, 1, 1, 8, 10), "A", "B", "member"),
        ("2", dt.datetime(2022, 1, 1, 9), dt.datetime(2022, 1, 1, 9, 30), "A", "C", "casual"),
        ("3", dt.datetime(2022, 1, 2, 9), dt.datetime(2022, 1, 2, 9, 0, 30), "B", "C", "Member"),
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    enriched = demand.enrich_with_weather(trips, weather_on(spark, [(1, 4.0), (3, 9.0)]))
    k = headline_figures(enriched).first()
    assert k["rides"] == 3 and abs(k["mean_duration_min"] - 20.0) < 1e-9
    assert k["member_share"] == 0.5 and k["top_start_station"] == "A" and k["top_end_station"] == "C"
    assert k["mean_temp"] == 4.0
    empty = headline_figures(apply_dashboard_filters(enriched, rider="member", hours=[23])).first()
    assert empty["rides"] == 0 and empty["mean_duration_min"] is None and empty["top_start_station"] is None


def test_enrichment_keeps_row_count(spark, small_root):
    from ridelens.plans.common import daily_weather
    from ridelens.sources.tables import rides

    trips = rides(spark, small_root)
    enriched = demand.enrich_with_weather(trips, daily_weather(spark, small_root))
    assert enriched.count() == trips.count()
    assert enriched.where(F.col("started_at").isNull() & F.col("avgTemp").isNotNull()).count() == 0


def test_cube_answers_match_direct_jobs(spark, small_root):
    from ridelens.operators.stations import station_frequency
    from ridelens.sources.tables import rides

    trips = rides(spark, small_root)
    cube = demand.demand_cube(trips)
    assert sorted(demand.daily_counts_from_cube(cube).collect()) == sorted(demand.daily_trip_counts(trips).collect())
    assert sorted(demand.hourly_profile_from_cube(cube).collect()) == sorted(demand.hourly_profile(trips).collect())
    from_cube = (
        cube.where(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(F.sum("rides").cast("bigint").alias("trips"))
    )
    assert sorted(from_cube.collect()) == sorted(station_frequency(trips).collect())
