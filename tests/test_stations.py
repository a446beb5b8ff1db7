from ridelens.operators import stations

# Trips below are made up for the tests.
SCHEMA = (
    "ride_id string, started_at timestamp_ntz, start_station_name string, end_station_name string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string"
)
A = (40.70, -74.00)
B = (40.80, -73.90)


def trip(i, s, e, rider="member", sp=A, ep=B):
    return (str(i), None, s, e, sp[0], sp[1], ep[0], ep[1], rider)


def test_round_trip_counts_twice(spark):
    df = spark.createDataFrame(
        [trip(1, "A", "B"), trip(2, "A", "B"), trip(3, "A", "A", ep=A)], SCHEMA
    )
    rows = {r["station"]: (r["starts"], r["ends"], r["traffic"], r["net"])
            for r in stations.net_outflow_hotspots(df).collect()}
    assert rows == {"A": (3, 1, 4, 2), "B": (0, 2, 2, -2)}


def test_segments_and_equal_traffic_size(spark):
    df = spark.createDataFrame([trip(1, "A", "B"), trip(2, "B", "A", "casual", B, A)], SCHEMA)
    seg = stations.station_traffic(df)
    sizes = stations.scale_station_traffic(seg).collect()
    assert {r["segment"] for r in sizes} == {"All", "Member", "Casual"}
    assert all(r["size"] == 6.0 for r in sizes if r["segment"] == "All")
    layer = stations.station_traffic_map(df).collect()
    assert all(r["size"] == 3.0 for r in layer)
    assert sorted(r["label"] for r in layer) == ["A | traffic: 2", "B | traffic: 2"]


def test_top_stations_with_and_without_unknown(spark):
    names = ["A", "A", "B", None, None, None]
    df = spark.createDataFrame([trip(i, n, "B") for i, n in enumerate(names)], SCHEMA)
    assert [(r["station"], r["trips"]) for r in stations.top_stations(df).orderBy("rank").collect()] == [
        ("A", 2), ("B", 1)
    ]
    assert [(r["rank"], r["station"], r["trips"]) for r in stations.top_stations_with_unknown(df).collect()] == [
        (1, "Unknown station", 3), (2, "A", 2), (3, "B", 1)
    ]


def test_two_positions_make_two_stations(spark):
    df = spark.createDataFrame([trip(1, "A", "B"), trip(2, "A", "B", sp=(40.7001, -74.0))], SCHEMA)
    starts = [r for r in stations.endpoint_counts(df).collect() if r["side"] == "start"]
    assert len(starts) == 2


def test_results_survive_repartitioning(spark, small_root):
    from ridelens.sources.tables import rides

    trips = rides(spark, small_root)
    a = sorted(stations.station_traffic(trips).collect())
    b = sorted(stations.station_traffic(trips.repartition(13)).collect())
    assert a == b


def test_density_all_is_weekday_plus_weekend(spark, small_root):
    from pyspark.sql import functions as F

    from ridelens.sources.tables import rides

    d = stations.start_density(rides(spark, small_root))
    wide = d.groupBy("cell_lat", "cell_lng").pivot("day_type", ["all", "weekday", "weekend"]).sum("starts").fillna(0)
    assert wide.where(F.col("all") != F.col("weekday") + F.col("weekend")).count() == 0
