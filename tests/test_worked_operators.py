"""Eight made-up trips, with every result worked out by hand."""

import datetime as dt

import pytest

from ridelens.functions import labels
from ridelens.operators import cleaning, demand, flows, forecast, places, stations

SCHEMA = (
    "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, start_lat double, "
    "start_lng double, end_station_name string, end_lat double, end_lng double, member_casual string"
)
FRIDAY, SATURDAY = dt.date(2022, 1, 7), dt.date(2022, 1, 8)


def at(day, clock):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


@pytest.fixture(scope="module")
def trips(spark):
    a, b = ("A", 1.0, 1.0), ("B", 2.0, 2.0)
    rows = [
        ("1", at(FRIDAY, "08:10"), at(FRIDAY, "08:20"), *a, *b, "member"),
        ("2", at(FRIDAY, "08:50"), at(FRIDAY, "09:10"), *a, *b, "casual"),
        ("3", at(SATURDAY, "09:00"), at(SATURDAY, "09:30"), *a, *b, "member"),
        ("4", at(SATURDAY, "09:00"), at(SATURDAY, "09:05"), *b, *a, "member"),
        ("5", at(SATURDAY, "10:00"), None, *a, None, 2.0, 2.0, "Member"),
        ("6", None, None, *b, *b, "casual"),
        # Without a whole end position, these two do not count where positions matter.
        ("7", at(FRIDAY, "08:00"), at(FRIDAY, "08:30"), *a, "B", None, 2.0, "member"),
        ("8", at(FRIDAY, "23:59"), at(SATURDAY, "00:10"), *a, "B", 2.0, float("nan"), "casual"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_flows(trips):
    pair = ("start_station_name", "end_station_name", "trip_count")
    every = {("A", "B", 3), ("B", "A", 1), ("B", "B", 1)}
    assert rows(flows.od_flows(trips), *pair) == every
    assert rows(flows.by_rider_segment(trips), "segment", *pair) == {("All", *f) for f in every} | {
        ("Member", "A", "B", 2), ("Member", "B", "A", 1), ("Casual", "A", "B", 1), ("Casual", "B", "B", 1)
    }
    assert rows(flows.day_type_flows(trips), "segment", *pair) == {("All", *f) for f in every} | {
        ("Weekday", "A", "B", 2), ("Weekday", "B", "B", 1), ("Weekend", "A", "B", 1), ("Weekend", "B", "A", 1)
    }
    line = flows.flow_segments(flows.od_flows(trips).where("trip_count = 3")).first()
    assert (line["lat_path"], line["lng_path"]) == ([1.0, 2.0, None], [1.0, 2.0, None])


def test_flow_maps(spark, trips):
    layers = flows.flow_layer_table(flows.od_flows(trips))
    # The quantiles of 1, 1, 3 trips all round down to 2; the maximum is added.
    assert rows(layers, "threshold", "rank", "trip_count", "weight", "layer_name", "label") == {
        (t, 1, 3, 1.0, f"Flows ≥ {t} trips (show top 1)", "A → B | trips: 3") for t in (2, 3)
    }
    cuts = spark.createDataFrame([("All", 1), ("All", 3), ("Member", 2)], "segment string, threshold long")
    menu = flows.segment_layer_menu(flows.segment_flows(trips), cuts).collect()
    assert {(r["segment"], r["threshold"], r["pairs"], round(r["width"], 6), r["label"], r["visible"]) for r in menu} == {
        ("All", 1, 3, 1.5, "All ≥ 1 trips (3 pairs)", True),
        ("All", 3, 1, 4.5, "All ≥ 3 trips (1 pairs)", False),
        ("Member", 2, 1, 1.5, "Member ≥ 2 trips (1 pairs)", False),
    }


def test_station_tables(spark, trips):
    assert rows(stations.start_density(trips, cell=0.5)) == {
        ("all", 2, 2, 4), ("all", 4, 4, 2), ("weekday", 2, 2, 2), ("weekday", 4, 4, 1), ("weekend", 2, 2, 2), ("weekend", 4, 4, 1)
    }
    assert rows(stations.top_start_and_end_stations(trips, 1)) == {("start", 1, "A", 6), ("end", 1, "B", 6)}
    assert rows(stations.net_outflow_by_hour(trips), "station", "hour", "starts", "ends", "net") == {
        ("A", 8, 2, 0, 2), ("A", 9, 1, 1, 0), ("A", 10, 1, 0, 1), ("B", 8, 0, 1, -1), ("B", 9, 1, 2, -1)
    }
    traffic = spark.createDataFrame([("All", 1), ("All", 5), ("All", 17), ("Member", 9)], "segment string, traffic long")
    sizes = {tuple(r)[:2]: round(r["size"], 6) for r in stations.scale_station_traffic(traffic).collect()}
    assert sizes == {("All", 1): 6, ("All", 5): 11, ("All", 17): 16, ("Member", 9): 6}


def test_demand_tables(spark, trips):
    assert rows(demand.hourly_profile(trips), "member_casual", "is_weekend", "hour", "rides") == {
        ("member", False, 8, 2), ("casual", False, 8, 1), ("casual", False, 23, 1), ("member", True, 9, 2), ("Member", True, 10, 1)
    }
    weather = spark.createDataFrame([(FRIDAY, 1.0), (dt.date(2022, 1, 9), 2.0)], "date date, avgTemp double")
    assert rows(demand.coverage_counts(trips, weather)) == {(8, 2, 2, 2, 4)}
    assert rows(demand.member_share_by_day(trips)) == {(FRIDAY, 4, 2, 2, 0.5, 0.5), (SATURDAY, 3, 2, 0, 1.0, 0.75)}
    features = rows(demand.trip_features(trips.where("ride_id in ('1', '6')")))
    assert features == {("1", FRIDAY, 8, False, 10.0), ("6", None, None, False, None)}
    attached = spark.createDataFrame([(FRIDAY, 1.0), (FRIDAY, 4.0), (FRIDAY, None), (SATURDAY, None), (None, 9.0)], "date date, avgTemp double")
    assert rows(demand.daily_mean_temperature(attached)) == {(FRIDAY, 2.5), (SATURDAY, None)}
    days = [(FRIDAY, 10, 1.0), (dt.date(2022, 1, 6), 20, 4.0), (dt.date(2022, 1, 5), 30, 5.0), (SATURDAY, 7, -0.5), (dt.date(2022, 1, 4), 9, None)]
    daily = spark.createDataFrame(days, "date date, trip_count long, avgTemp double")
    assert rows(demand.temperature_band_demand(daily)) == {("weekday", 0.0, 2, 15.0, 2.5), ("weekday", 5.0, 1, 30.0, 5.0), ("weekend", -5.0, 1, 7.0, -0.5)}


def test_filling_and_sorting(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, None)], "n int, s string")
    assert rows(cleaning.fill_missing(df, {"n": 0})) == {(2, "b"), (0, "a"), (1, None)}
    assert [r["n"] for r in cleaning.sort_rows(df, ["n"]).collect()] == [1, 2, None]
    assert [r["n"] for r in cleaning.sort_rows(df, ["n"], ascending=False).collect()] == [2, 1, None]


def test_labels(spark):
    made = spark.createDataFrame([("A", "B", 4)], "a string, b string, n int").select(
        labels.layer_label("a", "n", "n"), labels.flow_layer_name("n", "n"), labels.flow_label("a", "b", "n"), labels.station_label("a", "n")
    )
    assert tuple(made.first()) == ("A ≥ 4 trips (4 pairs)", "Flows ≥ 4 trips (show top 4)", "A → B | trips: 4", "A | traffic: 4")


def test_moved_bikes(spark):
    def ride(bike, hour, start, end):
        return bike, at(FRIDAY, f"{hour:02}:00"), at(FRIDAY, f"{hour:02}:30"), start, end

    rides = [ride(1, 8, 1, 2), ride(1, 9, 2, 3), ride(1, 11, 5, 1), ride(2, 8, 1, None), ride(2, 9, 4, 4), ride(2, 10, None, 4), ride(2, 11, 7, 7)]
    rides.append((2, None, None, 9, 9))
    df = spark.createDataFrame(rides, "bikeid long, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_id long, end_station_id long")
    assert rows(places.bike_relocations(df)) == {
        (1, 3, 5, at(FRIDAY, "09:30"), at(FRIDAY, "11:00"), 90.0), (2, 4, 7, at(FRIDAY, "10:30"), at(FRIDAY, "11:00"), 30.0)
    }


def test_forecast_follows_shares_and_ignores_later_rides(spark):
    cutoff = dt.date(2022, 3, 7)
    starts = [(name, at(cutoff - dt.timedelta(days=d), "08:00")) for d in range(1, 57) for name in ["Big", "big ", "Big", "Small"]]
    later = [("Big", at(cutoff, "09:00")), ("New", at(cutoff, "09:00")), (None, at(cutoff, "09:00")), ("Big", None)]
    weather = spark.createDataFrame([(cutoff, 5.0)], "date date, avgTemp double")

    def expected(rides):
        df = spark.createDataFrame(rides, "start_station_name string, started_at timestamp_ntz")
        return {(r[0], r[1]): (round(r[2], 9), r[3]) for r in forecast.station_demand_forecast(df, weather, cutoff).collect()}

    got = expected(starts + later)
    assert len(got) == 2 * 28 and got["big", cutoff] == (3, 1) and got["small", cutoff + dt.timedelta(days=27)] == (1, 0)
    assert {k: v[0] for k, v in expected(starts).items()} == {k: v[0] for k, v in got.items()}
