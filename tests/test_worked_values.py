"""Small inputs with results worked out by hand."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ridelens.functions.columns import parse_date
from ridelens.operators.cleaning import drop_incomplete
from ridelens.operators.demand import ridership_temperature_fit
from ridelens.operators.flows import filter_flows, scale_flow_weights, scale_layer_widths, top_flows_by_threshold
from ridelens.operators.topk import ranked
from ridelens.sources.archives import describe_member

FLOW = "start_station_name string, start_lat double, start_lng double, end_station_name string, end_lat double, end_lng double"


def flows(spark, counts):
    rows = [("All", f"s{i}", 1.0, 1.0, "e", 2.0, 2.0, n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, f"segment string, {FLOW}, trip_count bigint")


def test_dates_with_junk_are_null(spark):
    texts = ["2022-01-01", "2022-01-01T00:00:00", "2022", "2022-01-01Tjunk", "2022-01-02 zz", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").alias("d"))
    assert [r["d"] for r in df.collect()] == [dt.date(2022, 1, 1)] * 2 + [None] * 5


def test_fit_of_a_known_line_and_of_a_constant(spark):
    days = [dt.date(2022, 1, 3) + dt.timedelta(days=i) for i in range(5)]
    line = spark.createDataFrame([(d, 100 + 3 * i, float(i)) for i, d in enumerate(days)], "date date, trip_count bigint, avgTemp double")
    row = ridership_temperature_fit(line).where("day_type = 'weekday'").first()
    assert row["slope"] == pytest.approx(3) and row["intercept"] == pytest.approx(100) and row["correlation"] == pytest.approx(1)
    many = [(dt.date(2022, 1, 3) + dt.timedelta(days=7 * i), i, 0.1) for i in range(33)]
    flat = spark.createDataFrame(many, "date date, trip_count bigint, avgTemp double").repartition(3)
    assert ridership_temperature_fit(flat).first()["slope"] is None


def test_ranks_are_consecutive_over_parts_and_ties(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("x"), "id").repartition(5)
    got = ranked(df, [F.col("x").desc(), F.col("id").asc()]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(r["x"], r["id"]) for r in got] == sorted(((i % 7, i) for i in range(1000)), key=lambda p: (-p[0], p[1]))


def test_flow_layers_weights_and_widths(spark):
    cutoffs = spark.createDataFrame([("All", 10), ("All", 100)], "segment string, threshold bigint")
    top = top_flows_by_threshold(flows(spark, [1, 10, 100, 1000]), cutoffs)
    assert sorted((r["threshold"], r["rank"], r["trip_count"]) for r in top.collect()) == [
        (10, 1, 1000), (10, 2, 100), (10, 3, 10), (100, 1, 1000), (100, 2, 100)
    ]
    weights = {r["trip_count"]: r["weight"] for r in scale_flow_weights(top.where("threshold = 10")).collect()}
    assert weights == pytest.approx({10: 1.0, 100: 2.5, 1000: 4.0})
    assert filter_flows(flows(spark, [1, 5, 9]), 5).count() == 2
    widths = scale_layer_widths(spark.createDataFrame([("All", 1), ("All", 10), ("All", 100)], "segment string, threshold bigint"))
    ordered = [r["width"] for r in widths.orderBy("threshold").collect()]
    assert ordered[1] - ordered[0] == pytest.approx(ordered[2] - ordered[1]) and ordered[0] < ordered[2]


def test_incomplete_trips_are_dropped(spark):
    t = dt.datetime(2022, 1, 1)
    rows = [(t, t, "member"), (None, t, "member"), (t, None, "member"), (t, t, None)]
    df = spark.createDataFrame(rows, "started_at timestamp_ntz, ended_at timestamp_ntz, member_casual string")
    assert drop_incomplete(df).count() == 1


def test_encrypted_archive_is_unreadable_and_long_headers_are_not():
    # Made-up archives: one is marked as encrypted, one has a very long header field.
    def archive(header):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as file:
            file.writestr("trips.csv", f"{header}\n2022-01-01 00:00:00\n")
        return bytearray(buffer.getvalue())

    def described(content):
        return describe_member(zipfile.ZipFile(io.BytesIO(content)), "trips.csv")

    locked = archive("started_at")
    locked[6] |= 1
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    assert described(locked)[0] == "unreadable"
    reason, _, start, _, rows = described(archive(f"started_at,{'x' * 200_000}"))
    assert (reason, start, rows) == (None, "started_at", 1)
    reason, _, start, missing, _ = described(archive("Started_At"))
    assert reason is None and start is None and "started_at" in missing
