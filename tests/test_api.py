"""Smaller building blocks: header normalisation, projection, saved reply files, loader."""

import datetime as dt
import io
import json
import zipfile

import pytest

from ridelens.operators.cleaning import normalize_headers, project, select_required, union_batches
from ridelens.operators.demand import enrich_with_weather
from ridelens.operators.stations import endpoint_counts
from ridelens.sources.archives import load_trips
from ridelens.sources.weather import read_weather_json


def test_normalize_headers_priority(spark):
    df = spark.createDataFrame([(1, 2)], "start_time int, starttime int")
    assert normalize_headers(df).columns == ["start_time", "started_at"]
    assert normalize_headers(spark.createDataFrame([(1,)], "`Started At` int")).columns == ["started_at"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1,)], "ended_at int"))


def test_project_and_required(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = project(df, ["x", "y"], rename={"y": "name"}, constants={"segment": "All"})
    assert out.columns == ["x", "name", "segment"] and out.first()["segment"] == "All"
    with pytest.raises(ValueError, match="z, w"):
        select_required(df, ["x", "z", "w"])


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(3, 4, 5)], "b int, a int, c int")
    rows = sorted(tuple(r) for r in union_batches([a, b]).collect())
    assert rows == [(1, 2, None), (4, 3, 5)]


def test_saved_reply_files(spark, scratch):
    # Made-up weather replies for the test.
    good = {"metadata": {}, "results": [
        {"date": "2022-01-01T00:00:00", "datatype": "TMIN", "station": "W1", "attributes": "", "value": -5},
        {"date": "2022-01-02T00:00:00", "datatype": "TMAX", "station": "W1", "attributes": "", "value": 40},
        {"date": "2022-02-01T00:00:00", "datatype": "TMIN", "station": "W2", "attributes": "", "value": 1},
    ]}
    for i, body in enumerate([good, {}, {"status": "429"}]):
        with open(f"{scratch}/reply{i}.json", "w") as fh:
            json.dump(body, fh, indent=2)
    obs = read_weather_json(spark, scratch, station="W1", start="2022-01-01", end="2022-01-31", datatypes=["TMIN"])
    assert [(r["date"], r["value"]) for r in obs.collect()] == [(dt.date(2022, 1, 1), -5.0)]
    assert read_weather_json(spark, scratch).count() == 3


def test_enrichment_keeps_existing_temperature(spark):
    trips = spark.createDataFrame([("1", dt.datetime(2022, 1, 1, 8), 7.5)], "ride_id string, started_at timestamp_ntz, avgTemp double")
    weather = spark.createDataFrame([(dt.date(2022, 1, 1), 1.0)], "date date, avgTemp double")
    row = enrich_with_weather(trips, weather).first()
    assert row["avgTemp"] == 7.5 and row["date"] == dt.date(2022, 1, 1)


def test_endpoint_counts_one_side(spark, small_root):
    from ridelens.sources.tables import rides

    both = endpoint_counts(rides(spark, small_root))
    start = endpoint_counts(rides(spark, small_root), side="start")
    assert start.count() == both.where("side = 'start'").count()


def test_load_trips_returns_rejects(spark):
    # A made-up archive and a deliberately broken one.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", "started_at,ride_id\n2022-01-01 00:00:00,R1\n")
    rows = [
        ("/l/202201-bikeshare-tripdata.zip", dt.datetime(2022, 2, 1), 1, bytearray(buf.getvalue())),
        ("/l/202202-bikeshare-tripdata.zip", dt.datetime(2022, 3, 1), 1, bytearray(b"not a zip")),
    ]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    trips, rejects = load_trips(listing)
    assert [r["ride_id"] for r in trips.collect()] == ["R1"]
    assert [tuple(r) for r in rejects.collect()] == [("/l/202202-bikeshare-tripdata.zip", "unreadable")]
    with pytest.raises(ValueError):
        load_trips(listing, on_error="fail")


def test_command_line_lists_every_job():
    from ridelens.__main__ import jobs

    names = set(jobs())
    assert {"daily_trend_7d", "flow_layer_map", "stream_daily_trip_counts", "archive_rejects"} <= names
    assert "materialized" not in names


def test_command_line_writes_and_refuses_existing_output(spark, small_root, scratch):
    from ridelens.__main__ import main

    out = f"{scratch}/top"
    main(["top_stations", small_root, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "station", "trips"] and written.count() == 20
    with pytest.raises(Exception):
        main(["top_stations", small_root, "--out", out])
