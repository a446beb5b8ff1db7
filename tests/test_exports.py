"""Exports to named places, archives of the older layout, samples of copies and weather effects."""

import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest

from ridelens.operators.cleaning import sample_exact
from ridelens.operators.demand import precipitation_demand, weather_effects
from ridelens.plans import ingest
from ridelens.sources import archives
from ridelens.sources.csv_io import current_export, publish_csv, read_text_csv

OLDER = (
    "StartTime,stoptime,start station id,start station name,start station latitude,start station longitude,"
    "end station id,end station name,end station latitude,end station longitude,usertype,bikeid\n"
    "3/4/2022 8:15,2022-03-04 08:25:00.5000,12.10,Pier N/A,40.5,-74.1,7,Elm St,junk,-74.0,Customer,99\n"
)


def zipped(text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("older.csv", text)
    return buffer.getvalue()


def test_older_layout_fills_the_current_columns(spark, scratch):
    os.makedirs(f"{scratch}/in coming")
    with open(f"{scratch}/in coming/202203-bikeshare-tripdata.zip", "wb") as fh:
        fh.write(zipped(OLDER))
    listing = archives.read_archive_folder(spark, scratch)
    assert "content" not in listing.columns
    row = archives.typed_archive_trips(archives.ingest_trip_archives(listing)).first()
    assert row["started_at"] == dt.datetime(2022, 3, 4, 8, 15)
    assert row["ended_at"] == dt.datetime(2022, 3, 4, 8, 25, 0, 500000)
    assert (row["start_station_name"], row["start_station_id"], row["start_lat"]) == ("Pier N/A", "12.10", 40.5)
    assert (row["end_station_name"], row["end_lat"], row["end_lng"]) == ("Elm St", None, -74.0)
    assert row["usertype"] == "Customer" and row["extra"] == {"bikeid": "99"}
    assert archives.archive_rejects(listing).count() == 0


def test_an_exact_header_wins_over_an_alias():
    assert archives.current_names(["starttime", "started_at", "Stoptime", "ended_at"]) == [
        "starttime", "started_at", "Stoptime", "ended_at"
    ]


def test_enriched_export_of_archives(spark, small_root, scratch):
    rows = ingest.enriched_trips_export(spark, small_root, scratch)
    archived = archives.ingest_trip_archives(ingest.tables.trip_archives(spark, small_root))
    assert rows.count() == archived.count() > 0
    assert rows.columns[-4:] == ["usertype", "source_file", "date", "avgTemp"]
    assert rows.where("started_at is null or avgTemp is null").count() < rows.count()
    skipped = read_text_csv(spark, current_export(spark, f"{scratch}/skipped")).collect()
    assert {r["reason"] for r in skipped} == {"unreadable", "no_csv", "no_start_column"}


def test_second_export_replaces_the_first(spark, scratch):
    for text in ("first", "second"):
        publish_csv(spark.createDataFrame([(text,)], "x string"), scratch)
    assert [r["x"] for r in read_text_csv(spark, current_export(spark, scratch)).collect()] == ["second"]


def test_copies_are_drawn_one_by_one(spark):
    df = spark.range(1000).selectExpr("id", "explode(array(1, 1)) as x")
    drawn = Counter(r["id"] for r in sample_exact(df, 1000, 42).collect())
    assert sum(drawn.values()) == 1000
    assert 150 < sum(1 for n in drawn.values() if n == 2) < 350 and max(drawn.values()) == 2


def test_sample_tells_nulls_in_different_columns_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)] * 50, "x string, y string")
    drawn = Counter(tuple(r) for r in sample_exact(df, 99, 1).collect())
    assert sorted(drawn.values()) == [49, 50]


def day(n):
    return dt.date(2022, 1, 3) + dt.timedelta(days=n)


def test_days_with_rain_or_snow_readings(spark):
    counts = spark.createDataFrame([(day(0), 5)], "date date, trip_count long")
    rain = spark.createDataFrame([(day(0), 0.0, None), (day(5), None, 2.5)], "date date, precipitation_mm double, snow_mm double")
    weather = spark.createDataFrame([(day(0), 3.0)], "date date, avgTemp double")
    rows = sorted(tuple(r) for r in precipitation_demand(counts, rain, weather).collect())
    assert rows == [(day(0), "weekday", 5, 0.0, None, 3.0, False), (day(5), "weekend", 0, None, 2.5, None, None)]


def effects(spark, rows):
    schema = "day_type string, trip_count long, avgTemp double, precipitation_mm double, snow_mm double"
    return {r["term"]: r for r in weather_effects(spark.createDataFrame(rows, schema)).collect()}


def test_weather_effects_of_a_known_line(spark):
    rows = []
    for i in range(30):
        temperature, rain, snow, weekend = float(i % 7), float(i % 5), float(i * i % 11), i % 3 == 0
        rides = int(100 + 3 * temperature - 2 * rain - 4 * snow + 10 * weekend)
        rows.append(("weekend" if weekend else "weekday", rides, temperature, rain, snow))
    fit = effects(spark, rows + [("weekday", 10**6, None, 1.0, 1.0)])
    want = {"intercept": 100, "avgTemp": 3, "precipitation_mm": -2, "snow_mm": -4, "weekend": 10}
    assert {t: r["coefficient"] for t, r in fit.items()} == pytest.approx(want)
    assert fit["snow_mm"]["days"] == 30 and fit["snow_mm"]["r_squared"] == pytest.approx(1)


def test_weather_effects_without_a_single_solution(spark):
    constant_snow = [("weekend" if i % 3 else "weekday", i, float(i * i), float(i % 4), 0.0) for i in range(20)]
    proportional = [("weekend" if i % 3 else "weekday", i, float(i), 0.1 * i, float(i * i % 7)) for i in range(20)]
    for rows in ([], constant_snow, proportional, constant_snow[:3]):
        fit = effects(spark, rows)
        assert len(fit) == 5 and {r["coefficient"] for r in fit.values()} == {None}
        assert {r["days"] for r in fit.values()} == {len(rows)}
