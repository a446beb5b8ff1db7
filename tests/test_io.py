import datetime as dt
import re

from ridelens.sources.csv_io import FILE_RECORDS, read_text_csv, read_trips_csv, read_weather_csv, write_csv
from ridelens.sources.tables import TRIP_COLUMNS

from helpers import as_multiset


def test_trip_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows for the test: commas, quotes, newlines, accents, spaces and NULLs.
    rows = [
        ("R1", dt.datetime(2022, 1, 1, 8, 0, 0, 123456), 'Pier "9", Ferry', "Café Verlaine ", 40.1234567891, dt.date(2022, 1, 1), 1.5),
        ("R2", None, "", "  two  spaces", None, None, None),
        ("R3", dt.datetime(2022, 12, 31, 23, 59, 59), "line\nbreak", None, -0.5, dt.date(2022, 12, 31), -1.17),
    ]
    schema = "ride_id string, started_at timestamp_ntz, start_station_name string, end_station_name string, start_lat double, date date, avgTemp double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/trips"
    write_csv(df, path)
    write_csv(df, path, mode="overwrite")
    back = read_trips_csv(spark, path, df.columns)
    assert back.dtypes == df.dtypes
    assert sorted(back.collect(), key=lambda r: r["ride_id"]) == sorted(df.collect(), key=lambda r: r["ride_id"])


def test_weather_csv_drops_junk_dates(spark, scratch):
    path = f"{scratch}/weather"
    with open(f"{scratch}/w.csv", "w") as fh:
        fh.write("date,avgTemp\n2022-01-01,1.5\n2022-01-02T00:00:00,2\njunk,3\n")
    back = read_weather_csv(spark, f"{scratch}/w.csv")
    assert as_multiset(back.collect()) == as_multiset([(dt.date(2022, 1, 1), 1.5), (dt.date(2022, 1, 2), 2.0)])
    df = spark.createDataFrame([(dt.date(2022, 1, 3), -0.25)], "date date, avgTemp double")
    write_csv(df, path)
    assert read_weather_csv(spark, path).collect() == df.collect()


def test_one_large_partition_becomes_several_files(spark, scratch):
    path = write_csv(spark.range(0, 2 * FILE_RECORDS + 1, 1, 1), f"{scratch}/numbers")
    back = read_text_csv(spark, path, ["id"])
    assert len(back.inputFiles()) == 3
    assert back.distinct().count() == 2 * FILE_RECORDS + 1


def test_code_that_types_trips_can_be_compiled(spark, scratch, capsys):
    columns = [*TRIP_COLUMNS, "date", "avgTemp"]
    path = write_csv(spark.createDataFrame([("x",) * len(columns)], columns), f"{scratch}/trips")
    read_trips_csv(spark, path, columns).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets longer methods row by row and never compiles them.
    assert sizes and max(sizes) < 8_000
