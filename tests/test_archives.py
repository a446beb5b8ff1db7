import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ridelens.sources import archives

# Archives, members and trip rows below are made up for the tests.
SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
CURRENT = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def listing(spark, files):
    rows = [(p, dt.datetime(2022, 2, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, SCHEMA)


def row(i, start="2022-01-05 08:00:00", member="member"):
    return f"R{i},classic_bike,{start},2022-01-05 08:10:00,\"Pier 9, Ferry\",1.1,B,2.2,40.7,-74.0,40.8,-73.9,{member}\n"


def test_discovery_rules(spark):
    names = [
        "/land/a/202201-bikeshare-tripdata.zip",
        "/land/202102-BikeShare-Tripdata.zip",
        "/land/2022-bikeshare-tripdata.zip",
        "/land/JC-202201-bikeshare-tripdata.zip",
        "/land/202201-bikeshare-tripdata.ZIP",
    ]
    df = listing(spark, {n: b"x" for n in names})
    got = sorted(r["path"] for r in archives.discover_archives(df).collect())
    assert got == sorted(names[:2])
    with pytest.raises(FileNotFoundError):
        archives.discover_archives(listing(spark, {"/land/readme.zip": b"x"}))


def test_members_all_or_first(spark):
    content = make_zip({"a.csv": CURRENT + row(1) + row(2), "b.CSV": CURRENT + row(3) + "\n\n", "notes.txt": "hi"})
    df = listing(spark, {"/l/202201-bikeshare-tripdata.zip": content})
    members = {r["member"]: r["data_rows"] for r in archives.archive_members(df).collect()}
    assert members == {"a.csv": 2, "b.CSV": 1}
    assert archives.ingest_trip_archives(df).count() == 3
    assert archives.ingest_trip_archives(df, members="first").count() == 2


def test_rejects_and_skips_whole_archives(spark):
    files = {
        "/l/202201-bikeshare-tripdata.zip": make_zip({"x.csv": CURRENT + row(1), "__MACOSX/._x.csv": "junk"}),
        "/l/202202-bikeshare-tripdata.zip": b"PK\x03\x04 this is cut short",
        "/l/202203-bikeshare-tripdata.zip": make_zip({"readme.txt": "none"}),
        "/l/202204-bikeshare-tripdata.zip": make_zip({"ok.csv": CURRENT + row(2), "bad.csv": "ride_id,member_casual\nR,member\n"}),
    }
    df = listing(spark, files)
    got = {r["path"]: r["reason"] for r in archives.archive_rejects(df).collect()}
    assert got == {
        "/l/202202-bikeshare-tripdata.zip": "unreadable",
        "/l/202203-bikeshare-tripdata.zip": "no_csv",
        "/l/202204-bikeshare-tripdata.zip": "no_start_column",
    }
    rows = archives.ingest_trip_archives(df).collect()
    assert [r["ride_id"] for r in rows] == ["R1"] and rows[0]["start_station_name"] == "Pier 9, Ferry"


def test_header_aliases(spark):
    assert archives.resolve_start_header(["StartTime", "x"]) == "StartTime"
    assert archives.resolve_start_header(["Started At"]) == "Started At"
    assert archives.resolve_start_header(["start_time", "starttime"]) == "starttime"
    assert archives.resolve_start_header(["ended_at"]) is None


def test_ingest_types_and_missing_tokens(spark):
    text = "Start_Time,ride_id,member_casual,start_lat,extra_col\n2022-01-01T23:00:00-05:00,R1,NA,NaN,v\n3/4/2022 8:15,R2,casual,40.5,\n"
    df = listing(spark, {"/l/202201-bikeshare-tripdata.zip": make_zip({"m.csv": text})})
    rows = sorted(archives.typed_archive_trips(archives.ingest_trip_archives(df)).collect(), key=lambda r: r["ride_id"])
    assert rows[0]["started_at"] == dt.datetime(2022, 1, 2, 4, 0)
    assert rows[0]["member_casual"] is None and rows[0]["start_lat"] is None
    assert rows[0]["extra"] == {"extra_col": "v"}
    assert rows[1]["started_at"] == dt.datetime(2022, 3, 4, 8, 15) and rows[1]["start_lat"] == 40.5


def test_members_of_the_tables_match_python_zipfile(spark, small_root):
    from ridelens.sources.tables import trip_archives

    listing_df = trip_archives(spark, small_root)
    got = {(r["archive_path"], r["member"]): r["data_rows"] for r in archives.archive_members(listing_df).collect()}
    want = {}
    for r in archives.discovered(listing_df).select("path", "content").collect():
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(r["content"])))
        except zipfile.BadZipFile:
            continue
        for name in zf.namelist():
            if name.lower().endswith(".csv") and not name.startswith("__MACOSX/"):
                lines = zf.read(name).decode("utf-8").rstrip("\r\n").split("\n")
                want[(r["path"], name)] = len(lines) - 1
    assert got == want


def test_landing_folder_of_zip_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing/2022", exist_ok=True)
    with open(f"{scratch}/landing/2022/202201-bikeshare-tripdata.zip", "wb") as fh:
        fh.write(make_zip({"a.csv": CURRENT + row(1) + row(2)}))
    with open(f"{scratch}/landing/notes.txt", "w") as fh:
        fh.write("not an archive")
    listing = archives.read_archive_folder(spark, f"{scratch}/landing")
    assert [r["name"] for r in archives.discover_archives(listing).collect()] == ["202201-bikeshare-tripdata.zip"]
    assert archives.ingest_trip_archives(listing).count() == 2


def test_ragged_rows_are_kept(spark):
    text = (
        "started_at,ride_id,member_casual\n"
        "2022-01-01 08:00:00,R1,member\n"
        "2022-01-01 09:00:00,R2\n"
        "\n"
        "2022-01-01 10:00:00,R3,casual,surplus\n"
        "2022-01-01 11:00:00,R4,NA\n"
    )
    df = listing(spark, {"/l/202201-bikeshare-tripdata.zip": make_zip({"m.csv": text})})
    rows = sorted(archives.ingest_trip_archives(df, batch_rows=2).collect(), key=lambda r: r["ride_id"])
    assert [(r["ride_id"], r["member_casual"]) for r in rows] == [
        ("R1", "member"), ("R2", None), ("R3", "casual"), ("R4", None)
    ]
    assert rows[2]["extra"] == {"_field4": "surplus"}
    assert [r["line"] for r in rows] == [1, 2, 3, 4]


def test_read_zipped_csv_columns(spark):
    df = listing(spark, {"/l/202201-bikeshare-tripdata.zip": make_zip({"a.csv": CURRENT + row(1)})})
    out = archives.read_zipped_csv(df, columns=["ride_id", "started_at"])
    assert out.columns == ["archive_path", "member", "line", "ride_id", "started_at"]
    assert out.first()["started_at"] == "2022-01-05 08:00:00"


def test_damaged_member_skips_the_archive(spark):
    # A made-up archive whose compressed data is deliberately damaged after the header.
    good = make_zip({"a.csv": CURRENT + "".join(row(i) for i in range(2000))})
    damaged = bytearray(good)
    middle = len(damaged) // 2
    damaged[middle:middle + 40] = bytes(40)
    files = {"/l/202201-bikeshare-tripdata.zip": bytes(damaged), "/l/202202-bikeshare-tripdata.zip": make_zip({"b.csv": CURRENT + row(1)})}
    df = listing(spark, files)
    assert {r["path"]: r["reason"] for r in archives.archive_rejects(df).collect()} == {
        "/l/202201-bikeshare-tripdata.zip": "unreadable"
    }
    assert [r["ride_id"] for r in archives.ingest_trip_archives(df).collect()] == ["R1"]


def test_members_are_read_in_tasks_of_their_own(spark, scratch):
    members = {f"m{k}.csv": CURRENT + "".join(row(100 * k + i) for i in range(50)) for k in range(12)}
    path = "202201-bikeshare-tripdata.zip"
    with open(f"{scratch}/{path}", "wb") as fh:
        fh.write(make_zip(members))
    for df in (listing(spark, {f"/l/{path}": make_zip(members)}), archives.read_archive_folder(spark, scratch)):
        got = archives.ingest_trip_archives(df).withColumn("task", F.spark_partition_id())
        assert {r["ride_id"] for r in got.collect()} == {f"R{100 * k + i}" for k in range(12) for i in range(50)}
        assert got.select("member", "task").distinct().count() == 12
        assert got.select("task").distinct().count() > 3


@pytest.mark.parametrize("damage", ["data", "name"])
def test_one_damaged_member_of_many_rejects_the_archive(spark, damage):
    # A made-up archive in which one member in the middle is deliberately damaged.
    good = make_zip({f"m{k}.csv": CURRENT + "".join(row(i) for i in range(300)) for k in range(5)})
    info = zipfile.ZipFile(io.BytesIO(good)).getinfo("m2.csv")
    at = info.header_offset + (31 if damage == "name" else 400)
    bad = good[:at] + bytes(20) + good[at + 20 :]
    df = listing(spark, {"/l/202201-bikeshare-tripdata.zip": bad, "/l/202202-bikeshare-tripdata.zip": make_zip({"b.csv": CURRENT + row(1)})})
    assert [tuple(r) for r in archives.archive_rejects(df).collect()] == [("/l/202201-bikeshare-tripdata.zip", "unreadable")]
    assert [r["member"] for r in archives.archive_members(df).collect()] == ["b.csv"]
    assert [r["ride_id"] for r in archives.ingest_trip_archives(df).collect()] == ["R1"]
