from ridelens.operators.demand import daily_trip_counts
from ridelens.sources.tables import rides
from ridelens.streaming.daily_counts import run_daily_count_stream


def test_restart_resumes_and_counts_late_rows(spark, small_root, scratch):
    trips = rides(spark, small_root)
    source = f"{scratch}/incoming"
    out = f"{scratch}/out"
    files = sorted(r["source_file"] for r in trips.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    # Later files hold late rides of earlier dates; files arrive in two deliveries.
    trips.where(trips.source_file.isin(half)).write.mode("errorifexists").parquet(f"{source}/delivery1")
    first = run_daily_count_stream(spark, f"{source}/*", out, max_files_per_trigger=1)
    assert first.count() > 0
    trips.where(~trips.source_file.isin(half)).write.mode("errorifexists").parquet(f"{source}/delivery2")
    second = run_daily_count_stream(spark, f"{source}/*", out, max_files_per_trigger=1)
    want = sorted(tuple(r) for r in daily_trip_counts(trips).collect())
    assert sorted(tuple(r) for r in second.collect()) == want


def test_rerun_without_new_files_changes_nothing(spark, small_root, scratch):
    trips = rides(spark, small_root)
    source = f"{scratch}/incoming"
    out = f"{scratch}/out"
    trips.write.mode("errorifexists").parquet(f"{source}/delivery1")
    first = sorted(tuple(r) for r in run_daily_count_stream(spark, f"{source}/*", out).collect())
    again = sorted(tuple(r) for r in run_daily_count_stream(spark, f"{source}/*", out).collect())
    assert first == again == sorted(tuple(r) for r in daily_trip_counts(trips).collect())


def test_job_resumes_in_its_progress_folder(spark, small_root, scratch):
    from ridelens.plans.streaming import stream_daily_trip_counts

    trips = rides(spark, small_root)
    early = trips.where("ride_id < '8'")
    root, progress = f"{scratch}/tables", f"{scratch}/progress"
    early.write.parquet(f"{root}/rides.parquet")
    first = stream_daily_trip_counts(spark, root, progress)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, daily_trip_counts(early).collect()))
    trips.where("ride_id >= '8'").write.mode("append").parquet(f"{root}/rides.parquet")
    second = stream_daily_trip_counts(spark, root, progress)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, daily_trip_counts(trips).collect()))


def test_unfinished_attempt_is_not_read(spark, small_root, scratch):
    from ridelens.streaming.daily_counts import read_daily_counts

    source, out = f"{scratch}/incoming", f"{scratch}/out"
    trips = rides(spark, small_root)
    trips.write.parquet(f"{source}/delivery1")
    complete = run_daily_count_stream(spark, f"{source}/*", out)
    # A part of a table, as a crash would leave it.
    complete.limit(3).write.parquet(f"{out}/daily_counts/9-zzzz")
    assert read_daily_counts(spark, out).count() == daily_trip_counts(trips).count()


def test_current_rides_take_the_latest_month_in_any_order(spark, small_root, scratch):
    from ridelens.streaming.current_rides import run_current_rides_stream

    def ride(ride_id, ended, bike, file):
        # A made-up delivery of one ride.
        return f"('{ride_id}', {ended}, '{bike}', '{file}')"

    def deliver(*versions):
        columns = "ride_id, ended_at, rideable_type, source_file"
        spark.sql(f"SELECT * FROM VALUES {', '.join(versions)} AS t({columns})").write.mode("append").parquet(f"{scratch}/in")

    late, early = "TIMESTAMP_NTZ'2022-02-01 09:00:00'", "TIMESTAMP_NTZ'2022-02-01 08:00:00'"
    deliver(ride("a", "NULL", "classic", "202203-trips.csv"), ride("b", early, "x", "202202-trips.csv"), ride("c", early, "x", "202202.csv"))
    first = run_current_rides_stream(spark, f"{scratch}/in", f"{scratch}/out")
    assert first.count() == 3
    deliver(ride("a", late, "electric", "202202-trips.csv"), ride("b", late, "a", "202202-trips.csv"), ride("c", early, "y", "202202.csv"))
    deliver(ride("b", early, "x", "202202-trips.csv"))
    second = run_current_rides_stream(spark, f"{scratch}/in", f"{scratch}/out")
    got = {r["ride_id"]: (r["ended_at"] and r["ended_at"].hour, r["rideable_type"]) for r in second.collect()}
    assert got == {"a": (None, "classic"), "b": (9, "a"), "c": (8, "y")}
    again = run_current_rides_stream(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_stock_needs_of_a_worked_day(spark):
    from datetime import date, datetime

    from ridelens.operators.stations import station_stock_needs

    def at(text):
        return datetime.fromisoformat(f"2022-05-01 {text}")

    # Made-up rides: two leave "Pier 1", then three arrive; one has no times, one no names.
    rows = [
        ("Pier 1", at("08:00"), None, at("08:10")),
        (" pier  1", at("08:05"), "", at("08:20")),
        (None, at("08:00"), "PIER 1", at("08:10")),
        (None, at("08:00"), "Pier 1", at("08:20")),
        (None, at("08:00"), "Pier 1 ", at("08:30")),
        ("Pier 1", None, "Pier 1", None),
    ]
    schema = "start_station_name string, started_at timestamp_ntz, end_station_name string, ended_at timestamp_ntz"
    got = station_stock_needs(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [("pier 1", date(2022, 5, 1), 2, 3, 2, 1, at("08:05"))]
