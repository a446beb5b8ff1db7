"""Warnings about empty stations against a plain walk through the rides."""

import datetime as dt
import random

import numpy as np

from ridelens.streaming import station_balance
from ridelens.streaming.station_balance import run_station_balance_stream

SCHEMA = (
    "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, end_station_name string"
)
STOCK = {"a": 1, "b": 2, "c": 3}
WAIT = dt.timedelta(minutes=30)


def walked(rides, clock):
    """Every wait of at least half an hour whose end the clock has passed."""
    moves = {}
    for _, start, end, here, there in set(rides):
        for name, at, change in ((here, start, -1), (there, end, 1)):
            if name and at and name.lower() in STOCK:
                day = moves.setdefault((name.lower(), at.date()), {})
                day[at] = day.get(at, 0) + change
    found = set()
    for (name, date), day in moves.items():
        bikes, since = STOCK[name], None
        for at in [*sorted(day), None]:
            now = at or dt.datetime.combine(date, dt.time()) + dt.timedelta(days=1)
            bikes = bikes + day[at] if at else 1
            if bikes > 0:
                if since and now - since >= WAIT and since + WAIT <= clock:
                    found.add((name, since, since + WAIT))
                since = None
            elif since is None:
                since = now
    return sorted(found)


def deliver(spark, source, rides):
    spark.createDataFrame(rides, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_equals_a_plain_walk_across_restarts(spark, scratch):
    draw = random.Random(3)
    source, progress = f"{scratch}/rides", f"{scratch}/progress"
    stock = spark.createDataFrame(list(STOCK.items()), "station_key string, bikes long")
    begin, rides = dt.datetime(2022, 3, 1), []
    for n in range(700):
        start = begin + dt.timedelta(minutes=draw.randrange(10 * 1440))
        end = draw.choice([None, start + dt.timedelta(minutes=draw.randrange(60))])
        rides.append((f"r{n}", start, end, draw.choice([None, " ", "A", "B", "c", "d"]), draw.choice([None, "a", "B", "C"])))
    # Deliveries overlap by up to a day and a half, and repeat earlier rides.
    arrival = sorted(rides, key=lambda r: r[1] + dt.timedelta(hours=draw.randrange(36)))
    for upto in (200, 450, 700):
        deliver(spark, source, arrival[max(0, upto - 280):upto])
        got = run_station_balance_stream(spark, source, stock, progress)
        seen = arrival[:upto]
        clock = max(t for r in seen for t, name in ((r[1], r[3]), (r[2], r[4])) if t and name and name.lower() in STOCK) - dt.timedelta(days=2)
        assert sorted(map(tuple, got.collect())) == walked(seen, clock)
    assert len(walked(rides, clock)) > 20
    # Without new files nothing changes.
    assert sorted(map(tuple, run_station_balance_stream(spark, source, stock, progress).collect())) == walked(rides, clock)


def test_late_rides_and_broken_clocks(spark, scratch):
    source, progress = f"{scratch}/rides", f"{scratch}/progress"
    stock = spark.createDataFrame([("a", 1)], "station_key string, bikes long")

    def day(n, hour=8):
        return dt.datetime(2022, 3, n, hour)

    deliver(spark, source, [("r1", day(1), None, "A", None), ("r2", day(5), dt.datetime(2122, 1, 1), "A", "A")])
    first = run_station_balance_stream(spark, source, stock, progress)
    assert [tuple(r) for r in first.collect()] == [("a", day(1), day(1) + WAIT)]
    # A return on the closed first day and a further start then come too late; the fifth still counts.
    deliver(spark, source, [("r3", day(1, 7), day(1, 8), "B", "A"), ("r4", day(1, 20), None, "A", None), ("r5", day(9), None, "B", "B")])
    deliver(spark, source, [("r6", day(9), None, "A", None)])
    second = run_station_balance_stream(spark, source, stock, progress)
    assert sorted(tuple(r) for r in second.collect()) == [("a", day(d), day(d) + WAIT) for d in (1, 5)]


def test_no_rides_give_no_warnings(spark, scratch):
    deliver(spark, f"{scratch}/rides", [])
    stock = spark.createDataFrame([("a", 1)], "station_key string, bikes long")
    got = run_station_balance_stream(spark, f"{scratch}/rides", stock, f"{scratch}/progress")
    assert got.collect() == []


def test_a_long_history_leaves_only_open_days_in_the_state(spark, scratch):
    source, progress = f"{scratch}/rides", f"{scratch}/progress"
    begin = dt.datetime(2022, 3, 1, 8)
    rides = [(f"r{n}", begin + dt.timedelta(hours=n), None, "A", None) for n in range(24 * 60)]
    deliver(spark, source, rides)
    stock = spark.createDataFrame([("a", 1)], "station_key string, bikes long")
    warnings = run_station_balance_stream(spark, source, stock, progress)
    assert warnings.count() == 59
    first = spark.read.format("statestore").option("batchId", 0).load(f"{progress}/checkpoint")
    assert first.selectExpr("size(value.groupState.events)").first()[0] <= 72


def test_blocks_of_days_give_the_same_waits(monkeypatch):
    draw = np.random.default_rng(4)
    times = np.sort(draw.integers(0, 20 * station_balance.DAY, 3_000))
    changes = draw.choice([-1, 1], 3_000)
    whole = station_balance.waits_without_bikes(times, changes, 3, 30 * station_balance.MINUTE)
    monkeypatch.setattr(station_balance, "BLOCK_EVENTS", 100)
    moves = station_balance.packed(times, changes)
    assert len(whole) and station_balance.waits_by_days(moves, 3, 30 * station_balance.MINUTE).tolist() == whole.tolist()


def test_blocks_of_events_keep_the_latest_move(monkeypatch):
    draw = np.random.default_rng(6)
    monkeypatch.setattr(station_balance, "BLOCK_EVENTS", 50)
    parts = [(draw.integers(-100, 100, 200), draw.integers(0, 10_000, 200)) for _ in range(3)]
    latest = {}
    for event, move in (pair for part in parts for pair in zip(*map(np.ndarray.tolist, part))):
        latest[event] = max(move, latest.get(event, move))
    got = [pair for part in station_balance.latest_moves(parts) for pair in zip(*map(np.ndarray.tolist, part))]
    assert sorted(got) == sorted(latest.items())
