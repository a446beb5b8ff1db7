"""Smoother, duration sketches, share breaks and usage types against plain versions on made-up data."""

import datetime as dt
import itertools
import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.operators import breaks, durations, usage_types
from ridelens.operators.demand import weather_smoother


def plain_smooth(rows, x0):
    """Local linear regression over ``(temperature, trips)`` at ``x0``."""
    k = math.ceil(2 * len(rows) / 3)
    h = sorted(abs(x - x0) for x, _ in rows)[k - 1]
    w = [(1 - (abs(x - x0) / h) ** 3) ** 3 if abs(x - x0) < h else 0.0 for x, _ in rows] if h else [float(x == x0) for x, _ in rows]
    total = sum(w)
    mx, my = (sum(wi * r[c] for wi, r in zip(w, rows)) / total for c in (0, 1))
    if len({x for wi, (x, _) in zip(w, rows) if wi}) == 1:
        return my
    slope = sum(wi * (x - mx) * y for wi, (x, y) in zip(w, rows)) / sum(wi * (x - mx) ** 2 for wi, (x, _) in zip(w, rows))
    return my + slope * (x0 - mx)


@pytest.mark.parametrize("kind", ["curve", "line", "few temperatures"])
def test_smoother_equals_plain_regression(spark, kind):
    draw = random.Random(2)
    days = []
    for i in range(120):
        temperature = draw.choice([1.0, 1.0, 1.0, 5.5]) if kind == "few temperatures" else draw.randrange(-100, 300) / 10
        trips = round(3000 + 50 * temperature) if kind == "line" else draw.randrange(1000)
        days.append((dt.date(2022, 1, 1) + dt.timedelta(days=i), trips, temperature))
    table = spark.createDataFrame([*days, (dt.date(2023, 1, 1), 5, None)], "date date, trip_count long, avgTemp double")
    got = weather_smoother(table).collect()
    assert len(got) == len(days)
    for r in got:
        weekend = r["date"].weekday() > 4
        assert r["day_type"] == ("weekend" if weekend else "weekday")
        same = [(t, n) for d, n, t in days if (d.weekday() > 4) == weekend]
        assert r["smooth"] == pytest.approx(r["trip_count"] if kind == "line" else plain_smooth(same, r["avgTemp"]), rel=1e-9)


def test_merged_sketches_keep_their_rank_error(spark):
    draw = random.Random(9)
    start = dt.datetime(2022, 1, 1)
    trips = []
    for i in range(30_000):
        at = start + dt.timedelta(minutes=17 * i % 525_600)
        minutes = draw.choice([draw.lognormvariate(2.5, 0.8), 10.0])
        trips.append((at, at + dt.timedelta(minutes=minutes), draw.choice(["member", "member", "casual", "Member"])))
    df = spark.createDataFrame(trips, "started_at timestamp_ntz, ended_at timestamp_ntz, member_casual string")
    cells = durations.duration_sketches(df)
    got = durations.quartiles_of_sketches(durations.dashboard_selections(cells), "period", "day_type", "rider").collect()
    assert len(got) == 6 * 3 * 3
    for r in got:
        mine = sorted(
            (b - a).total_seconds() / 60
            for a, b, who in trips
            if 60 < (b - a).total_seconds() <= 7200
            and (r["period"] in ("All", f"Q{(a.month + 2) // 3}") or (r["period"] == "Summer" and a.month in (6, 7, 8)))
            and r["day_type"] in ("All", "Weekend" if a.weekday() > 4 else "Weekday")
            and r["rider"] in ("All", {"member": "Member", "casual": "Casual"}.get(who))
        )
        assert r["trips"] == len(mine)
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert bisect_left(mine, r[name]) <= (q + 0.01) * len(mine) and bisect_right(mine, r[name]) >= (q - 0.01) * len(mine)


def test_cuts_equal_exhaustive_search():
    draw = random.Random(4)

    def cost(own, every, edges):
        runs = [(sum(own[a:b]), sum(every[a:b])) for a, b in itertools.pairwise(edges)]
        return sum(-2 * x * math.log(x / n) for x, n in runs if x) + 3 * (len(runs) - 1)

    for _ in range(60):
        size = draw.randrange(1, 15)
        level = [draw.choice([0, 1, 5, 20])] * draw.randrange(size + 1)
        own = [draw.randrange(x + 3) for x in (level + [draw.choice([0, 30])] * size)[:size]]
        every = [x + draw.randrange(1, 100) for x in own]
        options = [
            (round(cost(own, every, [0, *cuts, size]), 9), n, list(cuts))
            for n in range(4)
            for cuts in itertools.combinations(range(1, size), n)
            if n == 0 or min(b - a for a, b in itertools.pairwise([0, *cuts, size])) >= 4
        ]
        assert breaks.best_cuts(np.array(own), np.array(every), penalty=3) == min(options)[2]


def test_planted_shift_is_found(spark):
    monday = dt.datetime(2022, 1, 3, 8)
    rows = [("Closed", monday + dt.timedelta(weeks=w, hours=k)) for w in range(9) for k in range(20)]
    rows += [("Open", monday + dt.timedelta(weeks=w, minutes=k)) for w in range(20) for k in range(80)] + [(None, monday), ("Open", None)]
    rides = spark.createDataFrame(rows, "start_station_name string, started_at timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in breaks.demand_breaks(rides).collect()}
    week = dt.date(2022, 3, 7)
    assert got == {"closed": (week, 0.2, 0.0), "open": (week, 0.8, 1.0)}
    assert breaks.demand_breaks(rides.where("false")).count() == 0


def test_planted_usage_types(spark):
    draw = random.Random(12)
    peaks = [(8, 17), (17, 8), (13, 13)]
    rows = []
    for i in range(45):
        leave, arrive = peaks[i % 3]
        for _ in range(40):
            hour = lambda peak: dt.datetime(2022, 3, 1, min(23, max(0, round(draw.gauss(peak, 1.5)))))
            rows += [(f"S{i}", hour(leave), None, None), (None, None, f"s{i} ", hour(arrive))]
    schema = "start_station_name string, started_at timestamp_ntz, end_station_name string, ended_at timestamp_ntz"
    rides = spark.createDataFrame(rows, schema)
    got = {r["station_key"]: r for r in usage_types.station_usage_types(rides, 3).collect()}
    groups = [{got[f"s{i}"]["type"] for i in range(45) if i % 3 == g} for g in range(3)]
    assert sorted(map(list, groups)) == [[1], [2], [3]]
    again = usage_types.station_usage_types(rides.orderBy(F.rand(1)).repartition(7), 3).collect()
    assert {r["station_key"]: r["type"] for r in again} == {k: r["type"] for k, r in got.items()}
    profiles = {r["station_key"]: r["profile"] for r in usage_types.station_profiles(rides).collect()}
    for r in got.values():
        mine = [profiles[k] for k, x in got.items() if x["type"] == r["type"]]
        assert np.allclose(r["type_profile"], np.mean(mine, axis=0)) and r["uses"] == 80
    # Fewer different profiles than types, and none at all.
    assert {r["type"] for r in usage_types.station_usage_types(rides.where("start_station_name = 'S0'"), 3).collect()} == {1}
    assert usage_types.station_usage_types(rides.where("false")).count() == 0
