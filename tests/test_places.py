"""Zones without a station and station sites, against comparisons of all pairs on made-up rides."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from ridelens.operators import places
from ridelens.operators.geo import nearest
from ridelens.workspace import materialize

RIDES = (
    "start_station_name string, end_station_name string, start_lat double, start_lng double, "
    "end_lat double, end_lng double, started_at timestamp_ntz, ended_at timestamp_ntz"
)


def metres(a, b):
    rise, turn = (math.sin(math.radians(b[k] - a[k]) / 2) for k in (0, 1))
    part = rise**2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * turn**2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(part)))


def test_nearest_place_anywhere_on_the_globe(spark):
    draw = random.Random(3)
    city = [(40.7 + draw.gauss(0, 0.05), -74 + draw.gauss(0, 0.05)) for _ in range(300)]
    sites = [*city, (0.0, 0.0), (89.9, 10.0), (-89.9, 3.0), (10.0, 179.99), (40.7, -74.0), (40.7, -74.0)]
    targets = [(40.7 + draw.gauss(0, 0.1), -74 + draw.gauss(0, 0.1)) for _ in range(100)]
    targets += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)] + [(10.0, -179.99), (90.0, 0.0), (0.0, 0.0), (40.7, -74.0)]
    places_df = spark.createDataFrame([(f"s{i:03}", *p) for i, p in enumerate(sites)], "place string, lat double, lon double")
    targets_df = spark.createDataFrame([(i, *p) for i, p in enumerate(targets)], "id int, lat double, lon double")
    got = {r["id"]: (r["place"], r["distance_m"]) for r in nearest(targets_df, places_df, ["id"]).collect()}
    for i, target in enumerate(targets):
        want = min((metres(target, p), f"s{k:03}") for k, p in enumerate(sites))
        assert got[i] == (want[1], pytest.approx(want[0], abs=1e-3)), target
    none = nearest(targets_df, places_df.where("false"), ["id"]).select("place", "distance_m").distinct().collect()
    assert [tuple(r) for r in none] == [(None, None)]


def test_zones_count_dockless_ends(spark):
    t = dt.datetime(2022, 5, 1)
    nan = float("nan")
    rides = [
        (None, " ", 40.0012, -74.0012, 40.0049, -74.0001, t, t),
        ("A", None, 40.0, -74.0, None, -74.0, t, t),
        (None, "A", nan, -74.0, 1.0, 1.0, t, t),
        ("", None, 0.0, 0.0, 0.0, 0.0, t, None),
    ]
    stations = spark.createDataFrame([("a", 40.0, -74.0), ("b", None, 1.0), ("c", nan, 1.0)], "station_key string, lat double, lon double")
    got = places.expansion_zones(spark.createDataFrame(rides, RIDES), stations).collect()
    assert {tuple(r)[:5] for r in got} == {(8000, -14801, 1, 1, "a"), (0, 0, 1, 1, "a")}
    far = max(r["distance_m"] for r in got)
    assert far == pytest.approx(metres((0.0025, 0.0025), (40, -74)))


def test_places_are_chains_of_near_positions(spark):
    draw = random.Random(6)
    t = dt.datetime(2022, 1, 1)
    rides = []
    for i in range(900):
        station = draw.choice(["Elm St", "elm  st", "Oak St", "Pier"])
        # Clusters about as far apart as the reach, a long chain, and a few moved stations.
        lat = 40 + draw.choice([0, 0.0009, 0.0018, 0.01]) + draw.gauss(0, 0.0002)
        lon = -74 + (0.0005 * draw.randrange(60) if station == "Pier" else draw.gauss(0, 0.0002))
        rides.append((station, None, round(lat, 5), lon, None, None, t + dt.timedelta(days=i % 300), None))
    rides += rides[:50] + [("Far", "Far", 0.0, 0.0, 0.5, 0.0, t, None), (" ", "x", 1.0, 1.0, None, 1.0, t, t)]
    uses, days = defaultdict(Counter), defaultdict(list)
    for start, end, a, b, c, d, at, until in rides:
        for name, spot, when in ((start, (a, b), at), (end, (c, d), until)):
            if name and name.strip() and None not in spot:
                key = " ".join(name.lower().split())
                uses[key][spot] += 1
                days[key, spot].append(when)
    want = []
    for key, spots in uses.items():
        left, sites = set(spots), []
        while left:
            site, edge = set(), [left.pop()]
            while edge:
                spot = edge.pop()
                site.add(spot)
                near = {s for s in left if metres(spot, s) <= 100}
                left -= near
                edge += near
            sites.append((-sum(spots[s] for s in site), min(site), site))
        for number, (n, _, site) in enumerate(sorted(sites, key=lambda s: s[:2]), 1):
            mean = [sum(s[k] * spots[s] for s in site) / -n for k in (0, 1)]
            seen = [w.date() for s in site for w in days[key, s] if w]
            want.append((key, number, *[pytest.approx(m, abs=1e-9) for m in mean], -n, len(site), min(seen, default=None), max(seen, default=None)))
    got = places.station_places(spark.createDataFrame(rides, RIDES).repartition(4)).collect()
    assert len(want) > 8
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_near_cubes_are_decided_by_few_comparisons(spark, monkeypatch):
    compared = []

    def counted(table, name):
        stored = materialize(table, name)
        if name == "station-cubes":
            compared.append(stored.count())
        return stored

    monkeypatch.setattr(places, "materialize", counted)
    t = dt.datetime(2022, 1, 1)
    # A station whose reported positions fill a square of about 220 metres.
    spots = [(40 + i * 0.00005, -74 + k * 0.000065) for i in range(40) for k in range(40)]
    rides = spark.createDataFrame([("Elm St", None, *spot, None, None, t, None) for spot in spots], RIDES)
    assert [(r["place"], r["uses"], r["positions"]) for r in places.station_places(rides).collect()] == [(1, 1600, 1600)]
    # All pairs of positions would be 1.3 million.
    assert 0 < sum(compared) < 100 * len(spots)


def test_places_of_rides_without_usable_ends(spark):
    t, nan = dt.datetime(2022, 1, 1), float("nan")
    rides = [(None, "", 40.0, -74.0, 40.0, -74.0, t, t), ("A", "B", None, -74.0, nan, 1.0, t, t)]
    assert places.station_places(spark.createDataFrame(rides, RIDES)).collect() == []
    # A missing time leaves the use in place; equal rides count each time.
    rides += [("A", "a ", 40.0, -74.0, 40.0005, -74.0, None, None)] * 2
    got = places.station_places(spark.createDataFrame(rides, RIDES)).collect()
    assert [tuple(r) for r in got] == [("a", 1, pytest.approx(40.00025), -74.0, 4, 2, None, None)]
