"""Jobs without a SQL statement, checked against brute-force Python over the tables."""

import datetime as dt
from collections import Counter

import pytest

from ridelens.operators import durations
from ridelens.operators.cleaning import sample_exact
from ridelens.operators.demand import enrich_with_weather
from ridelens.operators.kpis import apply_dashboard_filters, headline_figures
from ridelens.plans.common import daily_weather
from ridelens.sources.tables import rides

FILTERS = [
    {},
    {"period": "summer"},
    {"period": "q1", "day_type": "weekend"},
    {"date_from": "2022-03-01", "date_to": "2022-03-31", "rider": "member"},
    {"hours": [7, 8, 17], "day_type": "weekday"},
    {"temp_band": (5.0, 15.0)},
    {"station": "Pier 9 Ferry Terminal", "rider": "casual"},
    {"rider": "nobody"},
]


def brute_kpis(rows, f):
    kept = []
    for r in rows:
        d = r["date"]
        if f.get("date_from") and (d is None or d < dt.date.fromisoformat(f["date_from"])):
            continue
        if f.get("date_to") and (d is None or d > dt.date.fromisoformat(f["date_to"])):
            continue
        if f.get("period"):
            lo, hi = {"q1": (1, 3), "q2": (4, 6), "q3": (7, 9), "q4": (10, 12), "summer": (6, 8)}[f["period"]]
            if d is None or not lo <= d.month <= hi:
                continue
        if f.get("day_type"):
            if d is None:
                continue
            weekend = d.isoweekday() >= 6
            if weekend != (f["day_type"] == "weekend"):
                continue
        if f.get("hours") is not None and (r["started_at"] is None or r["started_at"].hour not in f["hours"]):
            continue
        if f.get("rider") is not None and r["member_casual"] != f["rider"]:
            continue
        if f.get("temp_band") is not None:
            lo, hi = f["temp_band"]
            if r["avgTemp"] is None or not lo <= r["avgTemp"] <= hi:
                continue
        if f.get("station") is not None and r["start_station_name"] != f["station"]:
            continue
        kept.append(r)
    durs = []
    for r in kept:
        if r["started_at"] and r["ended_at"] and r["member_casual"] is not None:
            m = (r["ended_at"] - r["started_at"]) / dt.timedelta(microseconds=1) / 6e7
            if 1 < m <= 120:
                durs.append(m)
    riders = [r["member_casual"] for r in kept if r["member_casual"] in ("member", "casual")]

    def top(col):
        c = Counter(r[col] for r in kept if r[col] is not None)
        return min(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] if c else None

    temps = {r["date"]: r["avgTemp"] for r in kept if r["date"] is not None and r["avgTemp"] is not None}
    return (
        len(kept),
        sum(durs) / len(durs) if durs else None,
        riders.count("member") / len(riders) if riders else None,
        top("start_station_name"),
        top("end_station_name"),
        sum(temps.values()) / len(temps) if temps else None,
    )


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float):
        return abs(a - b) < 1e-9 * max(1.0, abs(b))
    return a == b


@pytest.fixture(scope="module")
def enriched(spark, small_root):
    return enrich_with_weather(rides(spark, small_root), daily_weather(spark, small_root))


@pytest.mark.parametrize("filters", FILTERS, ids=[str(f) for f in FILTERS])
def test_filtered_kpis_match_brute_force(enriched, filters):
    rows = enriched.collect()
    got = tuple(headline_figures(apply_dashboard_filters(enriched, **filters)).first())
    want = brute_kpis(rows, filters)
    assert all(close(g, w) for g, w in zip(got, want)), (got, want)


def test_approx_quartiles_within_one_percent_of_rank(spark, small_root):
    trips = rides(spark, small_root)
    approx = {r["member_casual"]: r for r in durations.approx_duration_summary(trips).collect()}
    exact = {r["member_casual"]: r for r in durations.duration_summary(trips).collect()}
    values = {}
    for r in durations.filter_duration(trips).select("member_casual", "duration_min").collect():
        values.setdefault(r[0], []).append(r[1])
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[group]["trips"] == exact[group]["trips"] == n
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            v = approx[group][name]
            assert v in vals
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_sample_of_the_table(spark, small_root):
    trips = rides(spark, small_root)
    n = 500
    sample = sample_exact(trips, n, 42)
    rows = sample.collect()
    assert len(rows) == n
    have = Counter(tuple(r) for r in trips.collect())
    got = Counter(tuple(r) for r in rows)
    assert all(got[k] <= have[k] for k in got)
    again = Counter(tuple(r) for r in sample_exact(trips.repartition(7), n, 42).collect())
    assert again == got


@pytest.mark.parametrize("filters", [{}, {"period": "summer"}, {"rider": "member", "hours": [8, 17]}], ids=str)
def test_dashboard_cube_answers_selections(spark, small_root, enriched, filters):
    from pyspark.sql import functions as F

    from ridelens.operators.demand import dashboard_cube

    cube = dashboard_cube(rides(spark, small_root), daily_weather(spark, small_root))
    cells = cube.withColumn("started_at", F.make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0)
    ))
    cells = apply_dashboard_filters(cells, **filters)
    got = cells.agg(
        F.sum("rides"),
        F.sum("duration_sum") / F.sum("duration_trips"),
        F.sum(F.when(F.col("member_casual") == "member", F.col("rides"))) / F.sum(F.when(F.col("member_casual").isin("member", "casual"), F.col("rides"))),
    ).first()
    want = headline_figures(apply_dashboard_filters(enriched, **filters)).first()
    assert got[0] == want["rides"]
    assert close(got[1], want["mean_duration_min"]) and close(got[2], want["member_share"])


def test_rider_filter_and_start_points(spark, small_root):
    from ridelens.operators.cleaning import clean_coordinates, filter_rider, start_points

    trips = rides(spark, small_root)
    rows = trips.collect()
    assert filter_rider(trips, "member").count() == sum(r["member_casual"] == "member" for r in rows)
    assert filter_rider(trips, "casual").count() == sum(r["member_casual"] == "casual" for r in rows)
    for other in (None, "Member", "nobody"):
        assert filter_rider(trips, other).count() == len(rows)
    clean = clean_coordinates(trips).count()
    assert start_points(trips, "weekday").count() + start_points(trips, "weekend").count() == clean
    weekend = sum(
        1 for r in rows
        if None not in (r["start_lat"], r["start_lng"], r["end_lat"], r["end_lng"])
        and r["started_at"] is not None and r["started_at"].isoweekday() >= 6
    )
    assert start_points(trips, "weekend").count() == weekend
