import datetime as dt
import random

import numpy as np

from ridelens.operators import durations
from ridelens.operators.quantiles import exact_quantiles

# Trips below are made up for the tests.
SCHEMA = "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, member_casual string"


def trips_with_minutes(spark, minutes, rider="member"):
    start = dt.datetime(2022, 1, 1, 8)
    rows = [(str(i), start, start + dt.timedelta(minutes=m), rider) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, SCHEMA)


def test_summary_and_box_stats(spark):
    trips = trips_with_minutes(spark, [2, 4, 6, 8, 100])
    s = durations.duration_summary(trips).first()
    assert (s["trips"], s["mean"], s["p25"], s["median"], s["p75"]) == (5, 24.0, 4.0, 6.0, 8.0)
    b = durations.duration_box_stats(trips).first()
    assert (b["whisker_low"], b["whisker_high"], b["outliers"]) == (2.0, 8.0, 1)
    assert (b["lower_fence"], b["upper_fence"]) == (-2.0, 14.0)
    out = durations.duration_outliers(trips).collect()
    assert [r["duration_min"] for r in out] == [100.0]


def test_window_bounds_are_exclusive_below_inclusive_above(spark):
    seconds = [-5, 60, 61, 7200, 7201]
    trips = trips_with_minutes(spark, [s / 60 for s in seconds])
    kept = sorted(round(r["duration_min"] * 60) for r in durations.filter_duration(trips).collect())
    assert kept == [61, 7200]


def test_value_on_fence_is_not_outlier(spark):
    trips = trips_with_minutes(spark, [2, 4, 6, 8, 14])
    assert durations.duration_box_stats(trips).first()["outliers"] == 0


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("hot", 3000), ("cold", 7), ("one", 1)):
        for _ in range(n):
            rows.append((g, round(rng.uniform(1, 120), 6)))
    rows += [("hot", 60.0)] * 500  # many equal values in one bin
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p98": 0.98}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, 1 / 60).collect()}
    for g in ("hot", "cold", "one"):
        values = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(values)
        for name, q in qs.items():
            assert abs(got[g][name] - np.quantile(values, q)) < 1e-9


def test_exact_quantiles_are_partitioning_invariant(spark):
    rows = [("a", float(i % 97) + i / 1000) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    one = exact_quantiles(df.repartition(1), ["g"], "v", {"m": 0.5}, 1.0).first()["m"]
    many = exact_quantiles(df.repartition(16), ["g"], "v", {"m": 0.5}, 1.0).first()["m"]
    assert one == many


def test_approx_quartiles_are_observed_and_close(spark):
    rng = random.Random(3)
    minutes = [rng.uniform(1.5, 119) for _ in range(4000)]
    trips = trips_with_minutes(spark, minutes)
    approx = durations.approx_duration_summary(trips).first()
    values = sorted(round(m * 60e6) / 60e6 for m in minutes)
    n = len(values)
    for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
        rank = min(range(n), key=lambda i: abs(values[i] - approx[name]))
        assert abs(rank - q * n) <= 0.01 * n
    assert approx["p25"] <= approx["median"] <= approx["p75"]
