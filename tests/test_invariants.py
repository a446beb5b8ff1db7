"""Invariants across jobs, and a property test of exact quantiles."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.operators import flows, stations
from ridelens.operators.cleaning import clean_coordinates
from ridelens.operators.quantiles import exact_quantiles
from ridelens.sources.tables import rides


def test_starts_ends_and_flows_have_equal_totals(spark, small_root):
    named = clean_coordinates(rides(spark, small_root)).where(
        F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull()
    )
    traffic = stations.all_rider_traffic(named).agg(F.sum("starts"), F.sum("ends")).first()
    total = flows.od_flows(named).agg(F.sum("trip_count")).first()[0]
    assert traffic[0] == traffic[1] == total == named.count()


def test_all_segment_covers_members_and_casual(spark, small_root):
    seg = flows.segment_flows(rides(spark, small_root))
    totals = {r["segment"]: r["n"] for r in seg.groupBy("segment").agg(F.sum("trip_count").alias("n")).collect()}
    assert totals["All"] >= totals["Member"] + totals["Casual"]
    wide = seg.groupBy(*[c for c in seg.columns if c not in ("segment", "trip_count")]).pivot(
        "segment", ["All", "Member", "Casual"]
    ).sum("trip_count").fillna(0)
    assert wide.where(F.col("All") < F.col("Member") + F.col("Casual")).count() == 0


values = st.lists(
    st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-100, 100, allow_nan=False)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values, width=st.sampled_from([0.5, 3.0, 1000.0]))
def test_exact_quantiles_property(spark, a, b, width):
    rows = [("a", v) for v in a] + [("b", v) for v in b]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"q0": 0.0, "q10": 0.1, "q50": 0.5, "q90": 0.9, "q100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, width, mean_col="mean").collect()}
    for g, vals in (("a", a), ("b", b)):
        present = np.array([v for v in vals if v is not None])
        if present.size == 0:
            assert g not in got
            continue
        assert got[g]["n"] == present.size
        assert abs(got[g]["mean"] - present.mean()) < 1e-9
        for name, q in qs.items():
            assert abs(got[g][name] - np.quantile(present, q)) < 1e-9
