import random

from pyspark.sql import functions as F

from ridelens.operators import flows
from ridelens.operators.topk import top_k_per_group


def counts_frame(spark, counts, segment="All"):
    rows = [(segment, f"S{i}", 40.0, -74.0, "E", 40.1, -74.1, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(
        rows,
        "segment string, start_station_name string, start_lat double, start_lng double, "
        "end_station_name string, end_lat double, end_lng double, trip_count bigint",
    )


def cuts(df, **kw):
    return sorted(r["threshold"] for r in flows.flow_thresholds(df, **kw).where("segment = 'All'").collect())


def test_thresholds_quantiles_floor_and_max(spark):
    df = counts_frame(spark, [1, 1, 1, 1, 1, 2, 2, 3, 5, 20])
    assert cuts(df) == [3, 6, 13, 17, 20]
    assert cuts(df, quantiles=(0.9, 0.95, 0.98)) == [6, 13, 17, 20]


def test_thresholds_empty_and_all_ones(spark):
    assert cuts(counts_frame(spark, [1, 1, 1])) == [1]
    empty = counts_frame(spark, [3]).where("false")
    got = {(r["segment"], r["threshold"]) for r in flows.flow_thresholds(empty).collect()}
    assert got == {("All", 1), ("Member", 1), ("Casual", 1)}
    assert flows.flow_thresholds(empty, empty_threshold=False).count() == 0


def test_pairs_never_rise_with_threshold(spark):
    df = counts_frame(spark, [1, 1, 1, 1, 1, 2, 2, 3, 5, 20])
    pairs = flows.pairs_per_threshold(df, flows.flow_thresholds(df)).collect()
    seq = [r["pairs"] for r in sorted(pairs, key=lambda r: (r["segment"], r["threshold"])) if r["segment"] == "All"]
    assert seq == sorted(seq, reverse=True) and seq[0] == 3
    assert {r["pairs"] for r in pairs if r["segment"] != "All"} == {0}


def test_equal_counts_weight_one_and_single_width(spark):
    df = counts_frame(spark, [4, 4, 4])
    t = flows.flow_thresholds(df)
    top = flows.top_flows_per_layer(flows.flow_layers(df, t), 2)
    assert {r["weight"] for r in flows.scale_flow_weights(top).collect()} == {1.0}
    widths = {(r["segment"], r["width"]) for r in flows.scale_layer_widths(t).collect()}
    assert ("All", 1.5) in widths


def test_two_stage_top_k_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(g, f"k{i}", rng.randint(1, 30)) for g in ("x", "y") for i in range(700)]
    df = spark.createDataFrame(rows, "g string, key string, n bigint")
    order = [F.col("n").desc(), F.col("key").asc()]
    got = top_k_per_group(df, ["g"], order, 25, salt_buckets=7, salt_cols=["key"]).collect()
    for g in ("x", "y"):
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:25]
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["rank"])
        assert [(r["key"], r["n"]) for r in mine] == [(r[1], r[2]) for r in want]
        assert [r["rank"] for r in mine] == list(range(1, 26))


def test_ranking_per_segment_equals_ranking_per_layer(spark, small_root):
    from ridelens.sources.tables import rides

    seg = flows.segment_flows(rides(spark, small_root))
    cuts = flows.flow_thresholds(seg)
    for k in (3, 25, 2000):
        by_layer = sorted(tuple(r) for r in flows.top_flows_per_layer(flows.flow_layers(seg, cuts), k).collect())
        by_segment = sorted(tuple(r) for r in flows.top_flows_by_threshold(seg, cuts, k).collect())
        assert by_layer == by_segment


def test_pair_counts_answer_flows_and_stations(spark, small_root):
    from ridelens.operators import stations
    from ridelens.sources.tables import rides

    trips = rides(spark, small_root)
    pairs = flows.pair_counts(trips)
    assert sorted(flows.segment_flows_from_pairs(pairs).collect()) == sorted(flows.segment_flows(trips).collect())
    assert sorted(flows.od_flows_from_pairs(pairs).collect()) == sorted(flows.od_flows(trips).collect())
    assert sorted(stations.station_traffic_from_pairs(pairs).collect()) == sorted(stations.station_traffic(trips).collect())
    assert sorted(stations.station_layer_from_pairs(pairs).collect()) == sorted(stations.station_traffic_map(trips).collect())


def test_by_rider_segment_selects_the_table(spark, small_root):
    import pytest as _pytest

    from ridelens.sources.tables import rides

    trips = rides(spark, small_root)
    assert "trip_count" in flows.by_rider_segment(trips, "flows").columns
    assert "traffic" in flows.by_rider_segment(trips, "stations").columns
    with _pytest.raises(ValueError):
        flows.by_rider_segment(trips, "days")
