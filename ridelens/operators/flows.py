"""Origin-destination flows, quantile cutoffs and the busy-flow map layers.

A flow is the directed pair of station identities (name and exact position at
each end). Flow tables are aggregates of trips, bounded by the number of station
pairs actually used; thresholds have at most one row per quantile (plus the
maximum) per segment, so joining them back is a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import is_weekend
from ridelens.functions.labels import flow_label, flow_layer_name, layer_label, path_array
from ridelens.operators.cleaning import clean_coordinates
from ridelens.operators.joins import join_bounded
from ridelens.operators.stations import rider_segments
from ridelens.operators.topk import top_k_per_group
from ridelens.sources.tables import FLOW_KEY

MAP_QUANTILES = (0.8, 0.9, 0.95, 0.98)
FLOW_MAP_QUANTILES = (0.9, 0.95, 0.98)
RIDER_SEGMENTS = ("All", "Member", "Casual")
DAY_SEGMENTS = ("All", "Weekday", "Weekend")
# Guard against truncating a quantile that lands a hair under an integer.
FLOOR_GUARD = 1e-9


def _named(trips: DataFrame) -> DataFrame:
    rows = clean_coordinates(trips)
    return rows.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())


def od_flows(trips: DataFrame) -> DataFrame:
    """``FLOW_KEY + trip_count`` after coordinate cleaning; rows with a NULL name drop."""
    return _named(trips).groupBy(*FLOW_KEY).agg(F.count(F.lit(1)).alias("trip_count"))


def _segment_flows(trips: DataFrame, segments: Column) -> DataFrame:
    rows = _named(trips).select(F.explode(segments).alias("segment"), *FLOW_KEY)
    return rows.groupBy("segment", *FLOW_KEY).agg(F.count(F.lit(1)).alias("trip_count"))


def segment_flows(trips: DataFrame) -> DataFrame:
    """Flows for All (every row), Member and Casual (exact rider-type matches)."""
    return _segment_flows(trips, rider_segments())


def pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per (member_casual, start triple, end triple) after coordinate cleaning.

    Missing names are kept, so the table answers both flows (both names present)
    and station traffic (each named side) without reading trips again; its size is
    bounded by the station pairs in use times the rider types.
    """
    return clean_coordinates(trips).groupBy("member_casual", *FLOW_KEY).agg(
        F.count(F.lit(1)).alias("trips")
    )


def segment_flows_from_pairs(pairs: DataFrame) -> DataFrame:
    """``segment_flows`` computed from ``pair_counts``."""
    named = pairs.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    rows = named.select(F.explode(rider_segments()).alias("segment"), *FLOW_KEY, "trips")
    return rows.groupBy("segment", *FLOW_KEY).agg(F.sum("trips").cast("bigint").alias("trip_count"))


def od_flows_from_pairs(pairs: DataFrame) -> DataFrame:
    """``od_flows`` computed from ``pair_counts``."""
    named = pairs.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    return named.groupBy(*FLOW_KEY).agg(F.sum("trips").cast("bigint").alias("trip_count"))


def by_rider_segment(trips: DataFrame, table: str = "flows") -> DataFrame:
    """Flows (``table='flows'``) or station traffic (``'stations'``) for the All,
    Member and Casual segments in one aggregation."""
    from ridelens.operators.stations import station_traffic

    if table == "flows":
        return segment_flows(trips)
    if table == "stations":
        return station_traffic(trips)
    raise ValueError("table must be 'flows' or 'stations'")


def day_type_segments() -> Column:
    """All, plus Weekend for Saturday/Sunday starts or Weekday otherwise (incl. NULL)."""
    return F.array(
        F.lit("All"),
        F.when(is_weekend("started_at"), F.lit("Weekend")).otherwise(F.lit("Weekday")),
    )


def day_type_flows(trips: DataFrame) -> DataFrame:
    """Flows for All, Weekday and Weekend."""
    return _segment_flows(trips, day_type_segments())


def flow_thresholds(
    flows: DataFrame,
    quantiles=MAP_QUANTILES,
    segments=RIDER_SEGMENTS,
    empty_threshold: bool = True,
) -> DataFrame:
    """``segment, threshold``: distinct floored quantiles of trip_count plus the maximum.

    Each quantile interpolates at (n - 1) * q over the segment's flows, is floored
    (with a 1e-9 guard) and raised to at least 1; the largest trip_count is added
    when it exceeds them all. With ``empty_threshold`` a segment without flows gets
    the single threshold 1; otherwise it gets no rows. Spark's exact ``percentile``
    keeps the distinct trip counts of a segment, which number at most about
    sqrt(2 * trips), so it stays small at any scale.
    """
    stats = flows.groupBy("segment").agg(
        F.percentile("trip_count", F.array(*[F.lit(float(q)) for q in quantiles])).alias("_qv"),
        F.max("trip_count").alias("_mx"),
    )
    listed = flows.sparkSession.createDataFrame([(s,) for s in segments], "segment string")
    joined = listed.join(stats, "segment", "left")
    floored = F.array_distinct(
        F.transform(
            "_qv",
            lambda v: F.greatest(F.floor(v + F.lit(FLOOR_GUARD)), F.lit(1)).cast("bigint"),
        )
    )
    with_max = F.when(
        F.col("_mx") > F.array_max(floored), F.array_append(floored, F.col("_mx").cast("bigint"))
    ).otherwise(floored)
    cuts = F.when(F.col("_qv").isNull(), F.array(F.lit(1).cast("bigint"))).otherwise(with_max)
    out = joined.select("segment", F.explode(cuts).alias("threshold"))
    if not empty_threshold:
        out = out.join(stats.select("segment"), "segment", "left_semi")
    return out


def filter_flows(flows: DataFrame, min_trips: int = 2) -> DataFrame:
    """Keep flows with ``trip_count >= min_trips``."""
    if int(min_trips) < 1:
        raise ValueError("min_trips must be a positive integer")
    return flows.where(F.col("trip_count") >= int(min_trips))


def flow_layers(flows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Pair every flow with each threshold of its segment that it reaches.

    Layers overlap by design; the thresholds side has a handful of rows per
    segment and is broadcast.
    """
    t = F.broadcast(thresholds.select(F.col("segment").alias("_seg"), "threshold"))
    layered = flows.join(
        t, (flows["segment"] == t["_seg"]) & (flows["trip_count"] >= t["threshold"]), "inner"
    )
    return layered.select("segment", "threshold", *FLOW_KEY, "trip_count")


def pairs_per_threshold(flows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``segment, threshold, pairs``: flows at or above each cutoff (0 when none).

    Flows are reduced to a histogram of trip counts per segment first, so the
    comparison with the cutoffs runs on distinct counts, not on flows.
    """
    hist = flows.groupBy("segment", "trip_count").agg(F.count(F.lit(1)).alias("_flows"))
    t = F.broadcast(thresholds.select(F.col("segment").alias("_seg"), "threshold"))
    reached = hist.join(
        t, (hist["segment"] == t["_seg"]) & (hist["trip_count"] >= t["threshold"]), "inner"
    )
    sums = reached.groupBy("segment", "threshold").agg(F.sum("_flows").alias("_pairs"))
    return thresholds.join(sums, ["segment", "threshold"], "left").select(
        "segment",
        "threshold",
        F.coalesce(F.col("_pairs"), F.lit(0)).cast("bigint").alias("pairs"),
    )


def flow_order() -> list[Column]:
    """Busiest first; ties by the flow key ascending (names in binary order)."""
    return [F.col("trip_count").desc()] + [F.col(c).asc() for c in FLOW_KEY]


def top_flows_per_layer(layers: DataFrame, k: int = 2000, groups=("segment", "threshold")) -> DataFrame:
    """``groups + rank + FLOW_KEY + trip_count``: the ``k`` busiest flows of each layer."""
    ranked = top_k_per_group(layers, list(groups), flow_order(), k, "rank", salt_cols=list(FLOW_KEY))
    return ranked.select(*groups, "rank", *FLOW_KEY, "trip_count")


def top_flows_by_threshold(flows: DataFrame, thresholds: DataFrame, k: int = 2000) -> DataFrame:
    """The same rows as ``top_flows_per_layer(flow_layers(flows, thresholds), k)``.

    A layer holds every flow of its segment at or above its cutoff, so in the
    busiest-first order it is a prefix of the segment's flows, and a flow's rank
    in any layer equals its rank in the segment. Ranking each segment once and
    pairing the at most ``k`` ranked flows with the cutoffs they reach avoids
    building the overlapping layers at all.
    """
    # Flows below their segment's lowest cutoff are in no layer and behind all that are.
    lowest = thresholds.groupBy("segment").agg(F.min("threshold").alias("_lowest"))
    flows = join_bounded(flows, lowest, "segment").where(F.col("trip_count") >= F.col("_lowest")).drop("_lowest")
    ranked = top_k_per_group(flows, ["segment"], flow_order(), k, "rank", salt_cols=list(FLOW_KEY))
    t = F.broadcast(thresholds.select(F.col("segment").alias("_seg"), "threshold"))
    paired = ranked.join(
        t, (ranked["segment"] == t["_seg"]) & (ranked["trip_count"] >= t["threshold"]), "inner"
    )
    return paired.select("segment", "threshold", "rank", *FLOW_KEY, "trip_count")


def scale_flow_weights(top: DataFrame, groups=("segment", "threshold")) -> DataFrame:
    """Add ``weight = 1 + 3 * (log10(n) - log10(lo)) / (log10(hi) - log10(lo) + 1e-9)``.

    ``lo`` (at least 1) and ``hi`` are the layer's extreme counts after the cap;
    one row per layer is broadcast back.
    """
    g = list(groups)
    bounds = top.groupBy(*g).agg(
        F.greatest(F.min("trip_count"), F.lit(1)).alias("_lo"), F.max("trip_count").alias("_hi")
    )
    scaled = join_bounded(top, bounds, g)
    lo, hi = F.log10(F.col("_lo")), F.log10(F.col("_hi"))
    weight = F.lit(1.0) + F.lit(3.0) * (F.log10("trip_count") - lo) / (hi - lo + F.lit(1e-9))
    return scaled.withColumn("weight", weight).drop("_lo", "_hi")


def scale_layer_widths(thresholds: DataFrame) -> DataFrame:
    """Add ``width = max(1, 1.5 + 3 * (log10(t) - log10(lo)) / (log10(hi) - log10(lo) + 1e-9))``.

    ``lo`` and ``hi`` are the segment's extreme cutoffs; all three are at least 1.
    """
    bounds = thresholds.groupBy("segment").agg(
        F.greatest(F.min("threshold"), F.lit(1)).alias("_lo"),
        F.greatest(F.max("threshold"), F.lit(1)).alias("_hi"),
    )
    scaled = join_bounded(thresholds, bounds, "segment")
    lo, hi = F.log10(F.col("_lo")), F.log10(F.col("_hi"))
    t = F.log10(F.greatest(F.col("threshold"), F.lit(1)))
    width = F.greatest(F.lit(1.0), F.lit(1.5) + F.lit(3.0) * (t - lo) / (hi - lo + F.lit(1e-9)))
    return scaled.select("segment", "threshold", width.alias("width"))


def flow_segments(flows: DataFrame) -> DataFrame:
    """Each flow with ``lat_path = [start_lat, end_lat, NULL]`` and the same for lng."""
    return flows.select(
        *FLOW_KEY,
        "trip_count",
        path_array("start_lat", "end_lat").alias("lat_path"),
        path_array("start_lng", "end_lng").alias("lng_path"),
    )


def segment_layer_menu(flows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Layer menu: ``segment, threshold, pairs, width, label, visible``.

    Only the All segment's lowest threshold is visible by default.
    """
    pairs = pairs_per_threshold(flows, thresholds)
    widths = scale_layer_widths(thresholds)
    menu = pairs.join(widths, ["segment", "threshold"], "inner")
    lowest = thresholds.groupBy("segment").agg(F.min("threshold").alias("_min"))
    menu = join_bounded(menu, lowest, "segment")
    visible = (F.col("segment") == "All") & (F.col("threshold") == F.col("_min"))
    return menu.select(
        "segment",
        "threshold",
        "pairs",
        "width",
        layer_label("segment", "threshold", "pairs").alias("label"),
        visible.alias("visible"),
    )


def flow_layer_table(flows: DataFrame, k: int = 2000) -> DataFrame:
    """The all-rider flow map: capped layers with weights, layer names and labels.

    ``flows`` are ``od_flows``; cutoffs use the 0.9, 0.95 and 0.98 quantiles and no
    flows give no rows.
    """
    seg = flows.withColumn("segment", F.lit("All"))
    cuts = flow_thresholds(seg, FLOW_MAP_QUANTILES, ("All",), empty_threshold=False)
    top = top_flows_by_threshold(seg, cuts, k)
    weighted = scale_flow_weights(top)
    shown = weighted.groupBy("segment", "threshold").agg(F.count(F.lit(1)).alias("_shown"))
    named = join_bounded(weighted, shown, ["segment", "threshold"])
    return named.select(
        "threshold",
        "rank",
        *FLOW_KEY,
        "trip_count",
        "weight",
        flow_layer_name("threshold", "_shown").alias("layer_name"),
        flow_label("start_station_name", "end_station_name", "trip_count").alias("label"),
    )
