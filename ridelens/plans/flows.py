"""Flow jobs: origin-destination counts, quantile layers and the two flow maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import flows as ops
from ridelens.operators import stations as station_ops
from ridelens.sources import tables
from ridelens.workspace import materialize, run_folder


def materialized(df: DataFrame) -> DataFrame:
    """Store an aggregate that several steps read, so trips are scanned once.

    Pair and flow tables have one row per used station pair (and segment or rider
    type); they are written to the session's shared checkpoint folder, which also
    cuts the lineage.
    """
    return materialize(df, "flows")


def od_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips per directed pair of station identities."""
    return ops.od_flows(tables.rides(spark, root))


def segment_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows for all riders, members and casual riders."""
    return ops.segment_flows(tables.rides(spark, root))


def flow_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Busy-flow cutoffs per rider segment."""
    return ops.flow_thresholds(segment_flows(spark, root))


def filter_flows(spark: SparkSession, root: str, min_trips: int = 2) -> DataFrame:
    """Segment flows with at least ``min_trips`` trips."""
    return ops.filter_flows(segment_flows(spark, root), min_trips)


def _segment_inputs(spark: SparkSession, root: str):
    flows = materialized(segment_flows(spark, root))
    return flows, ops.flow_thresholds(flows)


def flow_layers(spark: SparkSession, root: str) -> DataFrame:
    """Every flow paired with each threshold of its segment that it reaches."""
    flows, cuts = _segment_inputs(spark, root)
    return ops.flow_layers(flows, cuts)


def pairs_per_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Flows reaching each layer threshold, per segment."""
    flows, cuts = _segment_inputs(spark, root)
    return ops.pairs_per_threshold(flows, cuts)


def top_flows_per_layer(spark: SparkSession, root: str, k: int = 2000) -> DataFrame:
    """The ``k`` busiest flows of each layer (ranked once per segment)."""
    flows, cuts = _segment_inputs(spark, root)
    return ops.top_flows_by_threshold(flows, cuts, k)


def scale_flow_weights(spark: SparkSession, root: str, k: int = 2000) -> DataFrame:
    """Capped layers with a log-scale line weight per flow."""
    return ops.scale_flow_weights(top_flows_per_layer(spark, root, k))


def scale_layer_widths(spark: SparkSession, root: str) -> DataFrame:
    """Log-scale line width per threshold layer."""
    return ops.scale_layer_widths(flow_thresholds(spark, root))


def flow_segments(spark: SparkSession, root: str) -> DataFrame:
    """Drawable line coordinates per flow."""
    return ops.flow_segments(od_flows(spark, root))


def segment_flow_map(spark: SparkSession, root: str) -> DataFrame:
    """The segment flow map: writes the layer menu, the flows per layer and the
    station sizes to a run folder, and returns the layer menu as stored.

    Trips are read once, into per-pair counts that feed flows and stations."""
    pairs = materialized(ops.pair_counts(tables.rides(spark, root)))
    flows = materialized(ops.segment_flows_from_pairs(pairs))
    cuts = materialized(ops.flow_thresholds(flows))
    out = run_folder(spark, "segment_flow_map")
    ops.segment_layer_menu(flows, cuts).write.mode("errorifexists").parquet(f"{out}/layers")
    ops.flow_layers(flows, cuts).write.mode("errorifexists").parquet(f"{out}/flows")
    sizes = station_ops.scale_station_traffic(station_ops.station_traffic_from_pairs(pairs))
    sizes.write.mode("errorifexists").parquet(f"{out}/stations")
    return spark.read.parquet(f"{out}/layers")


def flow_layer_map(spark: SparkSession, root: str, k: int = 2000) -> DataFrame:
    """The all-rider flow map: writes the capped flow layers and the station layer,
    and returns the flow layer table as stored. Trips are read once."""
    pairs = materialized(ops.pair_counts(tables.rides(spark, root)))
    out = run_folder(spark, "flow_layer_map")
    ops.flow_layer_table(ops.od_flows_from_pairs(pairs), k).write.mode("errorifexists").parquet(f"{out}/flows")
    station_ops.station_layer_from_pairs(pairs).write.mode("errorifexists").parquet(f"{out}/stations")
    return spark.read.parquet(f"{out}/flows")


def day_type_flow_layers(spark: SparkSession, root: str, k: int = 2000) -> DataFrame:
    """Busy-flow layers for All, Weekday and Weekend, capped at ``k`` per layer."""
    flows = materialized(ops.day_type_flows(tables.rides(spark, root)))
    cuts = ops.flow_thresholds(flows, segments=ops.DAY_SEGMENTS)
    return ops.top_flows_by_threshold(flows, cuts, k)
