"""Trip-duration jobs per rider type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import durations as ops
from ridelens.sources import tables
from ridelens.workspace import materialize


def duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and exact quartiles of duration per rider type."""
    return ops.duration_summary(tables.rides(spark, root))


def approx_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and approximate quartiles of duration per rider type."""
    return ops.approx_duration_summary(tables.rides(spark, root))


def duration_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of duration per rider type."""
    return ops.duration_box_stats(tables.rides(spark, root))


def duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips outside their rider type's box-plot fences."""
    return ops.duration_outliers(tables.rides(spark, root))


def duration_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store duration sketches per date, hour and rider type, and answer every dashboard selection from them."""
    stored = materialize(ops.duration_sketches(tables.rides(spark, root)), "duration-sketches")
    return ops.quartiles_of_sketches(ops.dashboard_selections(stored), "period", "day_type", "rider")
