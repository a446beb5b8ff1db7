"""Trip-level jobs: cleaning filters, preview and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import cleaning as ops
from ridelens.sources import tables


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Trips with start time, end time and rider type present."""
    return ops.drop_incomplete(tables.rides(spark, root))


def filter_duration(spark: SparkSession, root: str, low: float = 1, high: float = 120) -> DataFrame:
    """Complete trips of more than ``low`` and at most ``high`` minutes, with duration_min."""
    return ops.filter_duration(tables.rides(spark, root), low, high)


def filter_rider(spark: SparkSession, root: str, rider: str | None = None) -> DataFrame:
    """Trips of one rider type, or all trips when no valid type is given."""
    return ops.filter_rider(tables.rides(spark, root), rider)


def clean_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose four coordinates are present numbers."""
    return ops.clean_coordinates(tables.rides(spark, root))


def start_points(spark: SparkSession, root: str, day_type: str = "all") -> DataFrame:
    """Start positions for all days, weekdays or weekends."""
    return ops.start_points(tables.rides(spark, root), day_type)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` trips by start time (NULL last), ride_id, source_file, end time."""
    order = [
        F.col("started_at").asc_nulls_last(),
        F.col("ride_id").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("ended_at").asc_nulls_last(),
    ]
    return ops.preview(tables.rides(spark, root), order, n)


def sample_trips(spark: SparkSession, root: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Repeatable uniform sample of exactly ``min(n, rows)`` trips."""
    return ops.sample_exact(tables.rides(spark, root), n, seed)
