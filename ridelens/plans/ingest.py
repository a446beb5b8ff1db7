"""Ingest jobs: archive discovery and checks, layout union, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.columns import parse_legacy_time, to_number
from ridelens.operators.cleaning import sample_exact
from ridelens.operators.demand import enrich_with_weather
from ridelens.plans.common import daily_weather
from ridelens.workspace import materialize, run_folder
from ridelens.sources import archives, layouts, tables
from ridelens.sources.csv_io import publish_csv, read_trips_csv
from ridelens.sources.weather import DEFAULT_STATION


def discover_archives(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded files that are monthly trip archives by name; fails when there are none."""
    return archives.discover_archives(tables.trip_archives(spark, root))


def archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Discovered archives that ingest skips whole, with the reason."""
    listing = tables.trip_archives(spark, root)
    archives.discover_archives(listing)
    return archives.archive_rejects(listing)


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Header, start column, missing columns and row count of each CSV member."""
    listing = tables.trip_archives(spark, root)
    archives.discover_archives(listing)
    return archives.archive_members(listing)


def ingest_trip_archives(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip rows of every archive that is not skipped."""
    listing = tables.trip_archives(spark, root)
    archives.discover_archives(listing)
    return archives.typed_archive_trips(archives.ingest_trip_archives(listing))


def union_ride_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Current and older trip records as one table with parsed times."""
    return layouts.union_ride_layouts(tables.rides(spark, root), tables.legacy_rides(spark, root))


def legacy_time_audit(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout time values counted by text form."""
    return layouts.legacy_time_audit(tables.legacy_rides(spark, root))


def _enriched(spark: SparkSession, root: str, station: str) -> DataFrame:
    return enrich_with_weather(tables.rides(spark, root), daily_weather(spark, root, station))


def trips_csv_round_trip(
    spark: SparkSession, root: str, destination: str | None = None, station: str = DEFAULT_STATION
) -> DataFrame:
    """Write the weather-enriched trips as a CSV folder and return them read back."""
    enriched = _enriched(spark, root, station)
    out = publish_csv(enriched, destination or run_folder(spark, "trips_csv"))
    return read_trips_csv(spark, out, enriched.columns)


def enriched_trips_export(
    spark: SparkSession, root: str, destination: str | None = None, station: str = DEFAULT_STATION
) -> DataFrame:
    """Export the trips of all usable archives, joined to daily temperature, as gzip CSV.

    ``<destination>/trips`` receives every row and ``<destination>/skipped`` the archives
    left out, with the reason; read either through ``current_export``. Fails when no archive
    is usable. Times keep their clock reading; junk times and positions become NULL.
    Returns the exported rows as read back.
    """
    listing = tables.trip_archives(spark, root)
    found = archives.discover_archives(listing)
    skipped = materialize(archives.archive_rejects(listing), "skipped-archives")
    if skipped.count() == found.count():
        raise FileNotFoundError("no usable trip archive")
    typed = {c: parse_legacy_time(c) for c in ("started_at", "ended_at")}
    typed |= {c: to_number(c) for c in ("start_lat", "start_lng", "end_lat", "end_lng")}
    trips = archives.ingest_trip_archives(listing).select(
        *[typed.get(c, F.col(c)).alias(c) for c in archives.TEXT_COLUMNS], F.col("member").alias("source_file")
    )
    enriched = enrich_with_weather(trips, daily_weather(spark, root, station))
    folder = (destination or run_folder(spark, "enriched_trips")).rstrip("/")
    publish_csv(skipped, f"{folder}/skipped")
    out = publish_csv(enriched, f"{folder}/trips", compression="gzip")
    return read_trips_csv(spark, out, enriched.columns)


def enrich_sample_export(
    spark: SparkSession,
    root: str,
    n: int = 100_000,
    seed: int = 42,
    destination: str | None = None,
    station: str = DEFAULT_STATION,
) -> DataFrame:
    """Join trips to weather, draw a repeatable sample of ``n`` and export it as CSV.

    Returns the exported rows as read back from the CSV folder.
    """
    enriched = _enriched(spark, root, station)
    out = publish_csv(sample_exact(enriched, n, seed), destination or run_folder(spark, "enriched_sample"))
    return read_trips_csv(spark, out, enriched.columns)
