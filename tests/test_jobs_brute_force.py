"""Table-level jobs without a SQL statement, against brute-force Python."""

import csv
import io
import zipfile
from collections import Counter

from ridelens.operators import demand, durations, stations
from ridelens.plans import ingest, reports
from ridelens.plans.common import daily_weather
from ridelens.sources import archives
from ridelens.sources.tables import rides, trip_archives

from helpers import as_multiset


def python_archive_check(content):
    """Brute-force reading of one archive: (reason or None, {member: [rows as dicts]})."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable", {}
    members = [n for n in zf.namelist() if n.lower().endswith(".csv") and not n.startswith("__MACOSX/")]
    if not members:
        return "no_csv", {}
    parsed = {}
    reason = None
    for m in members:
        text = zf.read(m).decode("utf-8-sig")
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        lowered = [h.lower() for h in header]
        if not any(a in lowered for a in ("started_at", "starttime", "start_time", "started at")):
            reason = reason or "no_start_column"
        parsed[m] = [dict(zip(header, row)) for row in reader if row]
    return reason, parsed


def test_rejects_and_ingest_match_python(spark, small_root):
    listing = trip_archives(spark, small_root)
    found = archives.discovered(listing).select("path", "content").collect()
    want_rejects = {}
    want_ids = Counter()
    for r in found:
        reason, parsed = python_archive_check(bytes(r["content"]))
        if reason:
            want_rejects[r["path"]] = reason
            continue
        for rows in parsed.values():
            want_ids.update(row.get("ride_id") or None for row in rows)
    got_rejects = {r["path"]: r["reason"] for r in archives.archive_rejects(listing).collect()}
    assert got_rejects == want_rejects
    got_ids = Counter(r["ride_id"] for r in archives.ingest_trip_archives(listing).collect())
    assert got_ids == want_ids


def test_sample_export_is_a_repeatable_subset(spark, small_root):
    enriched = demand.enrich_with_weather(rides(spark, small_root), daily_weather(spark, small_root))
    have = Counter(tuple(r) for r in enriched.collect())
    first = ingest.enrich_sample_export(spark, small_root, n=700)
    second = ingest.enrich_sample_export(spark, small_root, n=700)
    got = Counter(tuple(r) for r in first.collect())
    assert sum(got.values()) == 700
    assert all(got[k] <= have[k] for k in got)
    assert got == Counter(tuple(r) for r in second.collect())
    assert first.columns == enriched.columns


def test_report_tables_equal_direct_jobs(spark, small_root):
    listing = {r["table"]: r for r in reports.demand_statistics_report(spark, small_root).collect()}
    trips = rides(spark, small_root)
    direct = {
        "top_stations": stations.top_stations(trips, 20),
        "daily_on_weather_calendar": demand.daily_on_weather_calendar(trips, daily_weather(spark, small_root)),
        "duration_summary": durations.duration_summary(trips),
        "hourly_profile": demand.hourly_profile(trips),
    }
    assert set(listing) == set(direct)
    for name, df in direct.items():
        stored = spark.read.parquet(listing[name]["path"])
        assert stored.columns == df.columns
        assert as_multiset(stored.collect()) == as_multiset(df.collect())
        assert listing[name]["rows"] == stored.count()
