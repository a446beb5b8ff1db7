import datetime as dt
import re

from ridelens.sources import layouts
from ridelens.sources.tables import legacy_rides, rides

FORMS = [
    ("iso", re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"), ["%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"]),
    ("us_seconds", re.compile(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$"), ["%m/%d/%Y %H:%M:%S"]),
    ("us_minutes", re.compile(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"), ["%m/%d/%Y %H:%M"]),
]


def python_parse(text):
    """Brute-force reading of one legacy time: (form, value)."""
    if text is None:
        return "bad", None
    for form, pattern, formats in FORMS:
        if pattern.match(text):
            for f in formats:
                try:
                    return form, dt.datetime.strptime(text, f)
                except ValueError:
                    pass
            return "bad", None
    return "bad", None


def test_audit_matches_brute_force(spark, small_root):
    legacy = legacy_rides(spark, small_root)
    want = {}
    for r in legacy.select("starttime", "stoptime").collect():
        for field in ("starttime", "stoptime"):
            key = (field, python_parse(r[field])[0])
            want[key] = want.get(key, 0) + 1
    got = {(r["field"], r["form"]): r["values"] for r in layouts.legacy_time_audit(legacy).collect()}
    assert got == want


def test_union_parses_legacy_times_like_brute_force(spark, small_root):
    legacy = legacy_rides(spark, small_root)
    current = rides(spark, small_root)
    union = layouts.union_ride_layouts(current, legacy)
    assert union.count() == current.count() + legacy.count()
    got = sorted(
        ((r["started_at"], r["ended_at"]) for r in union.where("layout = 'legacy'").collect()),
        key=repr,
    )
    want = sorted(
        ((python_parse(r["starttime"])[1], python_parse(r["stoptime"])[1]) for r in legacy.collect()),
        key=repr,
    )
    assert got == want
    assert union.where("layout = 'legacy' AND member_casual IS NOT NULL").count() == 0
