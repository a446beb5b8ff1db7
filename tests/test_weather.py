import datetime as dt
import json

import pytest

from ridelens.operators.weather import align_min_max, daily_temperature, weather_coverage
from ridelens.sources.weather import latest_observations, weather_observations

# Weather-service replies below are made up for the tests.
RESPONSE_SCHEMA = (
    "response_id bigint, station string, datatype string, start_date string, end_date string, "
    "page_offset bigint, requested_at timestamp_ntz, http_status bigint, body string"
)


def reply(rid, datatype, results, status=200, minute=0):
    body = json.dumps({"metadata": {}, "results": results}) if results is not None else "{}"
    return (rid, "W1", datatype, "2022-01-01", "2022-12-31", 1, dt.datetime(2023, 1, 1, 9, minute), status, body)


def result(day, datatype, value, station="W1"):
    return {"date": f"2022-01-{day:02d}T00:00:00", "datatype": datatype, "station": station,
            "attributes": ",,W,", "value": value}


def obs(spark, replies):
    return latest_observations(weather_observations(spark.createDataFrame(replies, RESPONSE_SCHEMA)))


def by_date(df):
    return {r["date"].day: tuple(r)[1:] for r in df.collect()}


def test_failed_and_empty_replies_give_no_rows(spark):
    replies = [
        reply(1, "TAVG", None, status=200),
        (2, "W1", "TAVG", "2022-01-01", "2022-12-31", 1, dt.datetime(2023, 1, 1), 429,
         '{"status": "429", "message": "Request limit reached"}'),
    ]
    assert weather_observations(spark.createDataFrame(replies, RESPONSE_SCHEMA)).count() == 0


def test_latest_reply_wins_and_identical_repeats_count_once(spark):
    replies = [
        reply(1, "TMIN", [result(1, "TMIN", 10), result(2, "TMIN", 20)], minute=1),
        reply(2, "TMIN", [result(1, "TMIN", 10), result(2, "TMIN", 20)], minute=2),
        reply(3, "TMIN", [result(2, "TMIN", 25)], minute=3),
    ]
    o = obs(spark, replies)
    assert sorted((r["date"].day, r["value"]) for r in o.collect()) == [(1, 10.0), (2, 25.0)]


def test_align_min_max_and_row_mean(spark):
    replies = [
        reply(1, "TMIN", [result(1, "TMIN", 10), result(2, "TMIN", 10)]),
        reply(2, "TMAX", [result(1, "TMAX", 30), result(3, "TMAX", 30)]),
    ]
    o = obs(spark, replies)
    assert by_date(align_min_max(o, "W1")) == {1: (1.0, 3.0), 2: (1.0, None), 3: (None, 3.0)}
    assert by_date(daily_temperature(o, "W1", 10, "per_day")) == {1: (2.0,), 2: (1.0,), 3: (3.0,)}


def test_fallback_modes(spark):
    replies = [
        reply(1, "TAVG", [result(1, "TAVG", 20)]),
        reply(2, "TMIN", [result(1, "TMIN", 10), result(2, "TMIN", 10)]),
        reply(3, "TMAX", [result(1, "TMAX", 30), result(2, "TMAX", 30)]),
    ]
    o = obs(spark, replies)
    assert by_date(daily_temperature(o, "W1", 10, "per_day")) == {1: (2.0,), 2: (2.0,)}
    assert by_date(daily_temperature(o, "W1", 10, "series")) == {1: (2.0,)}


def test_series_mode_fails_without_fallback(spark):
    o = obs(spark, [reply(1, "TMIN", [result(1, "TMIN", 10)])])
    with pytest.raises(ValueError):
        daily_temperature(o, "W1", 10, "series")
    both = obs(spark, [reply(1, "TMIN", [result(1, "TMIN", 10)]), reply(2, "TMAX", [result(2, "TMAX", 30)])])
    assert by_date(daily_temperature(both, "W1", 10, "series")) == {1: (1.0,), 2: (3.0,)}


def test_coverage_counts_missing_days(spark):
    replies = [reply(1, "TMIN", [result(1, "TMIN", 10), result(2, "TMIN", 10)]),
               reply(2, "TMIN", [result(2, "TMIN", 10)])]
    flat = weather_observations(spark.createDataFrame(replies, RESPONSE_SCHEMA))
    row = weather_coverage(flat).first()
    assert (row["days"], row["missing_days"]) == (2, 363)
