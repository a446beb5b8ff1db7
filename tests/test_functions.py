import datetime as dt

from pyspark.sql import functions as F

from ridelens.functions import (
    duration_minutes,
    is_weekend,
    legacy_time_form,
    parse_date,
    parse_legacy_time,
    parse_timestamp,
    row_mean,
    to_number,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_timestamp_offsets_and_junk(spark):
    got = one_column(
        spark,
        ["2022-01-01T23:00:00-05:00", "2022-03-13 02:30:00", "junk", None, "3/4/2022 8:15", "2022-01-01 10:00:00.5Z"],
        parse_timestamp,
    )
    assert got[0] == dt.datetime(2022, 1, 2, 4, 0)
    assert got[1] == dt.datetime(2022, 3, 13, 2, 30)
    assert got[2] is None and got[3] is None
    assert got[4] == dt.datetime(2022, 3, 4, 8, 15)
    assert got[5] == dt.datetime(2022, 1, 1, 10, 0, 0, 500000)


def test_parse_timestamp_odd_texts(spark):
    # Made up for the test: unusual spacing, offsets and digits, and times that do not exist.
    want = {
        " 2022-1-2T5:03 -00:30\t": dt.datetime(2022, 1, 2, 5, 33),
        "2022-01-02 05:03:04.1234567+0530": dt.datetime(2022, 1, 1, 23, 33, 4, 123456),
        "2022-01-02 05:03:04.5\n": dt.datetime(2022, 1, 2, 5, 3, 4, 500000),
        "2022-01-06 03:00:00-99:99": dt.datetime(2022, 1, 10, 7, 39),
        "2022-01-02+05": dt.datetime(2022, 1, 1, 19, 0),
        "12/31/2022": dt.datetime(2022, 12, 31),
        "3/4/2022 \t8:15:09.25": dt.datetime(2022, 3, 4, 8, 15, 9, 250000),
        "3/4/2022 8:15Z": None,
        "2022-01-02 05:03:60": None,
        "2022-02-30 05:03:00": None,
        "2022-01-02 05": None,
        "2022": None,
        "": None,
        "now": None,
    }
    assert dict(zip(want, one_column(spark, list(want), parse_timestamp))) == want


def test_trip_date_of_shifted_time(spark):
    df = spark.createDataFrame([("2022-01-01T23:00:00-05:00",)], "x string")
    assert df.select(F.to_date(parse_timestamp("x"))).first()[0] == dt.date(2022, 1, 2)


def test_legacy_forms(spark):
    values = [
        "2022-03-04 08:15:22.1230",
        "3/4/2022 08:15:22",
        "3/4/2022 8:15",
        "2022-13-45 25:61:00",
        "",
        "\\N",
        "2/30/2022 10:00",
        "2022-03-04 08:15:60",
    ]
    forms = one_column(spark, values, legacy_time_form)
    assert forms == ["iso", "us_seconds", "us_minutes", "bad", "bad", "bad", "bad", "bad"]
    parsed = one_column(spark, values, parse_legacy_time)
    assert parsed[0] == dt.datetime(2022, 3, 4, 8, 15, 22, 123000)
    assert parsed[1] == dt.datetime(2022, 3, 4, 8, 15, 22)
    assert parsed[2] == dt.datetime(2022, 3, 4, 8, 15)
    assert parsed[3:] == [None] * 5


def test_parse_date_forms(spark):
    got = one_column(spark, ["2022-01-01", "2022-01-01T00:00:00", "junk"], parse_date)
    assert got == [dt.date(2022, 1, 1), dt.date(2022, 1, 1), None]


def test_to_number_treats_nan_and_tokens_as_missing(spark):
    got = one_column(spark, ["1.5", "NaN", "NA", "", "null", " 2 "], to_number)
    assert got == [1.5, None, None, None, None, 2.0]


def test_duration_is_signed_fractional_minutes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1, 0, 0), dt.datetime(2022, 1, 1, 0, 1, 30, 500000))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    row = df.select(duration_minutes("s", "e"), duration_minutes("e", "s")).first()
    assert abs(row[0] - 90.5 / 60) < 1e-12 and abs(row[1] + 90.5 / 60) < 1e-12


def test_is_weekend_false_when_missing(spark):
    got = one_column(
        spark,
        [dt.datetime(2022, 1, 1, 12), dt.datetime(2022, 1, 3, 12), None],
        is_weekend,
        "timestamp_ntz",
    )
    assert got == [True, False, False]


def test_row_mean_skips_missing(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, None), (None, 3.0), (None, None)], "a double, b double")
    got = [r[0] for r in df.select(row_mean("a", "b")).collect()]
    assert got == [2.0, 1.0, 3.0, None]


def test_parse_timestamp_with_explicit_formats(spark):
    df = spark.createDataFrame([("20220304 081500",), ("2022-03-04 08:15:00",), ("nope",)], "x string")
    got = [r[0] for r in df.select(parse_timestamp("x", formats=["yyyyMMdd HHmmss"])).collect()]
    assert got == [dt.datetime(2022, 3, 4, 8, 15), dt.datetime(2022, 3, 4, 8, 15), None]


def _python_legacy(text):
    """Brute-force reading of the three legacy forms with Python's strptime."""
    import re

    forms = [
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$", ["%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"]),
        (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$", ["%m/%d/%Y %H:%M:%S"]),
        (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", ["%m/%d/%Y %H:%M"]),
    ]
    for pattern, formats in forms:
        if re.match(pattern, text):
            for f in formats:
                try:
                    return dt.datetime.strptime(text, f)
                except ValueError:
                    pass
            return None
    return None


def test_legacy_parser_matches_strptime(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    two = st.integers(0, 99).map(lambda v: f"{v:02d}")
    iso = st.tuples(st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 33), two, two, two,
                    st.sampled_from(["", ".1", ".1230", ".999999"])).map(
        lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d} {t[3]}:{t[4]}:{t[5]}{t[6]}")
    us = st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030), st.integers(0, 26), two,
                   st.one_of(st.just(None), two)).map(
        lambda t: f"{t[0]}/{t[1]}/{t[2]} {t[3]}:{t[4]}" + ("" if t[5] is None else f":{t[5]}"))
    texts = st.lists(st.one_of(iso, us, st.text(max_size=12)), min_size=30, max_size=30)

    @settings(max_examples=5, deadline=None)
    @given(values=texts)
    def check(values):
        got = one_column(spark, values, parse_legacy_time)
        assert got == [_python_legacy(v) for v in values]

    check()
