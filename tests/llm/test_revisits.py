"""Revisit records resolved against a plain search, on made-up web records."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ridelens.llm.revisits import canonical_url, resolved_revisits

SCHEMA = "record_id bigint, kind string, url string, captured_at timestamp, status int, headers map<string,string>, page int"


def test_equals_plain_search(spark):
    draw = random.Random(2)
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    records = [
        (i, draw.choice(["response", "revisit"]), draw.choice(["http://a.org/", "https://www.a.org", "http://b.org/x"]),
         start + dt.timedelta(hours=draw.randrange(200)), draw.choice([200, 200, 404]), {"etag": draw.choice("xy"), "age": str(i), "server": str(i)}, 1)
        for i in range(300)
    ] + [(900, "revisit", None, start, 304, {}, 1), (901, "revisit", "http://b.org/x", None, 304, None, 1)]
    want = {}
    for r in records:
        if r[1] == "revisit":
            key = lambda u: u and u.split("//")[1].removeprefix("www.").rstrip("/")
            before = [q for q in records if q[1] == "response" and q[4] == 200 and r[2] and r[3] and key(q[2]) == key(r[2]) and q[3] < r[3]]
            last = max(before, key=lambda q: (q[3], q[0]), default=None)
            same = last and last[5]["etag"] == r[5]["etag"]
            want[r[0]] = ("no response", None, None) if not last else ("resolved", last[0], {**last[5], "etag": r[5]["etag"], "age": str(r[0])}) if same else ("changed", None, None)
    got = resolved_revisits(spark.createDataFrame(records, SCHEMA).repartition(4)).collect()
    assert {r["record_id"]: (r["outcome"], r["response_id"], r["headers"]) for r in got} == want


def test_addresses_of_one_page(spark):
    urls = ["HTTP://WWW.Ex.com:80/a/?b=2&a=1#x", "https://ex.com/a?a=1&b=2"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u")).alias("c")).distinct().collect()
    assert [r["c"] for r in got] == ["ex.com/a?a=1&b=2"]


def test_records_without_a_url_stay_out_of_the_search(spark):
    records = spark.createDataFrame([(i, "revisit", None, None, 304, {}, 1) for i in range(50)], SCHEMA).repartition(5)
    resolved = resolved_revisits(records.withColumn("task", F.spark_partition_id()))
    assert resolved.groupBy("outcome").count().collect() == [("no response", 50)]
    # They come from as many tasks as before, not from one.
    assert resolved.select(F.spark_partition_id()).distinct().count() == 5
