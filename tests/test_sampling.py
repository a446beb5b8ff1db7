from collections import Counter

from ridelens.operators.cleaning import preview, sample_exact
from pyspark.sql import functions as F


def frame(spark, n, copies=0):
    rows = [(i, f"t{i % 7}") for i in range(n)] + [(0, "t0")] * copies
    return spark.createDataFrame(rows, "id bigint, tag string")


def test_exact_size_without_replacement(spark):
    df = frame(spark, 3000, copies=5)
    sample = sample_exact(df, 500, seed=42).collect()
    assert len(sample) == 500
    have = Counter(tuple(r) for r in df.collect())
    got = Counter(tuple(r) for r in sample)
    assert all(got[k] <= have[k] for k in got)


def test_repeatable_across_partitioning(spark):
    df = frame(spark, 3000)
    a = sorted(tuple(r) for r in sample_exact(df.repartition(1), 300, 42).collect())
    b = sorted(tuple(r) for r in sample_exact(df.repartition(17).orderBy(F.rand(1)), 300, 42).collect())
    c = sorted(tuple(r) for r in sample_exact(df, 300, 43).collect())
    assert a == b and a != c


def test_more_than_available_returns_every_row(spark):
    df = frame(spark, 50)
    assert sample_exact(df, 100).count() == 50


def test_roughly_uniform(spark):
    df = frame(spark, 4000)
    ids = [r["id"] for r in sample_exact(df, 2000, 5).collect()]
    low = sum(1 for i in ids if i < 2000)
    assert 850 < low < 1150


def test_preview_positions(spark):
    df = frame(spark, 20)
    rows = preview(df, [F.col("id").desc()], 3).collect()
    assert [(r["position"], r["id"]) for r in rows] == [(1, 19), (2, 18), (3, 17)]
