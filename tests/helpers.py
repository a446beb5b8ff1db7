"""Shared test helpers: DuckDB over the tables, result normalisation, job lookup."""

import datetime
import decimal
import math

import duckdb

from ridelens.plans import demand, durations, flows, ingest, reports, stations, streaming, trips, weather

TABLES = ["rides", "legacy_rides", "trip_archives", "weather_responses"]
JOB_MODULES = [demand, durations, flows, ingest, reports, stations, streaming, trips, weather]


def job(name):
    """The ``(spark, root)`` job of that name."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_over(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return str(v)
    return v


def as_multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
