"""Run one job from the command line.

    python -m ridelens daily_trend_7d /data/tables --out /data/results/trend
    python -m ridelens --list

Without ``--out`` the first rows are printed. The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from ridelens.plans import demand, durations, flows, ingest, reports, stations, streaming, trips, weather

MODULES = [weather, demand, trips, durations, stations, flows, ingest, reports, streaming]


def jobs() -> dict:
    """``{name: job}`` for every public ``job(spark, tables_root)`` in ``ridelens.plans``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "materialized":
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ridelens", description="Run a ridelens job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_root", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            first = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {first}")
        return
    if args.job not in available or not args.tables_root:
        parser.error(f"unknown job {args.job!r} or missing tables_root; see --list")

    from pyspark.sql import SparkSession

    from ridelens.sources.csv_io import write_csv

    spark = SparkSession.builder.appName(f"ridelens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_root)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
