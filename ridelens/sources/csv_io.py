"""CSV sinks and sources for trips and daily weather.

The writer doubles quotes inside quoted text, keeps leading and trailing spaces,
writes times with microseconds and writes NULL as an empty field (and an empty
string as ``""``), so reading back with the matching reader returns the values
unchanged. Output is a folder of part files, as every Spark writer produces.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.columns import parse_date, parse_timestamp, to_number

# Records can span lines, so a file is read by one task; this keeps trips near 60 MB a file.
FILE_RECORDS = 250_000
WRITE_OPTIONS = {
    "maxRecordsPerFile": str(FILE_RECORDS),
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# Unquoted empty fields (how NULL is written) are read as the null token, quoted
# empty fields as the empty value. The null token is a character that does not
# occur in text, so an empty string is not mistaken for NULL.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
TIME_COLUMNS = ("started_at", "ended_at")
NUMBER_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng", "avgTemp")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> str:
    """Write ``df`` as a CSV folder with one header line per part file.

    ``mode='overwrite'`` replaces earlier output at ``path``; the default refuses to
    touch an existing path.
    """
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def publish_csv(df: DataFrame, destination: str, compression: str | None = None) -> str:
    """Write a new version of an export under ``destination`` and return its folder.

    It replaces the earlier one for all who read ``current_export(spark, destination)``.
    Nothing is deleted, so a reader of the earlier version is not disturbed and a failed
    run leaves it in place.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = write_csv(df, f"{destination.rstrip('/')}/{version}", compression=compression)
    finished = df.sparkSession.range(0, 1, 1, 1)
    finished.select(F.lit(version).alias("version")).write.mode("append").parquet(f"{destination.rstrip('/')}/finished")
    return path


def current_export(spark: SparkSession, destination: str) -> str:
    """The folder of the latest finished version of an export."""
    folder = destination.rstrip("/")
    latest = spark.read.schema("version string").parquet(f"{folder}/finished").agg(F.max("version")).first()[0]
    return f"{folder}/{latest}"


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV folder with a header, every column as text."""
    reader = spark.read.options(**READ_OPTIONS)
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.csv(path)


def read_trips_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read trips written by ``write_csv``: times, ``date`` and numbers are typed back."""
    raw = read_text_csv(spark, path, columns)
    out = []
    for c in raw.columns:
        if c in TIME_COLUMNS:
            out.append(parse_timestamp(c).alias(c))
        elif c == "date":
            out.append(parse_date(c).alias(c))
        elif c in NUMBER_COLUMNS:
            out.append(to_number(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``date, avgTemp``; junk dates become NULL and those rows are dropped."""
    raw = read_text_csv(spark, path, ["date", "avgTemp"])
    typed = raw.select(parse_date("date").alias("date"), to_number("avgTemp").alias("avgTemp"))
    return typed.where(F.col("date").isNotNull())
