"""Web archive records: resolve *not modified* revisits to the response they stand for.

A crawler that gets the answer "304 Not Modified" stores a revisit record without content.
Its content is that of the latest earlier full response for the same canonical URL, if the
validators agree. This is an as-of join on URL and time.

A single URL may hold most records, so its history is cut into slices of an hour. Each slice is
searched on its own, starting with the last response before it, which comes from a table
with one row per URL and slice. Record contents never take part in the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 answer may update in the stored response.
PERMITTED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]

SLICE_SECONDS = 3_600


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no ``www.``, default port, fragment or trailing slash.

    HTTP and HTTPS addresses are the same page. Query parameters are sorted. NULL stays NULL.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolved_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit: the response it stands for and the merged headers.

    ``records`` has ``record_id, kind`` ('response' or 'revisit'), ``url, captured_at``
    (timestamp), ``status, headers`` (map with lower-case names); other columns are ignored.
    A full response has kind 'response' and status 200. Of responses captured at the same
    time the one with the largest record_id counts, and a response at a revisit's own time is
    not earlier.

    Returns ``record_id, url, captured_at, outcome, response_id, headers``. ``outcome`` is
    'resolved'; 'changed' when an ETag, or without one in both records a Last-Modified date,
    differs; 'no validator' when the two records share neither; or 'no response' when nothing
    earlier exists. ``response_id`` and ``headers`` are NULL unless resolved. Records without
    a URL or time are revisits without a response.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    placed = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    events = records.where(placed & (full | (F.col("kind") == "revisit"))).select(
        F.struct("record_id", "url", "captured_at", "headers").alias("record"),
        F.xxhash64(canonical_url(F.col("url"))).alias("page"),
        at.alias("at"),
        F.floor(at / (slice_seconds * 1_000_000)).alias("slice"),
        (F.col("kind") == "response").alias("is_response"),
    )
    answer = F.when(F.col("is_response"), F.struct("at", F.col("record.record_id").alias("id"), "record.headers"))
    last_of_slice = F.max_by(answer, F.when(answer.isNotNull(), F.struct("at", "record.record_id")))
    slices = events.groupBy("page", "slice").agg(last_of_slice.alias("last"))
    earlier_slices = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("last", ignorenulls=True).over(earlier_slices).alias("carried"))

    # A response at a revisit's own time sorts after it.
    earlier = (
        Window.partitionBy("page", "slice")
        .orderBy("at", "is_response", "record.record_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = (
        events.withColumn("inside", F.last(answer, ignorenulls=True).over(earlier))
        .where("not is_response")
        .join(carried, ["page", "slice"])
        .select("record.*", F.coalesce("inside", "carried").alias("response"))
    )
    # Without a URL or time nothing is earlier, so these need no search.
    lost = records.where(~placed & (F.col("kind") == "revisit")).select("record_id", "url", "captured_at", "headers")
    found = found.unionByName(lost, allowMissingColumns=True)
    outcome = F.when(F.col("response").isNull(), "no response").otherwise(
        validated(F.col("headers"), F.col("response.headers"))
    )
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("response.id")).alias("response_id"),
        F.when(resolved, merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
    )


def validated(revisit: Column, response: Column) -> Column:
    """Whether a revisit's validators still describe the response."""

    def same(name: str) -> Column:
        """NULL unless both records have the field; weak ETags compare without their prefix."""
        return F.regexp_replace(F.try_element_at(revisit, F.lit(name)), "^W/", "") == F.regexp_replace(
            F.try_element_at(response, F.lit(name)), "^W/", ""
        )

    agree = F.coalesce(same("etag"), same("last-modified"))
    return F.when(agree, "resolved").when(~agree, "changed").otherwise("no validator")


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's header fields, with the permitted ones updated by the revisit."""
    updates = F.map_filter(revisit, lambda name, value: name.isin(PERMITTED_HEADERS) & value.isNotNull())
    kept = F.map_filter(response, lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    return F.map_concat(kept, updates)
