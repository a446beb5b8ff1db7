"""Warn when a station has had no bikes for a while, from rides as they arrive.

Crews refill every station at midnight to its stock. From there each start takes a bike and
each end brings one. A station that stays without bikes for ``patience`` gets one warning for
that time. It is issued once the stream's clock (the latest ride time less ``lateness``) has
passed the end of the wait, so rides that arrive out of order within ``lateness`` are counted.
Later ones are left out: the day they belong to is closed, and its warnings are no longer of use.

Each station is one state: the events of its open days and the time up to which warnings were
issued. A timer wakes it at the end of the next wait, or at midnight to forget the day. After a
delivery the stream's clock is at least the station's own latest event less ``lateness``, so
earlier days are closed at once and never stored, however long the delivered history is.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridelens.operators.joins import join_small
from ridelens.operators.stations import station_key

EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
MINUTE = 60_000_000
DAY = 1_440 * MINUTE
# An end this long after its start is a broken clock, which must not move the stream's clock.
LONGEST_RIDE_DAYS = 30

# Events of a station that are worked on at a time; waits need whole days, so a busy day may be more.
BLOCK_EVENTS = 100_000

STATE = "events array<long>, times array<long>, changes array<int>, stock long, issued long"
WARNING = "station_key string, empty_since long, warned_at long"


def waits_without_bikes(times: np.ndarray, changes: np.ndarray, stock: int, patience: int) -> np.ndarray:
    """Starts of the times of at least ``patience`` without a bike; all times are microseconds.

    Events at the same instant apply together. Midnight ends a wait, because the crew refills.
    """
    instants, place = np.unique(times, return_inverse=True)
    if not len(instants):
        return instants
    moved = np.cumsum(np.bincount(place, weights=changes, minlength=len(instants)).astype(np.int64))
    day = instants // DAY
    first = np.searchsorted(day, day)
    before = np.where(first > 0, moved[first - 1], 0)
    empty = stock + moved - before <= 0
    begins = empty & ~(np.concatenate([[False], empty[:-1]]) & (first < np.arange(len(instants))))
    # A wait ends at the next instant that leaves a bike or begins another day.
    ends = np.flatnonzero(~empty | (first == np.arange(len(instants))))
    after = np.searchsorted(ends, np.flatnonzero(begins), side="right")
    refill = np.append(instants[ends], np.iinfo(np.int64).max)[after]
    since = instants[begins]
    return since[np.minimum(refill, (since // DAY + 1) * DAY) - since >= patience]


def latest_moves(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each event once, with its latest move, in blocks that hold all deliveries of their events."""
    blocks = sum(len(events) for events, _ in parts) // BLOCK_EVENTS + 1
    for block in range(blocks):
        inside = [events % blocks == block for events, _ in parts]
        events = np.concatenate([part[0][rows] for part, rows in zip(parts, inside)])
        moves = np.concatenate([part[1][rows] for part, rows in zip(parts, inside)])
        order = np.lexsort((moves, events))
        events, moves = events[order], moves[order]
        last = np.ones(len(events), dtype=bool)
        last[:-1] = events[1:] != events[:-1]
        yield events[last], moves[last]


def waits_by_days(moves: np.ndarray, stock: int, patience: int) -> np.ndarray:
    """``waits_without_bikes`` over sorted moves (see ``packed``), a few days at a time."""
    found, start = [np.zeros(0, dtype=np.int64)], 0
    while start < len(moves):
        last = moves[min(start + BLOCK_EVENTS, len(moves)) - 1] >> 1
        end = int(np.searchsorted(moves, (last // DAY + 1) * DAY * 2))
        block = moves[start:end]
        found.append(waits_without_bikes(block >> 1, (block & 1) * 2 - 1, stock, patience))
        start = end
    return np.concatenate(found)


def packed(micros: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Time and change of an event in one number that sorts by time: twice the time, plus one for a return."""
    return np.asarray(micros, dtype=np.int64) * 2 + (np.asarray(change) > 0)


def station_events(rides: DataFrame) -> DataFrame:
    """``station_key, event, micros, change``: a start takes a bike, an end brings one."""
    ended = F.when(F.col("ended_at") <= F.col("started_at") + F.expr(f"interval {LONGEST_RIDE_DAYS} days"), F.col("ended_at"))
    sides = [
        F.struct(
            station_key(f"{side}_station_name").alias("station_key"),
            F.xxhash64("ride_id", F.lit(side)).alias("event"),
            F.timestamp_diff("MICROSECOND", F.expr(EPOCH), at).alias("micros"),
            F.lit(change).alias("change"),
        )
        for side, at, change in (("start", F.col("started_at"), -1), ("end", ended, 1))
    ]
    return rides.select(F.inline(F.array(*sides))).where("station_key != '' and micros is not null")


def empty_station_warnings(rides: DataFrame, stock: DataFrame, patience_minutes: int = 30, lateness: str = "2 days") -> DataFrame:
    """The stream ``station_key, empty_since, warned_at`` (microseconds) over a stream of rides.

    ``stock`` has ``station_key, bikes``: what a station holds after midnight. Stations without
    a stock are not watched. A ride delivered again counts once; if its times differ within the open
    days of a station, the later one holds. ``lateness`` is a number of days, hours or minutes.
    """
    patience = patience_minutes * MINUTE
    late = rides.sparkSession.sql(f"select interval {lateness}").first()[0] // timedelta(microseconds=1)

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events, times, changes, bikes, issued = state.get if state.exists else ([], [], [], 0, 0)
        parts = [(np.array(events, dtype=np.int64), packed(times, changes))]
        clock = max(0, state.getCurrentWatermarkMs()) * 1_000
        if not state.hasTimedOut:
            for batch in batches:
                if len(batch):
                    parts.append((batch["event"].to_numpy(copy=True), packed(batch["micros"], batch["change"])))
                    bikes = int(batch["bikes"].iloc[0])
                    clock = max(clock, int(batch["micros"].max()) // 1_000 * 1_000 - late)
        moves, still_open = [], []
        for events, latest in latest_moves(parts):
            moves.append(latest)
            rows = latest >= clock // DAY * DAY * 2
            still_open.append((events[rows], latest[rows]))
        parts.clear()
        events, kept = map(np.concatenate, zip(*still_open))
        moves = np.concatenate(moves)
        moves.sort()
        since = waits_by_days(moves, bikes, patience)
        due = since + patience
        now = since[(due > issued) & (due <= clock)]
        if len(kept):
            state.update((events.tolist(), (kept >> 1).tolist(), ((kept & 1) * 2 - 1).tolist(), bikes, clock))
            midnight = (int(kept.max() >> 1) // DAY + 1) * DAY
            state.setTimeoutTimestamp(int(min([midnight, *due[due > clock]])) // 1_000 + 1)
        else:
            state.remove()
        yield pd.DataFrame({"station_key": key[0], "empty_since": now, "warned_at": now + patience})

    watched = join_small(station_events(rides), stock.select("station_key", "bikes"), "station_key")
    timed = watched.withColumn("at", F.timestamp_micros("micros")).withWatermark("at", lateness)
    return timed.groupBy("station_key").applyInPandasWithState(watch, WARNING, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_station_balance_stream(
    spark: SparkSession,
    source: str,
    stock: DataFrame,
    out_dir: str,
    patience_minutes: int = 30,
    lateness: str = "2 days",
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Take in the files under ``source`` that are new since the last run, and return all warnings so far.

    Columns: station_key, empty_since, warned_at. Progress, open days and warnings are kept below
    ``out_dir``; a restart neither loses nor repeats a warning.
    """
    schema = spark.read.parquet(source).schema
    rides = spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(source)
    query = (
        empty_station_warnings(rides, stock, patience_minutes, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/warnings")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    warnings = spark.read.schema(WARNING).parquet(f"{out_dir}/warnings")
    times = [F.timestamp_add("MICROSECOND", F.col(c), F.expr(EPOCH)).alias(c) for c in ("empty_since", "warned_at")]
    return warnings.select("station_key", *times)
