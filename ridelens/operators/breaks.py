"""Weeks in which a station's share of all rides shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.stations import station_key
from ridelens.workspace import materialize


def best_cuts(own: np.ndarray, every: np.ndarray, penalty: float, shortest: int = 4) -> list[int]:
    """Where to cut a series into runs of at least ``shortest`` steps at the least cost.

    A run's cost is small if its share ``own / every`` is steady; each cut costs ``penalty``.
    The best cuts before each step follow from those before earlier steps, so no combination
    is missed. Ties go to fewer cuts, then to earlier ones.
    """
    x, n = (np.concatenate([[0], np.cumsum(s)]).astype(float) for s in (own, every))
    costs, cuts = np.full(len(x), np.inf), [[] for _ in x]
    costs[0] = -penalty
    for end in range(shortest, len(x)):
        starts = np.arange(end - shortest + 1)
        rides, total = x[end] - x[starts], n[end] - n[starts]
        runs = -2 * rides * np.log(np.where(rides > 0, rides / total, 1))
        sums = costs[starts] + runs + penalty
        costs[end] = sums.min()
        tied = np.flatnonzero(sums <= costs[end] + 1e-9 * max(1, abs(costs[end])))
        cuts[end] = min(([*cuts[i], *([i] if i else [])] for i in tied.tolist()), key=lambda c: (len(c), c))
    return cuts[-1]


def demand_breaks(rides: DataFrame, penalty: float = 12.0) -> DataFrame:
    """``station_key, week, share_before, share_after`` for every lasting shift of a station's share of rides.

    Shares of all rides leave season and weather out. Rides are counted per station and week
    first, so a station is a short series however busy it is.
    """
    starts = rides.select(station_key("start_station_name").alias("station_key"), F.to_date(F.date_trunc("week", "started_at")).alias("week"))
    weekly = materialize(starts.where("station_key != '' and week is not null").groupBy("station_key", "week").count(), "weekly-starts")
    # One row per week of the calendar.
    weeks = weekly.groupBy("week").agg(F.sum("count").alias("count")).orderBy("week").toPandas()
    every, calendar = weeks["count"].to_numpy(np.int64), weeks["week"].to_numpy()
    place = {week: i for i, week in enumerate(calendar)}

    def breaks(series: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(len(every), np.int64)
        own[series["week"].map(place)] = series["count"]
        cuts = best_cuts(own, every, penalty) if len(every) else []
        edges = [0, *cuts, len(every)]
        shares = [own[a:b].sum() / every[a:b].sum() for a, b in zip(edges[:-1], edges[1:])]
        return pd.DataFrame({
            "station_key": series["station_key"].iloc[0], "week": calendar[cuts], "share_before": shares[:-1], "share_after": shares[1:],
        })

    return weekly.groupBy("station_key").applyInPandas(breaks, "station_key string, week date, share_before double, share_after double")
