"""Join helpers that broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup side is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup only if it is small.

    The lookup's size is counted first (a cheap job on an aggregated table); above
    ``max_rows`` the join falls back to a shuffle join and adaptive execution picks
    the strategy at run time.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join to a side whose size is bounded by construction (e.g. one row per segment).

    Callers use this only where the bound is stated next to the call, such as a
    table with one row per rider segment or per map layer.
    """
    return big.join(F.broadcast(small), on=on, how=how)
