"""Row filters and projections on trip tables, plus ordering, preview and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import duration_minutes, is_weekend, to_number
from ridelens.operators.joins import join_small
from ridelens.workspace import materialize

COORDINATES = ["start_lat", "start_lng", "end_lat", "end_lng"]
RIDER_TYPES = ("member", "casual")
# Copies of one row that are numbered at a time when a sample is drawn.
COPY_BLOCK = 10_000


START_ALIASES = ("starttime", "start_time", "started at")


def normalize_headers(df: DataFrame, aliases=START_ALIASES) -> DataFrame:
    """Rename the start-time column to ``started_at`` when it is absent.

    The first alias present (matched without case, in the given priority) is
    renamed; no match is an error.
    """
    if "started_at" in df.columns:
        return df
    for alias in ("started_at",) + tuple(aliases):
        for c in df.columns:
            if c.strip().lower() == alias:
                return df.withColumnRenamed(c, "started_at")
    raise ValueError(f"no start-time column among {df.columns}")


def project(df: DataFrame, columns, rename: dict | None = None, constants: dict | None = None) -> DataFrame:
    """Select ``columns``, renaming per ``rename`` and adding literal ``constants``."""
    rename = rename or {}
    cols = [F.col(c).alias(rename.get(c, c)) for c in columns]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def select_required(df: DataFrame, columns) -> DataFrame:
    """Check that the columns exist, naming every missing one, then select them."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*columns)


def drop_incomplete(trips: DataFrame, subset=("started_at", "ended_at", "member_casual")) -> DataFrame:
    """Keep rows where start time, end time and rider type are all present."""
    cond = None
    for c in subset:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return trips.where(cond)


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_min``: signed fractional minutes from start to end."""
    return trips.withColumn("duration_min", duration_minutes("started_at", "ended_at"))


def duration_window(low: float = 1, high: float = 120) -> Column:
    """``low < duration_min <= high``: the lower bound is exclusive."""
    d = F.col("duration_min")
    return (d > F.lit(float(low))) & (d <= F.lit(float(high)))


def filter_duration(trips: DataFrame, low: float = 1, high: float = 120) -> DataFrame:
    """Complete trips whose duration lies in ``(low, high]`` minutes, with ``duration_min``."""
    return with_duration(drop_incomplete(trips)).where(duration_window(low, high))


def filter_rider(trips: DataFrame, rider: str | None = None) -> DataFrame:
    """Exact match on ``member`` or ``casual``; any other value keeps every row."""
    if rider not in RIDER_TYPES:
        return trips
    return trips.where(F.col("member_casual") == rider)


def clean_coordinates(trips: DataFrame) -> DataFrame:
    """Keep rows whose four coordinates are present numbers (NaN counts as missing).

    There is no range check, so a position of (0, 0) stays. Numeric columns keep
    their type; text coordinates are converted to double first.
    """
    types = dict(trips.dtypes)
    cond = None
    for c in COORDINATES:
        if types[c] in ("double", "float"):
            term = F.col(c).isNotNull() & ~F.isnan(c)
        else:
            term = to_number(c).isNotNull()
        cond = term if cond is None else cond & term
    return trips.where(cond)


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs per column, e.g. ``{'trip_count': 0, 'station': 'Unknown station'}``."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
            for c in df.columns
        ]
    )


def start_points(trips: DataFrame, day_type: str = "all") -> DataFrame:
    """Start positions for all days, weekdays or weekends, after coordinate cleaning.

    A missing start time counts as a weekday. Returns ride_id, start_lat, start_lng.
    """
    rows = clean_coordinates(trips)
    if day_type == "weekend":
        rows = rows.where(is_weekend("started_at"))
    elif day_type == "weekday":
        rows = rows.where(~is_weekend("started_at"))
    elif day_type != "all":
        raise ValueError("day_type must be 'all', 'weekday' or 'weekend'")
    return rows.select("ride_id", "start_lat", "start_lng")


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, numbered from 1 in ``position``.

    ``orderBy(...).limit(n)`` becomes a per-partition top-n followed by one small
    merge, so the whole table is never sorted.
    """
    top = df.orderBy(*order_by).limit(n)
    pos = F.row_number().over(Window.orderBy(*order_by))
    return top.select(pos.alias("position"), *df.columns)


def sample_exact(df: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Repeatable uniform sample of exactly ``min(n, rows)`` rows without replacement.

    Every copy of a row has its own pseudo-random priority, a seeded hash of the row's
    content and the copy's number, and the ``n`` lowest are drawn. The choice depends only
    on the rows, the seed and ``n``, never on partitioning or order. Only 128-bit digests
    and their counts are shuffled and ranked; a second scan picks the rows of the drawn
    digests. Copies are interchangeable, so one of them is repeated as often as drawn.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    content = [*df.columns, *[F.isnull(c) for c in df.columns]]
    digest = F.struct(*[F.xxhash64(F.lit(int(seed) + k), *content).alias(f"h{k}") for k in range(2)])
    counts = materialize(df.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies")), "row-digests")
    total = counts.agg(F.sum("copies")).first()[0] or 0
    if total <= n:
        return df
    # Two steps, so that no array grows with the number of copies of a row.
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPY_BLOCK))).alias("block")
    first = F.col("block") * COPY_BLOCK
    last = F.least(F.col("copies"), first + COPY_BLOCK) - 1
    numbered = counts.select("*", block).select("digest", F.explode(F.sequence(first, last)).alias("copy"))
    priority = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), "digest", "copy"), 1)
    numbered = numbered.select("digest", priority.alias("priority"))
    # Only what lies under a cut expected to keep a little more than n is ranked.
    fraction = 1.1 * n / total + 100 / total
    while True:
        low = numbered.where(F.col("priority") <= min(2**63 - 1, int(fraction * 2**63)))
        low = materialize(low, "low-priorities")
        if low.count() >= n:
            break
        fraction *= 2
    lowest = low.orderBy("priority", "digest").limit(n)
    drawn = materialize(lowest.groupBy("digest").agg(F.count(F.lit(1)).alias("times")), "drawn-digests")
    rows = df.select(F.struct("*").alias("row"), digest.alias("digest"))
    one_each = join_small(rows, drawn, "digest").groupBy("digest", "times").agg(F.first("row").alias("row"))
    return one_each.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def sort_rows(df: DataFrame, by, ascending: bool = True) -> DataFrame:
    """Sort with missing values last, ascending or descending."""
    cols = [F.col(c) if isinstance(c, str) else c for c in by]
    return df.orderBy(*[c.asc_nulls_last() if ascending else c.desc_nulls_last() for c in cols])


def union_batches(frames) -> DataFrame:
    """UNION ALL by column name; absent columns become NULL and copies stay."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def current_rides(trips: DataFrame) -> DataFrame:
    """One row per ``ride_id``: the version from the latest month's file.

    The month is the first six characters of ``source_file``. Ties go to the latest
    ``ended_at``, then to the greater value in the first column that differs; NULL is lower
    than any value. Versions are compared before the shuffle as well, so a ride that was
    sent very often is no burden.
    """
    version = F.struct(
        F.substring("source_file", 1, 6).alias("month"), F.col("ended_at").alias("end"), F.struct(*trips.columns).alias("row")
    )
    return trips.groupBy("ride_id").agg(F.max(version).alias("latest")).select("latest.row.*")
