"""Station rankings by name and station traffic by identity (name plus position).

A station has two identities: rankings use the name alone; traffic, flows and map
layers use the exact (name, lat, lon) triple, so one name reported at two
positions is two stations. All counts are partial aggregations: each input row is
expanded to at most four (side x segment) rows map-side before one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import is_weekend
from ridelens.functions.labels import station_label
from ridelens.operators.cleaning import clean_coordinates
from ridelens.operators.joins import join_bounded
from ridelens.operators.topk import ranked
from ridelens.workspace import materialize

UNKNOWN_STATION = "Unknown station"
SEGMENTS = ("All", "Member", "Casual")


def rider_segments() -> Column:
    """Segments a trip belongs to: always All, plus Member or Casual on an exact match."""
    rider = F.col("member_casual")
    return F.when(rider == "member", F.array(F.lit("All"), F.lit("Member"))).when(
        rider == "casual", F.array(F.lit("All"), F.lit("Casual"))
    ).otherwise(F.array(F.lit("All")))


def station_frequency(trips: DataFrame, column: str = "start_station_name") -> DataFrame:
    """``station, trips``: rows per non-NULL name on one side; positions ignored."""
    return (
        trips.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("station"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _ranked(freq: DataFrame, n: int) -> DataFrame:
    order = [F.col("trips").desc(), F.col("station").asc()]
    top = freq.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "station", "trips"
    )


def top_stations_from_counts(freq: DataFrame, n: int = 20) -> DataFrame:
    """``rank, station, trips`` from a ``station, trips`` table."""
    return _ranked(freq, n)


def top_stations(trips: DataFrame, n: int = 20, column: str = "start_station_name") -> DataFrame:
    """``rank, station, trips``: the ``n`` busiest names, missing names left out.

    The limit runs as a per-partition top-n and one small merge.
    """
    return _ranked(station_frequency(trips, column), n)


def top_stations_with_unknown(
    trips: DataFrame, n: int = 20, column: str = "start_station_name"
) -> DataFrame:
    """As ``top_stations`` but missing names compete together as ``Unknown station``."""
    named = trips.select(F.coalesce(F.col(column), F.lit(UNKNOWN_STATION)).alias(column))
    return _ranked(station_frequency(named, column), n)


def top_start_and_end_stations(trips: DataFrame, n: int = 10) -> DataFrame:
    """``side, rank, station, trips``: the ``n`` busiest names on each side."""
    sides = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("side"), F.col("start_station_name").alias("station")),
                F.struct(F.lit("end").alias("side"), F.col("end_station_name").alias("station")),
            )
        )
    )
    counts = (
        sides.where(F.col("station").isNotNull())
        .groupBy("side", "station")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("side").orderBy(F.col("trips").desc(), F.col("station").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("side", "rank", "station", "trips")
    )


def _endpoints(trips: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One row per named side of each trip: side, station, lat, lon (+ extra columns)."""
    extra = extra or []
    sides = F.array(
        F.struct(
            F.lit("start").alias("side"),
            F.col("start_station_name").alias("station"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lon"),
        ),
        F.struct(
            F.lit("end").alias("side"),
            F.col("end_station_name").alias("station"),
            F.col("end_lat").alias("lat"),
            F.col("end_lng").alias("lon"),
        ),
    )
    return trips.select(*extra, F.inline(sides)).where(F.col("station").isNotNull())


def endpoint_counts(trips: DataFrame, side: str | None = None) -> DataFrame:
    """``side, station, lat, lon, trips`` after coordinate cleaning.

    ``side`` ('start' or 'end') keeps one side; by default both are returned.
    """
    points = _endpoints(clean_coordinates(trips))
    if side is not None:
        if side not in ("start", "end"):
            raise ValueError("side must be 'start' or 'end'")
        points = points.where(F.col("side") == side)
    return points.groupBy("side", "station", "lat", "lon").agg(F.count(F.lit(1)).alias("trips"))


def _traffic(points: DataFrame, keys: list[str]) -> DataFrame:
    starts = F.count_if(F.col("side") == "start")
    ends = F.count_if(F.col("side") == "end")
    return points.groupBy(*keys).agg(starts.alias("starts"), ends.alias("ends")).withColumn(
        "traffic", F.col("starts") + F.col("ends")
    )


def station_traffic(trips: DataFrame) -> DataFrame:
    """``segment, station, lat, lon, starts, ends, traffic`` for All, Member and Casual.

    A round trip counts on both sides, so its station gets traffic 2.
    """
    points = _endpoints(clean_coordinates(trips), [F.explode(rider_segments()).alias("segment")])
    return _traffic(points, ["segment", "station", "lat", "lon"])


def _weighted_traffic(points: DataFrame, keys: list[str]) -> DataFrame:
    starts = F.sum(F.when(F.col("side") == "start", F.col("trips")).otherwise(0))
    ends = F.sum(F.when(F.col("side") == "end", F.col("trips")).otherwise(0))
    return points.groupBy(*keys).agg(
        starts.cast("bigint").alias("starts"), ends.cast("bigint").alias("ends")
    ).withColumn("traffic", F.col("starts") + F.col("ends"))


def station_traffic_from_pairs(pairs: DataFrame) -> DataFrame:
    """``station_traffic`` computed from ``flows.pair_counts`` (trip counts per pair)."""
    points = _endpoints(pairs, [F.explode(rider_segments()).alias("segment"), F.col("trips")])
    return _weighted_traffic(points, ["segment", "station", "lat", "lon"])


def station_layer_from_pairs(pairs: DataFrame, base: float = 3, span: float = 9) -> DataFrame:
    """``station_traffic_map`` computed from ``flows.pair_counts``."""
    return _station_layer(_weighted_traffic(_endpoints(pairs, [F.col("trips")]), ["station", "lat", "lon"]), base, span)


def all_rider_traffic(trips: DataFrame) -> DataFrame:
    """``station, lat, lon, starts, ends, traffic`` over every trip."""
    return _traffic(_endpoints(clean_coordinates(trips)), ["station", "lat", "lon"])


def scale_station_traffic(stations: DataFrame, base: float = 6, span: float = 10) -> DataFrame:
    """Add ``size = base + span * sqrt((traffic - lo) / (hi - lo + 1e-9))`` per segment.

    ``lo`` and ``hi`` come from a per-segment aggregate: one row per segment, so
    broadcasting it back is bounded by the number of segments.
    """
    bounds = stations.groupBy("segment").agg(F.min("traffic").alias("_lo"), F.max("traffic").alias("_hi"))
    scaled = join_bounded(stations, bounds, "segment")
    ratio = (F.col("traffic") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-9))
    size = F.lit(float(base)) + F.lit(float(span)) * F.sqrt(ratio)
    return scaled.withColumn("size", size).drop("_lo", "_hi")


def station_traffic_map(trips: DataFrame, base: float = 3, span: float = 9) -> DataFrame:
    """Station layer over all riders: traffic, marker size 3 to 12 and a tooltip label.

    ``size = base + span * sqrt((traffic - lo) / (d + 1e-9))`` with ``d = hi - lo``,
    or 1 when all traffic is equal. The bounds are one aggregate row.
    """
    return _station_layer(all_rider_traffic(trips), base, span)


def _station_layer(traffic: DataFrame, base: float, span: float) -> DataFrame:
    stations = traffic.withColumn("segment", F.lit("All"))
    bounds = stations.groupBy("segment").agg(F.min("traffic").alias("_lo"), F.max("traffic").alias("_hi"))
    scaled = join_bounded(stations, bounds, "segment")
    spread = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(
        (F.col("_hi") - F.col("_lo")).cast("double")
    )
    size = F.lit(float(base)) + F.lit(float(span)) * F.sqrt(
        (F.col("traffic") - F.col("_lo")) / (spread + F.lit(1e-9))
    )
    return scaled.select(
        "station",
        "lat",
        "lon",
        "starts",
        "ends",
        "traffic",
        size.alias("size"),
        station_label("station", "traffic").alias("label"),
    )


def net_outflow_hotspots(trips: DataFrame) -> DataFrame:
    """Stations ranked by ``net = starts - ends`` (most outflow first), all riders.

    Station identities hold exact positions and grow with the trips, so they are ranked
    in many tasks.
    """
    stations = all_rider_traffic(trips).withColumn("net", F.col("starts") - F.col("ends"))
    order = [F.col("net").desc(), F.col("station").asc(), F.col("lat").asc(), F.col("lon").asc()]
    return ranked(stations, order).select(
        "rank",
        "station",
        "lat",
        "lon",
        "starts",
        "ends",
        "traffic",
        "net",
    )


def start_density(trips: DataFrame, cell: float = 0.005) -> DataFrame:
    """Starts per grid cell for day types all, weekday and weekend.

    ``cell_lat = floor(start_lat / cell)``, ``cell_lng = floor(start_lng / cell)``.
    A missing start time counts as a weekday, so all = weekday + weekend per cell.
    """
    rows = clean_coordinates(trips)
    kind = F.when(is_weekend("started_at"), F.lit("weekend")).otherwise(F.lit("weekday"))
    cells = rows.select(
        F.explode(F.array(F.lit("all"), kind)).alias("day_type"),
        F.floor(F.col("start_lat") / F.lit(float(cell))).alias("cell_lat"),
        F.floor(F.col("start_lng") / F.lit(float(cell))).alias("cell_lng"),
    )
    return cells.groupBy("day_type", "cell_lat", "cell_lng").agg(F.count(F.lit(1)).alias("starts"))


def net_outflow_by_hour(trips: DataFrame) -> DataFrame:
    """Starts, ends and net outflow per station identity and hour of day, all riders.

    A start counts in the hour of ``started_at``, an end in the hour of
    ``ended_at``; sides without a name or time are not counted. Shows when each
    station drains or fills, to time rebalancing runs.
    """
    rows = clean_coordinates(trips)
    sides = F.array(
        F.struct(
            F.lit("start").alias("side"),
            F.col("start_station_name").alias("station"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lon"),
            F.hour("started_at").alias("hour"),
        ),
        F.struct(
            F.lit("end").alias("side"),
            F.col("end_station_name").alias("station"),
            F.col("end_lat").alias("lat"),
            F.col("end_lng").alias("lon"),
            F.hour("ended_at").alias("hour"),
        ),
    )
    points = rows.select(F.inline(sides)).where(F.col("station").isNotNull() & F.col("hour").isNotNull())
    counts = points.groupBy("station", "lat", "lon", "hour").agg(
        F.count_if(F.col("side") == "start").alias("starts"),
        F.count_if(F.col("side") == "end").alias("ends"),
    )
    return counts.withColumn("net", F.col("starts") - F.col("ends"))


def station_key(name) -> Column:
    """A station name in lower case with single spaces, to match different spellings."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per real station over both record layouts, whatever its spelling or position.

    Takes the start and the end of every row of ``layouts.union_ride_layouts``. Name, code and
    position are those delivered most often; ties go to the smallest. Codes count in the
    current layout only. Trips are reduced to distinct deliveries before anything is ranked.
    """
    ends = [
        F.struct(
            F.col(f"{side}_station_name").alias("name"),
            F.when(F.col("layout") == "current", F.col(f"{side}_station_id")).alias("code"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lng").alias("lon"),
        )
        for side in ("start", "end")
    ]
    delivered = trips.select(F.inline(F.array(*ends))).withColumn("station_key", station_key("name"))
    delivered = delivered.where("station_key != ''").groupBy("station_key", "name", "code", "lat", "lon")
    delivered = materialize(delivered.agg(F.count(F.lit(1)).alias("uses")), "station-deliveries")

    def most_frequent(present: str, *columns: str) -> DataFrame:
        counted = delivered.where(present).groupBy("station_key", *columns).agg(F.sum("uses").alias("uses"))
        best = counted.groupBy("station_key").agg(
            F.min(F.struct((-F.col("uses")).alias("order"), *columns)).alias("best"),
            F.sum("uses").alias("uses"),
            F.count(F.lit(1)).alias("spellings"),
        )
        return best.select("station_key", *[f"best.{c}" for c in columns], *(["uses", "spellings"] if "name" in columns else []))

    names = most_frequent("true", "name")
    codes = most_frequent("code is not null", "code")
    positions = most_frequent("lat is not null and lon is not null and not isnan(lat) and not isnan(lon)", "lat", "lon")
    return names.join(codes, "station_key", "left").join(positions, "station_key", "left").select(
        "station_key", "name", "code", "lat", "lon", "uses", "spellings"
    )


def station_stock_needs(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at the start of each day to run out of neither.

    A start takes a bike at ``started_at``, an end brings one at ``ended_at``; each counts on
    its own date, and events at the same instant apply together. ``low_at`` is the first
    instant with the fewest bikes, NULL when none are needed. Events are summed per instant
    first, so a day of one station is a short list however many rides it has.
    """
    sides = F.array(
        F.struct(station_key("start_station_name").alias("station_key"), F.col("started_at").alias("at"), F.lit(-1).alias("change")),
        F.struct(station_key("end_station_name").alias("station_key"), F.col("ended_at").alias("at"), F.lit(1).alias("change")),
    )
    events = trips.select(F.inline(sides)).where("station_key != '' and at is not null")
    instants = events.groupBy("station_key", "at").agg(
        F.count_if(F.col("change") < 0).alias("departures"), F.count_if(F.col("change") > 0).alias("arrivals")
    )
    day = Window.partitionBy("station_key", "date").orderBy("at")
    balances = instants.withColumn("date", F.to_date("at")).withColumn(
        "balance", F.sum(F.col("arrivals") - F.col("departures")).over(day)
    )
    days = balances.groupBy("station_key", "date").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.min(F.struct("balance", "at")).alias("low"),
        F.max("balance").alias("high"),
    )
    zero = F.lit(0).cast("bigint")
    return days.select(
        "station_key",
        "date",
        "departures",
        "arrivals",
        F.greatest(-F.col("low.balance"), zero).alias("bikes_needed"),
        F.greatest("high", zero).alias("docks_needed"),
        F.when(F.col("low.balance") < 0, F.col("low.at")).alias("low_at"),
    )
