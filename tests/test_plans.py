"""Physical-plan checks: broadcasts where bounded, pushdown, no Python on hot paths."""

from ridelens.operators import demand, stations
from ridelens.operators.cleaning import clean_coordinates
from ridelens.plans.common import daily_weather
from ridelens.sources.tables import rides


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_join_broadcasts(spark, small_root):
    enriched = demand.enrich_with_weather(rides(spark, small_root), daily_weather(spark, small_root))
    assert "BroadcastHashJoin" in plan(enriched)


def test_coordinate_filter_reaches_the_scan(spark, small_root):
    text = plan(clean_coordinates(rides(spark, small_root)))
    assert "PushedFilters: [IsNotNull(start_lat), IsNotNull(start_lng), IsNotNull(end_lat), IsNotNull(end_lng)" in text


def test_aggregations_prune_columns_and_stay_in_the_jvm(spark, small_root):
    text = plan(stations.station_traffic(rides(spark, small_root)))
    assert "ReadSchema: struct<start_station_name:string,end_station_name:string" in text
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in text


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _reaches_scan_without_aggregate(node):
    name = node.nodeName()
    if "Aggregate" in name or "Limit" in name or name == "TakeOrderedAndProject":
        return False
    if name.startswith("Scan"):
        return True
    return any(_reaches_scan_without_aggregate(c) for c in _children(node))


def _raw_windows(node, found):
    if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
        if any(_reaches_scan_without_aggregate(c) for c in _children(node)):
            found.append(node.toString()[:120])
    for c in _children(node):
        _raw_windows(c, found)
    return found


def test_no_unpartitioned_window_reads_raw_rows(spark, small_root):
    from ridelens.__main__ import jobs

    for name, job in sorted(jobs().items()):
        if name == "stream_daily_trip_counts":
            continue
        physical = job(spark, small_root)._jdf.queryExecution().sparkPlan()
        assert _raw_windows(physical, []) == [], name


def test_dashboard_date_range_reaches_the_scan(spark, small_root):
    from ridelens.operators.kpis import apply_dashboard_filters

    enriched = demand.enrich_with_weather(rides(spark, small_root), daily_weather(spark, small_root))
    text = plan(apply_dashboard_filters(enriched, date_from="2022-03-01", date_to="2022-03-31"))
    pushed = text[text.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(started_at,2022-03-01T00:00)" in pushed
    assert "LessThan(started_at," in pushed


def test_only_archive_and_series_jobs_use_python_workers(spark, small_root):
    from ridelens.__main__ import jobs

    python_jobs = {"archive_members", "archive_rejects", "ingest_trip_archives", "demand_breaks", "station_usage_types"}
    skip = {"stream_daily_trip_counts"}
    for name, job in sorted(jobs().items()):
        if name in skip:
            continue
        text = plan(job(spark, small_root))
        uses_python = any(node in text for node in ("InArrow", "InPandas", "ArrowEvalPython", "BatchEvalPython"))
        assert uses_python == (name in python_jobs), name


def test_trip_aggregations_combine_before_the_shuffle(spark, small_root):
    from ridelens.operators import flows

    trips = rides(spark, small_root)
    for df in (
        stations.station_traffic(trips),
        flows.segment_flows(trips),
        demand.daily_trip_counts(trips),
        demand.hourly_profile(trips),
        demand.demand_cube(trips),
    ):
        text = plan(df)
        assert "partial_count" in text or "partial_sum" in text
        assert text.index("Exchange") < text.rindex("HashAggregate")
