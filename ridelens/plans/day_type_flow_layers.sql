WITH clean AS (
    SELECT * FROM rides
    WHERE start_lat IS NOT NULL AND NOT isnan(start_lat)
      AND start_lng IS NOT NULL AND NOT isnan(start_lng)
      AND end_lat IS NOT NULL AND NOT isnan(end_lat)
      AND end_lng IS NOT NULL AND NOT isnan(end_lng)
),
named AS (
    SELECT * FROM clean WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
),
segment_rows AS (
    SELECT 'All' AS segment, * FROM named
    UNION ALL
    SELECT CASE WHEN isodow(started_at) >= 6 THEN 'Weekend' ELSE 'Weekday' END, * FROM named
),
flows AS (SELECT segment, start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, count(*) AS trip_count FROM segment_rows GROUP BY ALL),
segs AS (SELECT * FROM (VALUES ('All'), ('Weekday'), ('Weekend')) AS v(segment)),
stats AS (
    SELECT segment, quantile_cont(trip_count, [0.8, 0.9, 0.95, 0.98]) AS qv, max(trip_count) AS mx
    FROM flows GROUP BY segment
),
cuts AS (
    SELECT s.segment, CAST(greatest(floor(u.q + 1e-9), 1) AS BIGINT) AS threshold
    FROM segs AS s JOIN stats AS st USING (segment), unnest(st.qv) AS u(q)
    UNION SELECT segment, CAST(mx AS BIGINT) FROM stats JOIN segs USING (segment)
    UNION SELECT segment, 1 FROM segs WHERE segment NOT IN (SELECT segment FROM stats)
),
layers AS (
    SELECT f.segment, c.threshold, f.start_station_name, f.start_lat, f.start_lng, f.end_station_name, f.end_lat, f.end_lng, f.trip_count
    FROM flows AS f JOIN cuts AS c ON f.segment = c.segment AND f.trip_count >= c.threshold
),
top AS (
    SELECT * FROM (
        SELECT segment, threshold,
               CAST(row_number() OVER (PARTITION BY segment, threshold
                    ORDER BY trip_count DESC, start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng) AS INTEGER) AS rank,
               start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, trip_count
        FROM layers
    ) WHERE rank <= 2000
)
SELECT * FROM top
