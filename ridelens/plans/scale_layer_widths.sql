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
    UNION ALL SELECT 'Member', * FROM named WHERE member_casual = 'member'
    UNION ALL SELECT 'Casual', * FROM named WHERE member_casual = 'casual'
),
flows AS (
    SELECT segment, start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, count(*) AS trip_count FROM segment_rows GROUP BY ALL
),
segs AS (SELECT * FROM (VALUES ('All'), ('Member'), ('Casual')) AS v(segment)),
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
widths AS (
    SELECT c.segment, c.threshold,
           greatest(1.0, 1.5 + 3 * (log10(greatest(c.threshold, 1)) - log10(b.lo))
                         / (log10(b.hi) - log10(b.lo) + 1e-9)) AS width
    FROM cuts AS c JOIN (
        SELECT segment, greatest(min(threshold), 1) AS lo, greatest(max(threshold), 1) AS hi
        FROM cuts GROUP BY segment
    ) AS b USING (segment)
)
SELECT segment, threshold, width FROM widths
