WITH clean AS (
    SELECT * FROM rides
    WHERE start_lat IS NOT NULL AND NOT isnan(start_lat)
      AND start_lng IS NOT NULL AND NOT isnan(start_lng)
      AND end_lat IS NOT NULL AND NOT isnan(end_lat)
      AND end_lng IS NOT NULL AND NOT isnan(end_lng)
),
points AS (
    SELECT 'start' AS side, start_station_name AS station, start_lat AS lat, start_lng AS lon, member_casual FROM clean
    UNION ALL
    SELECT 'end', end_station_name, end_lat, end_lng, member_casual FROM clean
),
seg_points AS (
    SELECT 'All' AS segment, * FROM points
    UNION ALL SELECT 'Member', * FROM points WHERE member_casual = 'member'
    UNION ALL SELECT 'Casual', * FROM points WHERE member_casual = 'casual'
),
stations AS (
    SELECT segment, station, lat, lon,
           count(*) FILTER (WHERE side = 'start') AS starts,
           count(*) FILTER (WHERE side = 'end') AS ends,
           count(*) AS traffic
    FROM seg_points WHERE station IS NOT NULL GROUP BY ALL
),
bounds AS (SELECT segment, min(traffic) AS lo, max(traffic) AS hi FROM stations GROUP BY segment)
SELECT s.segment, s.station, s.lat, s.lon, s.starts, s.ends, s.traffic,
       6 + 10 * sqrt((s.traffic - b.lo) / (b.hi - b.lo + 1e-9)) AS size
FROM stations AS s JOIN bounds AS b USING (segment)
