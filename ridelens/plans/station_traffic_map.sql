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
stations AS (
    SELECT station, lat, lon,
           count(*) FILTER (WHERE side = 'start') AS starts,
           count(*) FILTER (WHERE side = 'end') AS ends,
           count(*) AS traffic
    FROM points WHERE station IS NOT NULL GROUP BY ALL
),
bounds AS (SELECT min(traffic) AS lo, max(traffic) AS hi FROM stations)
SELECT s.station, s.lat, s.lon, s.starts, s.ends, s.traffic,
       3 + 9 * sqrt((s.traffic - b.lo) / ((CASE WHEN b.hi = b.lo THEN 1 ELSE b.hi - b.lo END) + 1e-9)) AS size,
       s.station || ' | traffic: ' || s.traffic AS label
FROM stations AS s, bounds AS b
