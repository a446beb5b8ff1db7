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
)
SELECT side, station, lat, lon, count(*) AS trips FROM points WHERE station IS NOT NULL GROUP BY ALL
