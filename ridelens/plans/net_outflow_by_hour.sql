WITH clean AS (
    SELECT * FROM rides
    WHERE start_lat IS NOT NULL AND NOT isnan(start_lat)
      AND start_lng IS NOT NULL AND NOT isnan(start_lng)
      AND end_lat IS NOT NULL AND NOT isnan(end_lat)
      AND end_lng IS NOT NULL AND NOT isnan(end_lng)
),
sides AS (
    SELECT 'start' AS side, start_station_name AS station, start_lat AS lat, start_lng AS lon,
           CAST(hour(started_at) AS INTEGER) AS hour FROM clean
    UNION ALL
    SELECT 'end', end_station_name, end_lat, end_lng, CAST(hour(ended_at) AS INTEGER) FROM clean
)
SELECT station, lat, lon, hour,
       count(*) FILTER (WHERE side = 'start') AS starts,
       count(*) FILTER (WHERE side = 'end') AS ends,
       count(*) FILTER (WHERE side = 'start') - count(*) FILTER (WHERE side = 'end') AS net
FROM sides WHERE station IS NOT NULL AND hour IS NOT NULL
GROUP BY station, lat, lon, hour
