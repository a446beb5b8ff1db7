WITH clean AS (
    SELECT * FROM rides
    WHERE start_lat IS NOT NULL AND NOT isnan(start_lat)
      AND start_lng IS NOT NULL AND NOT isnan(start_lng)
      AND end_lat IS NOT NULL AND NOT isnan(end_lat)
      AND end_lng IS NOT NULL AND NOT isnan(end_lng)
),
named AS (
    SELECT * FROM clean WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
)
SELECT start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, count(*) AS trip_count,
       [start_lat, end_lat, NULL::DOUBLE] AS lat_path, [start_lng, end_lng, NULL::DOUBLE] AS lng_path
FROM named GROUP BY ALL
