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
)
SELECT segment, start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, trip_count FROM flows WHERE trip_count >= 2
