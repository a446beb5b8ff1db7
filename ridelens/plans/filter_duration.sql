WITH dur AS (
    SELECT *, date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_min
    FROM rides
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND member_casual IS NOT NULL
),
kept AS (SELECT * FROM dur WHERE duration_min > 1 AND duration_min <= 120)
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, source_file, duration_min FROM kept
