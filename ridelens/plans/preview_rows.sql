SELECT CAST(row_number() OVER (ORDER BY started_at ASC NULLS LAST, ride_id ASC NULLS LAST,
                                         source_file ASC NULLS LAST, ended_at ASC NULLS LAST) AS INTEGER) AS position,
       ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, source_file
FROM rides
ORDER BY started_at ASC NULLS LAST, ride_id ASC NULLS LAST, source_file ASC NULLS LAST, ended_at ASC NULLS LAST
LIMIT 5
