SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name AS station, count(*) AS trips
FROM rides WHERE start_station_name IS NOT NULL GROUP BY start_station_name
ORDER BY trips DESC, station LIMIT 20
