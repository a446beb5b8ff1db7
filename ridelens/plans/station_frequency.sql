SELECT start_station_name AS station, count(*) AS trips
FROM rides WHERE start_station_name IS NOT NULL GROUP BY 1
