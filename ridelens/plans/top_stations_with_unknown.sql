WITH named AS (SELECT COALESCE(start_station_name, 'Unknown station') AS station FROM rides)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, station) AS INTEGER) AS rank, station, count(*) AS trips
FROM named GROUP BY station ORDER BY trips DESC, station LIMIT 20
