WITH deliveries AS (
  SELECT start_station_name AS name, start_station_id AS code, start_lat AS lat, start_lng AS lon FROM rides
  UNION ALL SELECT end_station_name, end_station_id, end_lat, end_lng FROM rides
  UNION ALL SELECT start_station_name, NULL, start_station_latitude, start_station_longitude FROM legacy_rides
  UNION ALL SELECT end_station_name, NULL, end_station_latitude, end_station_longitude FROM legacy_rides
), keyed AS (
  SELECT trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS station_key, * FROM deliveries
), names AS (
  SELECT station_key, name, row_number() OVER (PARTITION BY station_key ORDER BY count(*) DESC, name) AS place
  FROM keyed GROUP BY station_key, name
), codes AS (
  SELECT station_key, code, row_number() OVER (PARTITION BY station_key ORDER BY count(*) DESC, code) AS place
  FROM keyed WHERE code IS NOT NULL GROUP BY station_key, code
), positions AS (
  SELECT station_key, lat, lon, row_number() OVER (PARTITION BY station_key ORDER BY count(*) DESC, lat, lon) AS place
  FROM keyed WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  GROUP BY station_key, lat, lon
), totals AS (
  SELECT station_key, count(*) AS uses, count(DISTINCT name) AS spellings
  FROM keyed WHERE station_key <> '' GROUP BY station_key
)
SELECT t.station_key, n.name, c.code, p.lat, p.lon, t.uses, t.spellings
FROM totals t
JOIN names n ON n.station_key = t.station_key AND n.place = 1
LEFT JOIN codes c ON c.station_key = t.station_key AND c.place = 1
LEFT JOIN positions p ON p.station_key = t.station_key AND p.place = 1
