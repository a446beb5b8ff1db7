WITH latest AS (
  SELECT * FROM rides
  QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY left(source_file, 6) DESC NULLS LAST, ended_at DESC NULLS LAST, rideable_type DESC NULLS LAST,
      started_at DESC NULLS LAST, start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST,
      end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST,
      start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
      member_casual DESC NULLS LAST, source_file DESC NULLS LAST
  ) = 1
), events AS (
  SELECT start_station_name AS name, started_at AS moment, 1 AS departure, 0 AS arrival FROM latest
  UNION ALL SELECT end_station_name, ended_at, 0, 1 FROM latest
), keyed AS (
  SELECT trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS station_key,
    CAST(moment AS DATE) AS date, moment, departure, arrival
  FROM events WHERE moment IS NOT NULL
), balances AS (
  SELECT *, sum(arrival - departure) OVER (
    PARTITION BY station_key, date ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
  ) AS balance
  FROM keyed WHERE station_key <> ''
), days AS (
  SELECT station_key, date, sum(departure) AS departures, sum(arrival) AS arrivals, min(balance) AS low,
    max(balance) AS high, arg_min(moment, struct_pack(balance := balance, moment := moment)) AS lowest
  FROM balances GROUP BY station_key, date
)
SELECT station_key, date, departures, arrivals, greatest(-low, 0) AS bikes_needed, greatest(high, 0) AS docks_needed,
  CASE WHEN low < 0 THEN lowest END AS low_at
FROM days
