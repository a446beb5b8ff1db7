WITH results AS (
  SELECT response_id, requested_at, unnest(from_json(json_extract(body, '$.results'),
    '[{"date":"VARCHAR","datatype":"VARCHAR","station":"VARCHAR","value":"DOUBLE"}]')) AS r
  FROM weather_responses
  WHERE http_status = 200
), latest AS (
  SELECT r.datatype AS datatype, try_cast(left(r.date, 10) AS DATE) AS date,
    arg_max(r.value, (requested_at, response_id)) AS value
  FROM results
  WHERE r.station = 'GHCND:USW00090001' AND try_cast(left(r.date, 10) AS DATE) IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT date,
    max(value) FILTER (datatype = 'PRCP') / 10 AS precipitation_mm,
    max(value) FILTER (datatype = 'SNOW') / 10 AS snow_mm,
    max(value) FILTER (datatype = 'TAVG') / 10 AS tavg,
    max(value) FILTER (datatype = 'TMIN') / 10 AS tmin,
    max(value) FILTER (datatype = 'TMAX') / 10 AS tmax
  FROM latest
  GROUP BY date
), counts AS (
  SELECT CAST(started_at AS DATE) AS date, count(*) AS trip_count
  FROM rides
  WHERE started_at IS NOT NULL
  GROUP BY 1
), scored AS (
  SELECT date, trip_count,
    count(*) OVER w AS earlier, avg(trip_count) OVER w AS mean_7, stddev_samp(trip_count) OVER w AS std_7
  FROM counts
  WINDOW w AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT days.date,
  CASE WHEN isodow(days.date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
  coalesce(trip_count, 0) AS trip_count,
  precipitation_mm,
  snow_mm,
  coalesce(tavg, (tmin + tmax) / 2, tmin, tmax) AS avgTemp,
  CASE WHEN trip_count IS NOT NULL
    THEN coalesce(earlier >= 2 AND std_7 > 0 AND abs(trip_count - mean_7) >= 3 * std_7, false) END AS unusual
FROM days
LEFT JOIN scored ON scored.date = days.date
WHERE precipitation_mm IS NOT NULL OR snow_mm IS NOT NULL
