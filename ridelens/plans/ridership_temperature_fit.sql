WITH obs AS (
    SELECT r.response_id, r.requested_at,
           u.res.station AS station, u.res.datatype AS datatype,
           TRY_CAST(substr(u.res.date, 1, 10) AS DATE) AS date,
           u.res.attributes AS attributes, CAST(u.res.value AS DOUBLE) AS value
    FROM weather_responses AS r,
         unnest(from_json(r.body, '{"results": [{"date": "VARCHAR", "datatype": "VARCHAR", "station": "VARCHAR", "attributes": "VARCHAR", "value": "DOUBLE"}]}').results) AS u(res)
    WHERE r.http_status = 200
),
latest AS (
    SELECT station, datatype, date, value FROM (
        SELECT station, datatype, date, value,
               row_number() OVER (PARTITION BY station, datatype, date
                                  ORDER BY requested_at DESC, response_id DESC, value DESC) AS rn
        FROM obs WHERE date IS NOT NULL
    ) WHERE rn = 1
),
day AS (
    SELECT date,
           max(value) FILTER (WHERE datatype = 'TAVG') / 10.0 AS tavg,
           max(value) FILTER (WHERE datatype = 'TMIN') / 10.0 AS tmin,
           max(value) FILTER (WHERE datatype = 'TMAX') / 10.0 AS tmax
    FROM latest
    WHERE station = 'GHCND:USW00090001' AND datatype IN ('TAVG', 'TMIN', 'TMAX')
    GROUP BY date
),
weather AS (
    SELECT date,
           COALESCE(tavg, CASE WHEN tmin IS NULL THEN tmax WHEN tmax IS NULL THEN tmin
                               ELSE (tmin + tmax) / 2 END) AS avgTemp
    FROM day
),
counts AS (
    SELECT CAST(started_at AS DATE) AS date, count(*) AS trip_count
    FROM rides WHERE started_at IS NOT NULL GROUP BY 1
),
trend AS (
    SELECT c.date, c.trip_count, w.avgTemp,
           avg(c.trip_count) OVER (ORDER BY c.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trip_count_7d,
           avg(w.avgTemp) OVER (ORDER BY c.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avgTemp_7d
    FROM counts AS c LEFT JOIN weather AS w USING (date)
),
rows AS (
    SELECT *, CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM trend WHERE avgTemp IS NOT NULL
),
stats AS (
    SELECT day_type, count(*) AS days,
           covar_samp(trip_count, avgTemp) AS cxy, var_samp(avgTemp) AS vx, var_samp(trip_count) AS vy,
           avg(avgTemp) AS mx, avg(trip_count) AS my
    FROM rows GROUP BY day_type
)
SELECT day_type, days,
       CASE WHEN days >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN days >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN days >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation
FROM stats
