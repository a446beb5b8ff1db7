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
t AS (
    SELECT *, date_diff('microsecond', started_at, ended_at) / 60000000.0 AS d,
           started_at IS NOT NULL AND ended_at IS NOT NULL AND member_casual IS NOT NULL AS complete
    FROM rides
),
cells AS (
    SELECT CAST(started_at AS DATE) AS date, CAST(hour(started_at) AS INTEGER) AS hour,
           member_casual, start_station_name, count(*) AS rides,
           sum(d) FILTER (WHERE complete AND d > 1 AND d <= 120) AS duration_sum,
           count(*) FILTER (WHERE complete AND d > 1 AND d <= 120) AS duration_trips
    FROM t GROUP BY ALL
)
SELECT c.date, c.hour, c.member_casual, c.start_station_name, c.rides, c.duration_sum, c.duration_trips, w.avgTemp
FROM cells AS c LEFT JOIN weather AS w USING (date)
