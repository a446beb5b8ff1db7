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
)
SELECT date,
       max(value) FILTER (WHERE datatype = 'TMIN') / 10.0 AS TMIN,
       max(value) FILTER (WHERE datatype = 'TMAX') / 10.0 AS TMAX
FROM latest WHERE station = 'GHCND:USW00090001' AND datatype IN ('TMIN', 'TMAX')
GROUP BY date
