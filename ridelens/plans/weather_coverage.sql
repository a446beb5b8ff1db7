WITH obs AS (
    SELECT r.response_id, r.requested_at,
           u.res.station AS station, u.res.datatype AS datatype,
           TRY_CAST(substr(u.res.date, 1, 10) AS DATE) AS date,
           u.res.attributes AS attributes, CAST(u.res.value AS DOUBLE) AS value
    FROM weather_responses AS r,
         unnest(from_json(r.body, '{"results": [{"date": "VARCHAR", "datatype": "VARCHAR", "station": "VARCHAR", "attributes": "VARCHAR", "value": "DOUBLE"}]}').results) AS u(res)
    WHERE r.http_status = 200
)
SELECT station, datatype, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
       365 - count(DISTINCT date) FILTER (WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31') AS missing_days
FROM obs GROUP BY station, datatype
