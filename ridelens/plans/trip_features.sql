SELECT ride_id, CAST(started_at AS DATE) AS date, CAST(hour(started_at) AS INTEGER) AS hour,
       COALESCE(isodow(started_at) >= 6, false) AS is_weekend,
       date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_min
FROM rides
