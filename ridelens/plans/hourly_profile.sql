SELECT member_casual, COALESCE(isodow(started_at) >= 6, false) AS is_weekend,
       CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS rides
FROM rides WHERE started_at IS NOT NULL AND member_casual IS NOT NULL
GROUP BY ALL
