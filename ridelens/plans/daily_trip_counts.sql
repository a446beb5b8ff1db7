WITH counts AS (
    SELECT CAST(started_at AS DATE) AS date, count(*) AS trip_count
    FROM rides WHERE started_at IS NOT NULL GROUP BY 1
)
SELECT date, trip_count FROM counts
