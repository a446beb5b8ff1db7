WITH counts AS (
    SELECT CAST(started_at AS DATE) AS date, count(*) AS trip_count
    FROM rides WHERE started_at IS NOT NULL GROUP BY 1
),
scored AS (
    SELECT date, trip_count,
           count(trip_count) OVER w AS n,
           avg(trip_count) OVER w AS m,
           stddev_samp(trip_count) OVER w AS s
    FROM counts
    WINDOW w AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
z AS (
    SELECT date, trip_count,
           CASE WHEN n >= 2 THEN m END AS mean_7,
           CASE WHEN n >= 2 THEN s END AS std_7
    FROM scored
)
SELECT date, trip_count, mean_7, std_7,
       CASE WHEN std_7 <> 0 THEN (trip_count - mean_7) / std_7 END AS z,
       COALESCE(abs(CASE WHEN std_7 <> 0 THEN (trip_count - mean_7) / std_7 END) >= 3, false) AS unusual
FROM z
