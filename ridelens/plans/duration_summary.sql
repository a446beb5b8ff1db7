WITH dur AS (
    SELECT *, date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_min
    FROM rides
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND member_casual IS NOT NULL
),
kept AS (SELECT * FROM dur WHERE duration_min > 1 AND duration_min <= 120)
SELECT member_casual, count(*) AS trips, avg(duration_min) AS mean,
       quantile_cont(duration_min, 0.25) AS p25, quantile_cont(duration_min, 0.5) AS median,
       quantile_cont(duration_min, 0.75) AS p75
FROM kept GROUP BY member_casual
