WITH dur AS (
    SELECT *, date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_min
    FROM rides
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND member_casual IS NOT NULL
),
kept AS (SELECT * FROM dur WHERE duration_min > 1 AND duration_min <= 120),
quarts AS (
    SELECT member_casual,
           quantile_cont(duration_min, 0.25) AS p25,
           quantile_cont(duration_min, 0.5) AS median,
           quantile_cont(duration_min, 0.75) AS p75
    FROM kept GROUP BY member_casual
),
fences AS (
    SELECT *, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
    FROM quarts
)
SELECT f.member_casual, f.p25, f.median, f.p75, f.iqr, f.lower_fence, f.upper_fence,
       least(min(k.duration_min) FILTER (WHERE k.duration_min >= f.lower_fence), f.p25) AS whisker_low,
       greatest(max(k.duration_min) FILTER (WHERE k.duration_min <= f.upper_fence), f.p75) AS whisker_high,
       count(*) FILTER (WHERE k.duration_min < f.lower_fence OR k.duration_min > f.upper_fence) AS outliers
FROM fences AS f JOIN kept AS k USING (member_casual)
GROUP BY f.member_casual, f.p25, f.median, f.p75, f.iqr, f.lower_fence, f.upper_fence
