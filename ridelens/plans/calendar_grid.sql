WITH counts AS (
    SELECT CAST(started_at AS DATE) AS date, count(*) AS trip_count
    FROM rides WHERE started_at IS NOT NULL GROUP BY 1
),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM counts),
days AS (
    SELECT CAST(g.d AS DATE) AS date
    FROM bounds, generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT days.date, CAST(year(days.date) AS INTEGER) AS year, CAST(month(days.date) AS INTEGER) AS month,
       CAST(weekofyear(days.date) AS INTEGER) AS iso_week, CAST(isodow(days.date) AS INTEGER) AS weekday,
       COALESCE(c.trip_count, 0) AS rides
FROM days LEFT JOIN counts AS c USING (date)
