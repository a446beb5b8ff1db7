WITH sides AS (
    SELECT 'start' AS side, start_station_name AS station FROM rides
    UNION ALL SELECT 'end', end_station_name FROM rides
),
counts AS (SELECT side, station, count(*) AS trips FROM sides WHERE station IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY trips DESC, station) AS INTEGER) AS rank,
           station, trips
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
