WITH clean AS (
    SELECT * FROM rides
    WHERE start_lat IS NOT NULL AND NOT isnan(start_lat)
      AND start_lng IS NOT NULL AND NOT isnan(start_lng)
      AND end_lat IS NOT NULL AND NOT isnan(end_lat)
      AND end_lng IS NOT NULL AND NOT isnan(end_lng)
),
cells AS (
    SELECT CASE WHEN isodow(started_at) >= 6 THEN 'weekend' ELSE 'weekday' END AS kind,
           CAST(floor(start_lat / CAST(0.005 AS DOUBLE)) AS BIGINT) AS cell_lat,
           CAST(floor(start_lng / CAST(0.005 AS DOUBLE)) AS BIGINT) AS cell_lng
    FROM clean
)
SELECT 'all' AS day_type, cell_lat, cell_lng, count(*) AS starts FROM cells GROUP BY ALL
UNION ALL
SELECT kind, cell_lat, cell_lng, count(*) FROM cells GROUP BY ALL
