WITH legacy_text AS (
    SELECT *, 'starttime' AS field, starttime AS text FROM legacy_rides
    UNION ALL
    SELECT *, 'stoptime', stoptime FROM legacy_rides
),
shaped AS (
    SELECT *, CASE
        WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN 'iso'
        WHEN regexp_matches(text, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$') THEN 'us_seconds'
        WHEN regexp_matches(text, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN 'us_minutes' END AS shape
    FROM legacy_text
),
parts AS (
    SELECT *,
        CASE shape WHEN 'iso' THEN CAST(substr(text, 1, 4) AS INTEGER)
                   ELSE CAST(regexp_extract(text, '^(\d+)/(\d+)/(\d+)', 3) AS INTEGER) END AS y,
        CASE shape WHEN 'iso' THEN CAST(substr(text, 6, 2) AS INTEGER)
                   ELSE CAST(regexp_extract(text, '^(\d+)/(\d+)/(\d+)', 1) AS INTEGER) END AS mo,
        CASE shape WHEN 'iso' THEN CAST(substr(text, 9, 2) AS INTEGER)
                   ELSE CAST(regexp_extract(text, '^(\d+)/(\d+)/(\d+)', 2) AS INTEGER) END AS dd,
        CAST(regexp_extract(text, ' (\d+):(\d+)', 1) AS INTEGER) AS hh,
        CAST(regexp_extract(text, ' (\d+):(\d+)', 2) AS INTEGER) AS mi,
        CASE WHEN shape = 'us_minutes' THEN 0.0
             ELSE CAST(regexp_extract(text, ' \d+:\d+:(\d+(\.\d+)?)$', 1) AS DOUBLE) END AS ss
    FROM shaped WHERE shape IS NOT NULL
),
parsed AS (
    SELECT *,
        CASE WHEN hh < 24 AND mi < 60 AND ss < 60
              AND TRY_CAST(printf('%04d-%02d-%02d', y, mo, dd) AS DATE) IS NOT NULL
              AND month(TRY_CAST(printf('%04d-%02d-%02d', y, mo, dd) AS DATE)) = mo
        THEN make_timestamp(y, mo, dd, hh, mi, ss) END AS ts
    FROM parts
)
SELECT field, form, count(*) AS values
FROM (
    SELECT field, CASE WHEN ts IS NOT NULL THEN shape ELSE 'bad' END AS form FROM parsed
    UNION ALL
    SELECT field, 'bad' FROM shaped WHERE shape IS NULL
) GROUP BY ALL
