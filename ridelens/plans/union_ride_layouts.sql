WITH legacy AS (
    SELECT *, CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN CASE WHEN CAST(substr(starttime, 18, 2) AS INTEGER) < 60 THEN TRY_CAST(starttime AS TIMESTAMP) END
          WHEN regexp_matches(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$') THEN CASE WHEN CAST(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS INTEGER) < 60 THEN TRY_CAST(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 3) || '-' || lpad(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 1), 2, '0') || '-' || lpad(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 2), 2, '0') || ' ' || lpad(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 4), 2, '0') || ':' || regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 5) || ':' || regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS TIMESTAMP) END
          WHEN regexp_matches(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$') THEN CASE WHEN CAST('00' AS INTEGER) < 60 THEN TRY_CAST(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 3) || '-' || lpad(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 1), 2, '0') || '-' || lpad(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 2), 2, '0') || ' ' || lpad(regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 4), 2, '0') || ':' || regexp_extract(starttime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 5) || ':' || '00' AS TIMESTAMP) END END AS s_ts,
              CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN CASE WHEN CAST(substr(stoptime, 18, 2) AS INTEGER) < 60 THEN TRY_CAST(stoptime AS TIMESTAMP) END
          WHEN regexp_matches(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$') THEN CASE WHEN CAST(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS INTEGER) < 60 THEN TRY_CAST(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 3) || '-' || lpad(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 1), 2, '0') || '-' || lpad(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 2), 2, '0') || ' ' || lpad(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 4), 2, '0') || ':' || regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 5) || ':' || regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS TIMESTAMP) END
          WHEN regexp_matches(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$') THEN CASE WHEN CAST('00' AS INTEGER) < 60 THEN TRY_CAST(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 3) || '-' || lpad(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 1), 2, '0') || '-' || lpad(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 2), 2, '0') || ' ' || lpad(regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 4), 2, '0') || ':' || regexp_extract(stoptime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 5) || ':' || '00' AS TIMESTAMP) END END AS e_ts
    FROM legacy_rides
)
SELECT 'current' AS layout, ride_id, rideable_type, started_at, ended_at, CAST(started_at AS DATE) AS date,
       start_station_name, start_station_id, end_station_name, end_station_id,
       start_lat, start_lng, end_lat, end_lng, member_casual, CAST(NULL AS VARCHAR) AS usertype
FROM rides
UNION ALL
SELECT 'legacy', NULL, NULL, s_ts, e_ts, CAST(s_ts AS DATE),
       start_station_name, CAST(start_station_id AS VARCHAR), end_station_name, CAST(end_station_id AS VARCHAR),
       start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude, NULL, usertype
FROM legacy
