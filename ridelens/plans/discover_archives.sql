SELECT path, name FROM (
    SELECT path, regexp_extract(path, '[^/]*$') AS name FROM trip_archives
)
WHERE suffix(name, '.zip') AND length(name) >= 10 AND regexp_matches(name, '^[0-9]{6}')
  AND contains(lower(name), 'bikeshare-tripdata')
