SELECT * FROM rides
QUALIFY row_number() OVER (
  PARTITION BY ride_id
  ORDER BY left(source_file, 6) DESC NULLS LAST, ended_at DESC NULLS LAST, rideable_type DESC NULLS LAST,
    started_at DESC NULLS LAST, start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST,
    end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST,
    start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
    member_casual DESC NULLS LAST, source_file DESC NULLS LAST
) = 1
