"""Column expressions used throughout the library.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so they run inside whole-stage code generation.
"""

from ridelens.functions.columns import (
    day_type,
    duration_minutes,
    hour_of_day,
    is_weekend,
    nan_to_null,
    parse_date,
    parse_legacy_time,
    parse_timestamp,
    legacy_time_form,
    row_mean,
    scale_temperature,
    to_number,
    trip_date,
)
from ridelens.functions.labels import (
    flow_label,
    flow_layer_name,
    layer_label,
    path_array,
    station_label,
)

__all__ = [
    "day_type",
    "duration_minutes",
    "flow_label",
    "flow_layer_name",
    "hour_of_day",
    "is_weekend",
    "layer_label",
    "legacy_time_form",
    "nan_to_null",
    "parse_date",
    "parse_legacy_time",
    "parse_timestamp",
    "path_array",
    "row_mean",
    "scale_temperature",
    "station_label",
    "to_number",
    "trip_date",
]
