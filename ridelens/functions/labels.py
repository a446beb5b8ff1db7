"""Text labels and line coordinates for map layers and menus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def layer_label(segment, threshold, pairs) -> Column:
    """Menu label of a flow layer, e.g. ``All ≥ 6 trips (1505 pairs)``."""
    return F.format_string("%s ≥ %d trips (%d pairs)", _c(segment), _c(threshold), _c(pairs))


def flow_layer_name(threshold, shown) -> Column:
    """Name of a capped flow layer, e.g. ``Flows ≥ 6 trips (show top 2000)``."""
    return F.format_string("Flows ≥ %d trips (show top %d)", _c(threshold), _c(shown))


def flow_label(start_name, end_name, trips) -> Column:
    """Tooltip of one flow, e.g. ``A → B | trips: 12``."""
    return F.format_string("%s → %s | trips: %d", _c(start_name), _c(end_name), _c(trips))


def station_label(station, traffic) -> Column:
    """Tooltip of one station, e.g. ``A | traffic: 4``."""
    return F.format_string("%s | traffic: %d", _c(station), _c(traffic))


def path_array(start, end) -> Column:
    """A drawable line: ``[start, end, NULL]``; the NULL breaks the line."""
    return F.array(_c(start).cast("double"), _c(end).cast("double"), F.lit(None).cast("double"))
