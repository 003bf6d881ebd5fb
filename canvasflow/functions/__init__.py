"""Column expressions shared by every query: time, coordinates, colours, report lines."""

from canvasflow.functions.colors import display_color, hex_to_rgb, series_marker
from canvasflow.functions.coords import pixel_x, pixel_y, rectangle_parts
from canvasflow.functions.report import report_line
from canvasflow.functions.time import (
    date_label,
    floor_to_seconds,
    hour_start,
    parse_placement_time,
    utc_date,
    utc_day,
    utc_hour,
)

__all__ = [
    "parse_placement_time", "utc_date", "utc_hour", "utc_day", "hour_start",
    "floor_to_seconds", "date_label", "pixel_x", "pixel_y", "rectangle_parts",
    "hex_to_rgb", "display_color", "series_marker", "report_line",
]
