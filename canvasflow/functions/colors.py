"""Colour text: decoding ``#RRGGBB`` and chart styling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_COLOR_PATTERN = r"^#[0-9A-Fa-f]{6}\z"
# White is hard to see on a white chart, so its series is drawn in this colour with a star.
WHITE = "#FFFFFF"
WHITE_DISPLAY = "#F8CFC8"
WHITE_MARKER = "*"
DEFAULT_MARKER = "o"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_to_rgb(color: Column | str) -> list[Column]:
    """Red, green and blue in [0, 1]; all null unless the text is ``#`` and six hex digits."""
    c = _col(color)
    ok = c.rlike(HEX_COLOR_PATTERN)
    return [
        F.when(ok, F.conv(c.substr(start, 2), 16, 10).cast("int") / F.lit(255.0))
        for start in (2, 4, 6)
    ]


def display_color(color: Column | str) -> Column:
    c = _col(color)
    return F.when(c == F.lit(WHITE), F.lit(WHITE_DISPLAY)).otherwise(c)


def series_marker(color: Column | str) -> Column:
    c = _col(color)
    return F.when(c == F.lit(WHITE), F.lit(WHITE_MARKER)).otherwise(F.lit(DEFAULT_MARKER))
