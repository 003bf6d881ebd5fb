"""Coordinate text: single pixels ``x,y`` and moderator rectangles ``x0,y0,x1,y1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rectangle: four unsigned decimal integers joined by commas.
RECTANGLE_PATTERN = r"^(\d+),(\d+),(\d+),(\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(c: Column, pattern: str, count: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, i).try_cast("int") for i in range(1, count + 1)]


def _all_or_none(parts: list[Column]) -> list[Column]:
    ok = parts[0].isNotNull()
    for p in parts[1:]:
        ok = ok & p.isNotNull()
    return [F.when(ok, p) for p in parts]


# A pixel: two unsigned decimal integers joined by one comma, nothing else.
PIXEL_PATTERN = r"^\d+,\d+\z"


def pixel_parts(coordinate: Column | str) -> list[Column]:
    """x and y of a pixel coordinate; both null unless the text is exactly ``x,y``
    (unsigned decimal integers, one comma) and both fit an int.

    One pattern test and two casts: this runs on every line and is inlined
    wherever x or y is used, so it is kept small.
    """
    c = _col(coordinate)
    ok = c.rlike(PIXEL_PATTERN)
    x0 = F.substring_index(c, ",", 1).try_cast("int")
    y0 = F.substring_index(c, ",", -1).try_cast("int")
    both = ok & x0.isNotNull() & y0.isNotNull()
    return [F.when(both, x0), F.when(both, y0)]


def pixel_x(coordinate: Column | str) -> Column:
    """x of a pixel coordinate; null unless the text is exactly ``x,y`` and both fit an int."""
    return pixel_parts(coordinate)[0]


def pixel_y(coordinate: Column | str) -> Column:
    return pixel_parts(coordinate)[1]


def rectangle_parts(coordinate: Column | str) -> list[Column]:
    """x0, y0, x1, y1 of a rectangle coordinate, all null unless it is exactly four integers."""
    return _all_or_none(_parts(_col(coordinate), RECTANGLE_PATTERN, 4))
