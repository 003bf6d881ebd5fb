"""From the raw log to the canonical placement frame.

``with_time`` and ``with_pixel`` add derived columns lazily; Catalyst prunes
the ones a query never reads, and filters on them are evaluated right after
the scan.  ``typed_placements`` is the stored (ingested) shape of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvasflow.functions.coords import pixel_x, pixel_y
from canvasflow.functions.time import parse_placement_time, utc_date, utc_day, utc_hour


def with_time(raw: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Adds ``ts`` (parsed instant, null if invalid), UTC ``date``, ``day`` and ``hour``.

    A frame that already carries ``ts`` (the ingested table) keeps it: parse
    once at ingest, then every query reads the typed column.
    """
    base = raw if "ts" in raw.columns else raw.withColumn("ts", parse_placement_time(text_col))
    return (
        base
        .withColumn("date", utc_date("ts"))
        .withColumn("day", utc_day("ts"))
        .withColumn("hour", utc_hour("ts"))
    )


def with_pixel(raw: DataFrame, coord_col: str = "coordinate") -> DataFrame:
    """Adds ``x`` and ``y`` (both null unless the coordinate is a strict ``x,y``); kept if present."""
    if "x" in raw.columns and "y" in raw.columns:
        return raw
    return raw.withColumn("x", pixel_x(coord_col)).withColumn("y", pixel_y(coord_col))


def prepared(raw: DataFrame) -> DataFrame:
    """Raw log plus every derived column (``ts``, ``date``, ``day``, ``hour``, ``x``, ``y``)."""
    return with_pixel(with_time(raw))


def timed(raw: DataFrame) -> DataFrame:
    """Lines with a valid time."""
    return with_time(raw).where(F.col("ts").isNotNull())


def painted(raw: DataFrame) -> DataFrame:
    """Lines that paint a pixel: valid time, non-null colour and a strict ``x,y`` pixel."""
    return (
        prepared(raw)
        .where(F.col("ts").isNotNull() & F.col("pixel_color").isNotNull()
               & F.col("x").isNotNull())
    )


def typed_placements(raw: DataFrame) -> DataFrame:
    """The ingested shape: ts, the three text fields unchanged, x, y and the UTC date."""
    df = prepared(raw)
    return df.select("ts", "user_id", "pixel_color", "coordinate", "x", "y", "date")
