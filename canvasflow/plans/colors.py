"""Colour views: per-day frequency, hourly shares, palette usage and RGB decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.functions.colors import hex_to_rgb
from canvasflow.operators.prepare import timed, with_time
from canvasflow.operators.ranking import count_by
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS
from canvasflow.sources.tables import read_palette, read_placements

TIMED = f"(SELECT * FROM ({PREPARED_PLACEMENTS}) AS p WHERE ts IS NOT NULL)"


def color_frequency_per_day(placements: DataFrame) -> DataFrame:
    """Lines per (UTC date, exact colour) over lines with a valid time; null colours form a row."""
    return count_by(timed(placements), ["date", "pixel_color"])


COLOR_FREQUENCY_PER_DAY_SQL = f"SELECT date, pixel_color, count(*) AS count FROM {TIMED} AS t GROUP BY date, pixel_color"


def color_share_per_hour(placements: DataFrame) -> DataFrame:
    """Each colour's share of the timed, coloured lines of its UTC hour (shares sum to 1).

    The share divides by a window sum over the already aggregated rows of the
    hour (a few dozen per hour), not over raw lines.
    """
    counts = count_by(timed(placements).where(F.col("pixel_color").isNotNull()),
                      ["date", "hour", "pixel_color"], "placements")
    total = F.sum("placements").over(Window.partitionBy("date", "hour"))
    return counts.withColumn("share", (F.col("placements") / total).cast("double"))


COLOR_SHARE_PER_HOUR_SQL = f"""SELECT date, hour, pixel_color, placements,
       placements / sum(placements) OVER (PARTITION BY date, hour) AS share
FROM (SELECT date, hour, pixel_color, count(*) AS placements FROM {TIMED} AS t
      WHERE pixel_color IS NOT NULL GROUP BY 1, 2, 3) AS c"""


def palette_usage(placements: DataFrame, palette: DataFrame) -> DataFrame:
    """Every palette colour with its name, lines using it exactly (0 if none) and first valid use.

    The log is reduced to one row per colour text before it meets the palette,
    so the join sees a few dozen rows on each side whatever the log's size.
    """
    per_color = with_time(placements).groupBy("pixel_color").agg(
        F.count(F.lit(1)).alias("placements"), F.min("ts").alias("first_used"))
    return palette.join(per_color, "pixel_color", "left").select(
        "pixel_color", "color_name", F.col("available_from").cast("timestamp").alias("available_from"),
        F.coalesce("placements", F.lit(0)).cast("long").alias("placements"), "first_used")


PALETTE_USAGE_SQL = f"""SELECT pal.pixel_color, pal.color_name, timezone('UTC', pal.available_from) AS available_from,
       CAST(coalesce(u.placements, 0) AS BIGINT) AS placements, u.first_used
FROM palette AS pal LEFT JOIN (SELECT pixel_color, count(*) AS placements, min(ts) AS first_used
                               FROM ({PREPARED_PLACEMENTS}) AS p GROUP BY pixel_color) AS u
ON pal.pixel_color = u.pixel_color"""


def color_rgb_values(placements: DataFrame) -> DataFrame:
    """Every distinct non-null colour text with its red, green, blue fractions and line count."""
    counts = count_by(placements.where(F.col("pixel_color").isNotNull()), ["pixel_color"], "placements")
    r, g, b = hex_to_rgb("pixel_color")
    return counts.select("pixel_color", r.alias("r"), g.alias("g"), b.alias("b"), "placements")


COLOR_RGB_VALUES_SQL = """SELECT pixel_color,
  CASE WHEN regexp_full_match(pixel_color, '#[0-9A-Fa-f]{6}') THEN CAST(('0x' || substr(pixel_color, 2, 2))::INTEGER AS DOUBLE) / 255 END AS r,
  CASE WHEN regexp_full_match(pixel_color, '#[0-9A-Fa-f]{6}') THEN CAST(('0x' || substr(pixel_color, 4, 2))::INTEGER AS DOUBLE) / 255 END AS g,
  CASE WHEN regexp_full_match(pixel_color, '#[0-9A-Fa-f]{6}') THEN CAST(('0x' || substr(pixel_color, 6, 2))::INTEGER AS DOUBLE) / 255 END AS b,
  count(*) AS placements
FROM placements WHERE pixel_color IS NOT NULL GROUP BY pixel_color"""


def run_color_frequency_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return color_frequency_per_day(read_placements(spark, folder))


def run_color_share_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return color_share_per_hour(read_placements(spark, folder))


def run_palette_usage(spark: SparkSession, folder: str) -> DataFrame:
    return palette_usage(read_placements(spark, folder), read_palette(spark, folder))


def run_color_rgb_values(spark: SparkSession, folder: str) -> DataFrame:
    return color_rgb_values(read_placements(spark, folder))
