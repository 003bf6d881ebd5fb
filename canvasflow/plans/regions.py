"""Community drawings: participation, colour make-up, hourly activity and top painters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.operators.ordered import DETECT, find_heavy_keys, with_previous
from canvasflow.operators.prepare import prepared
from canvasflow.operators.ranking import count_by, top_k_per_group, value_at_share
from canvasflow.operators.regions import lines_in_regions
from canvasflow.plans.canvas import CHANGES_SQL, PIXEL_KEYS, PIXEL_LINE_ORDER, pixel_keys, with_changes
from canvasflow.plans.sqlparts import PIXEL_ORDER, PREPARED_PLACEMENTS
from canvasflow.session import ensure_checkpoint_dir
from canvasflow.sources.tables import read_placements, read_regions


def _pixel_lines(placements: DataFrame) -> DataFrame:
    return prepared(placements).where(F.col("x").isNotNull())


def region_participation(placements: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region (even empty): lines inside its rectangle and distinct non-null users among them."""
    inside = lines_in_regions(_pixel_lines(placements).select("x", "y", "user_id"), regions)
    per_region = inside.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("user_id").alias("users"))
    return regions.select("region_id", "region").join(per_region, "region_id", "left").select(
        "region_id", "region", F.coalesce("placements", F.lit(0)).cast("long").alias("placements"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))


_INSIDE = f"""(SELECT r.region_id, r.region, p.* FROM ({PREPARED_PLACEMENTS}) AS p JOIN regions AS r
  ON p.x BETWEEN least(r.x0, r.x1) AND greatest(r.x0, r.x1) AND p.y BETWEEN least(r.y0, r.y1) AND greatest(r.y0, r.y1)
  WHERE p.x IS NOT NULL)"""

REGION_PARTICIPATION_SQL = f"""SELECT r.region_id, r.region, CAST(count(i.region_id) AS BIGINT) AS placements,
       CAST(count(DISTINCT i.user_id) AS BIGINT) AS users
FROM regions AS r LEFT JOIN {_INSIDE} AS i ON r.region_id = i.region_id GROUP BY r.region_id, r.region"""


def region_color_composition(placements: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and exact colour: lines and their share of the region's coloured lines."""
    lines = _pixel_lines(placements).where(F.col("pixel_color").isNotNull()).select("x", "y", "pixel_color")
    counts = count_by(lines_in_regions(lines, regions), ["region_id", "pixel_color"], "placements")
    total = F.sum("placements").over(Window.partitionBy("region_id"))
    return counts.withColumn("share", (F.col("placements") / total).cast("double"))


REGION_COLOR_COMPOSITION_SQL = f"""SELECT region_id, pixel_color, count(*) AS placements,
       count(*) / sum(count(*)) OVER (PARTITION BY region_id) AS share
FROM {_INSIDE} AS i WHERE pixel_color IS NOT NULL GROUP BY region_id, pixel_color"""


def region_hourly_activity(placements: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines and distinct users per region and UTC hour, over lines with a valid time."""
    lines = _pixel_lines(placements).where(F.col("ts").isNotNull()).select("x", "y", "user_id", "date", "hour")
    return lines_in_regions(lines, regions).groupBy("region_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("user_id").alias("users"))


REGION_HOURLY_ACTIVITY_SQL = f"""SELECT region_id, date, hour, count(*) AS placements, count(DISTINCT user_id) AS users
FROM {_INSIDE} AS i WHERE ts IS NOT NULL GROUP BY region_id, date, hour"""


def region_top_users(placements: DataFrame, regions: DataFrame, k: int = 3) -> DataFrame:
    """Per region, the ``k`` users with most lines inside it (ties by user id; cut through ties)."""
    lines = _pixel_lines(placements).where(F.col("user_id").isNotNull()).select("x", "y", "user_id")
    counts = count_by(lines_in_regions(lines, regions), ["region_id", "user_id"], "placements")
    top = top_k_per_group(counts, ["region_id"], [F.col("placements").desc(), F.col("user_id").asc()], k)
    return top.select("region_id", "position", "user_id", "placements")


REGION_TOP_USERS_SQL = f"""SELECT region_id, position, user_id, placements FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region_id ORDER BY placements DESC, user_id) AS INTEGER) AS position
  FROM (SELECT region_id, user_id, count(*) AS placements FROM {_INSIDE} AS i
        WHERE user_id IS NOT NULL GROUP BY 1, 2) AS c) AS r WHERE position <= 3"""


def drawing_repairs(placements: DataFrame, regions: DataFrame, heavy=DETECT) -> DataFrame:
    """Every region: colour changes inside it, how many the pixel's next change undid, and the median time to it.

    The median is the least repair time that at least half of the repairs do not exceed.
    """
    if isinstance(heavy, str):
        heavy = find_heavy_keys(pixel_keys(placements), PIXEL_KEYS)
    changes = with_changes(placements, heavy=heavy).where(F.col("change") == 1).select(
        *PIXEL_KEYS, *PIXEL_LINE_ORDER, F.col("prev_pixel_color").alias("replaced"))
    following = with_previous(changes, PIXEL_KEYS, PIXEL_LINE_ORDER, ["ts", "replaced"], heavy=heavy)
    # A repair is counted at the change that brings the colour back: the pixel, so the region, is the same.
    repair = F.when(F.col("pixel_color") == F.col("prev_replaced"), F.unix_micros("ts") - F.unix_micros("prev_ts"))
    # Written once: the totals and the median both read the times.
    ensure_checkpoint_dir(placements.sparkSession)
    times = lines_in_regions(following.select(*PIXEL_KEYS, repair.alias("us")), regions).groupBy("region_id", "us").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    per_region = times.groupBy("region_id").agg(
        F.sum("n").alias("changes"), F.sum(F.when(F.col("us").isNotNull(), F.col("n"))).alias("repaired"))
    median = value_at_share(times.where(F.col("us").isNotNull()), ["region_id"], "us", "n", 50, 60_000_000)
    per_region = per_region.join(median, "region_id", "left").withColumn("median_seconds", F.col("us") / F.lit(1_000_000.0))
    return regions.select("region_id").join(per_region, "region_id", "left").select(
        "region_id", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        F.coalesce("repaired", F.lit(0)).cast("long").alias("repaired"), "median_seconds")


DRAWING_REPAIRS_SQL = f"""WITH changed AS (SELECT * FROM ({CHANGES_SQL}) AS c WHERE change = 1),
followed AS (SELECT x, y, prev, ts, lead(pixel_color) OVER w AS next_color, lead(ts) OVER w AS next_ts
             FROM changed WINDOW w AS (PARTITION BY x, y ORDER BY {PIXEL_ORDER})),
timed AS (SELECT x, y, CASE WHEN next_color = prev THEN (epoch_us(next_ts) - epoch_us(ts)) / 1000000.0 END AS seconds FROM followed)
SELECT r.region_id, count(t.x) AS changes, count(t.seconds) AS repaired,
       CAST(quantile_disc(t.seconds, 0.5) AS DOUBLE) AS median_seconds
FROM regions AS r LEFT JOIN timed AS t ON t.x BETWEEN least(r.x0, r.x1) AND greatest(r.x0, r.x1)
 AND t.y BETWEEN least(r.y0, r.y1) AND greatest(r.y0, r.y1) GROUP BY r.region_id"""


def run_drawing_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return drawing_repairs(read_placements(spark, folder), read_regions(spark, folder))


def run_region_participation(spark: SparkSession, folder: str) -> DataFrame:
    return region_participation(read_placements(spark, folder), read_regions(spark, folder))


def run_region_color_composition(spark: SparkSession, folder: str) -> DataFrame:
    return region_color_composition(read_placements(spark, folder), read_regions(spark, folder))


def run_region_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return region_hourly_activity(read_placements(spark, folder), read_regions(spark, folder))


def run_region_top_users(spark: SparkSession, folder: str) -> DataFrame:
    return region_top_users(read_placements(spark, folder), read_regions(spark, folder))
