"""The canvas itself: pixel histories, colour changes, the canvas at an instant,
ownership of the final canvas, heat maps and moderator rectangles.

Per-pixel "last line" questions are answered with ``max`` over a struct of the
ordering columns, which Spark computes as a partial aggregate before the
shuffle: the hot pixel collapses to one row per task.  Per-pixel "previous
line" questions use ``with_previous``, which splits heavy pixels by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.functions.coords import rectangle_parts
from canvasflow.functions.time import hour_start, utc_instant
from canvasflow.operators.ordered import with_previous
from canvasflow.operators.prepare import painted, prepared, with_pixel
from canvasflow.operators.ranking import count_by, global_top_k, top_k_per_group
from canvasflow.plans.sqlparts import PAINTED_LINES, PIXEL_ORDER, PREPARED_PLACEMENTS
from canvasflow.sources.tables import read_placements

# Per pixel, lines are ordered by time, then user id, then colour, ascending with nulls first.
PIXEL_KEYS = ["x", "y"]
PIXEL_LINE_ORDER = ["ts", "user_id", "pixel_color"]


def canvas_state_at(placements: DataFrame, at=None) -> DataFrame:
    """Each painted pixel's colour, painter and time as of ``at`` (default: the final canvas)."""
    lines = painted(placements)
    if at is not None:
        lines = lines.where(F.col("ts") <= utc_instant(at))
    last = lines.groupBy(*PIXEL_KEYS).agg(F.max(F.struct(*PIXEL_LINE_ORDER)).alias("last"))
    return last.select("x", "y", F.col("last.pixel_color").alias("pixel_color"),
                       F.col("last.user_id").alias("user_id"), F.col("last.ts").alias("last_ts"))


FINAL_CANVAS_SQL = f"""SELECT x, y, pixel_color, user_id, ts AS last_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY {PIXEL_ORDER.replace('ASC', 'DESC').replace('NULLS FIRST', 'NULLS LAST')}) AS rn
  FROM ({PAINTED_LINES}) AS q) AS r WHERE rn = 1"""


def canvas_timelapse(placements: DataFrame) -> DataFrame:
    """For the end of every UTC hour, the pixels whose colour differs from an hour earlier, with the new one.

    Each pixel's newest row up to a frame is the canvas at that frame.
    """
    per_hour = painted(placements).groupBy(*PIXEL_KEYS, hour_start("ts").alias("hour")).agg(
        F.max(F.struct(*PIXEL_LINE_ORDER)).alias("last"))
    before = F.lag("last.pixel_color").over(Window.partitionBy(*PIXEL_KEYS).orderBy("hour"))
    frames = per_hour.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("frame"), *PIXEL_KEYS,
                             F.col("last.pixel_color").alias("pixel_color"), before.alias("before"))
    return frames.where(~F.col("pixel_color").eqNullSafe(F.col("before"))).drop("before")


CANVAS_TIMELAPSE_SQL = f"""SELECT frame, x, y, pixel_color FROM (
  SELECT *, lag(pixel_color) OVER (PARTITION BY x, y ORDER BY frame) AS before FROM (
    SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS frame,
           lead(ts) OVER (PARTITION BY x, y ORDER BY {PIXEL_ORDER}) AS next_ts FROM ({PAINTED_LINES}) AS q) AS l
  WHERE next_ts IS NULL OR next_ts >= frame) AS h WHERE before IS NULL OR before <> pixel_color"""


def final_canvas_contributors(placements: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users owning most pixels of the final canvas (owner = last painter)."""
    owners = canvas_state_at(placements).where(F.col("user_id").isNotNull())
    counts = count_by(owners, ["user_id"], "pixels")
    top = global_top_k(counts, k, [F.col("pixels").desc(), F.col("user_id").asc()])
    return top.select("position", "user_id", "pixels")


FINAL_CANVAS_CONTRIBUTORS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY pixels DESC, user_id) AS INTEGER) AS position,
       user_id, pixels FROM (SELECT user_id, count(*) AS pixels FROM ({FINAL_CANVAS_SQL}) AS f
       WHERE user_id IS NOT NULL GROUP BY user_id) AS c ORDER BY pixels DESC, user_id LIMIT 10"""


def final_canvas_color_share(placements: DataFrame) -> DataFrame:
    """Pixels of the final canvas per colour and their share of all painted pixels."""
    per_color = count_by(canvas_state_at(placements), ["pixel_color"], "pixels")
    # One row per colour text: the total is a window over those few rows, not a second pass.
    total = F.sum("pixels").over(Window.partitionBy())
    return per_color.withColumn("share", (F.col("pixels") / total).cast("double"))


FINAL_CANVAS_COLOR_SHARE_SQL = f"""SELECT pixel_color, count(*) AS pixels,
       count(*) / sum(count(*)) OVER () AS share FROM ({FINAL_CANVAS_SQL}) AS f GROUP BY pixel_color"""


def surviving_pixels(placements: DataFrame, painted_by=None) -> DataFrame:
    """Pixels whose lines all carry one colour, with their first time (optionally first painted by a cutoff)."""
    per_pixel = painted(placements).groupBy(*PIXEL_KEYS).agg(
        F.min("pixel_color").alias("lo"), F.max("pixel_color").alias("hi"), F.min("ts").alias("first_ts"))
    out = per_pixel.where(F.col("lo") == F.col("hi"))
    if painted_by is not None:
        out = out.where(F.col("first_ts") <= utc_instant(painted_by))
    return out.select("x", "y", F.col("lo").alias("pixel_color"), "first_ts")


SURVIVING_PIXELS_SQL = f"""SELECT x, y, min(pixel_color) AS pixel_color, min(ts) AS first_ts FROM ({PAINTED_LINES}) AS q
GROUP BY x, y HAVING min(pixel_color) = max(pixel_color)"""


def pixel_keys(placements: DataFrame) -> DataFrame:
    """The pixel of every line that has one: a narrow scan without time parsing, to find heavy pixels."""
    return with_pixel(placements.select("coordinate")).where(F.col("x").isNotNull()).select(*PIXEL_KEYS)


def with_changes(placements: DataFrame, **split) -> DataFrame:
    """Painted lines with ``change``: 1 when the colour differs from the pixel's previous line."""
    lines, keys = painted(placements), pixel_keys(placements)
    ordered = with_previous(lines, PIXEL_KEYS, PIXEL_LINE_ORDER, ["pixel_color", "user_id"],
                            heavy_source=keys, ids=["user_id"], **split)
    change = F.col("prev_pixel_color").isNotNull() & (F.col("pixel_color") != F.col("prev_pixel_color"))
    return ordered.withColumn("change", change.cast("long"))


def pixel_change_counts(placements: DataFrame, **split) -> DataFrame:
    """Per painted pixel: lines, colour changes, distinct users and distinct colours."""
    return with_changes(placements, **split).groupBy(*PIXEL_KEYS).agg(
        F.count(F.lit(1)).alias("placements"), F.sum("change").alias("changes"),
        F.count_distinct("user_id").alias("users"), F.count_distinct("pixel_color").alias("colors"))


CHANGES_SQL = f"""SELECT *, CASE WHEN prev IS NOT NULL AND prev <> pixel_color THEN 1 ELSE 0 END AS change FROM (
  SELECT *, lag(pixel_color) OVER (PARTITION BY x, y ORDER BY {PIXEL_ORDER}) AS prev,
            lag(user_id) OVER (PARTITION BY x, y ORDER BY {PIXEL_ORDER}) AS prev_user
  FROM ({PAINTED_LINES}) AS q) AS l"""

PIXEL_CHANGE_COUNTS_SQL = f"""SELECT x, y, count(*) AS placements, CAST(sum(change) AS BIGINT) AS changes,
       count(DISTINCT user_id) AS users, count(DISTINCT pixel_color) AS colors FROM ({CHANGES_SQL}) AS c GROUP BY x, y"""


def contested_zones(placements: DataFrame, tile: int = 10, k: int = 10, **split) -> DataFrame:
    """The ``k`` tiles with most colour changes (ties by tile_x, tile_y; cut through ties)."""
    changes = with_changes(placements, **split)
    per_tile = changes.groupBy(
        F.floor(F.col("x") / F.lit(tile)).cast("int").alias("tile_x"),
        F.floor(F.col("y") / F.lit(tile)).cast("int").alias("tile_y"),
    ).agg(F.sum("change").alias("changes"))
    top = global_top_k(per_tile, k, [F.col("changes").desc(), F.col("tile_x").asc(), F.col("tile_y").asc()])
    return top.select("tile_x", "tile_y", "changes")


CONTESTED_ZONES_SQL = f"""SELECT CAST(floor(x / 10) AS INTEGER) AS tile_x, CAST(floor(y / 10) AS INTEGER) AS tile_y,
       CAST(sum(change) AS BIGINT) AS changes FROM ({CHANGES_SQL}) AS c GROUP BY 1, 2
ORDER BY changes DESC, tile_x, tile_y LIMIT 10"""


def overwrites(placements: DataFrame, **split) -> DataFrame:
    """(victim, attacker) of every line that replaced another user's colour on a pixel."""
    changes = with_changes(placements, **split)
    return changes.where(
        (F.col("change") == 1) & F.col("user_id").isNotNull() & F.col("prev_user_id").isNotNull()
        & (F.col("user_id") != F.col("prev_user_id"))).select(F.col("prev_user_id").alias("victim"), F.col("user_id").alias("attacker"))


#: Pairs that met more than once are looked for by the remainder of a hash, which bounds the list that every task gets.
PAIR_BUCKETS = 1 << 21


def user_overwrite_pairs(placements: DataFrame, **split) -> DataFrame:
    """How often each user (attacker) replaced another user's (victim's) colour on a pixel.

    Most pairs meet once, and two long ids are much to send.  So hashes of the pairs are counted
    first, and only pairs that may have met again are sent to be added up.
    """
    met = overwrites(placements, **split).withColumn("_pair", F.xxhash64("victim", "attacker"))
    bucket = F.pmod("_pair", F.lit(PAIR_BUCKETS)).alias("_bucket")
    again = met.groupBy("_pair").count().where(F.col("count") > 1).select(bucket).distinct()
    marked = met.select("victim", "attacker", bucket).join(
        F.broadcast(again.withColumn("_again", F.lit(True))), "_bucket", "left")
    once = marked.where(F.col("_again").isNull()).select("victim", "attacker", F.lit(1).cast("long").alias("overwrites"))
    return once.unionByName(marked.where("_again").groupBy("victim", "attacker").agg(F.count(F.lit(1)).alias("overwrites")))


USER_OVERWRITE_PAIRS_SQL = f"""SELECT prev_user AS victim, user_id AS attacker, count(*) AS overwrites FROM ({CHANGES_SQL}) AS c
WHERE change = 1 AND user_id IS NOT NULL AND prev_user IS NOT NULL AND user_id <> prev_user GROUP BY 1, 2"""


def activity_heatmap(placements: DataFrame, tile: int = 10) -> DataFrame:
    """Lines per square tile of the canvas; any strict ``x,y`` counts, even off the canvas."""
    lines = prepared(placements).where(F.col("x").isNotNull())
    return lines.groupBy(
        F.floor(F.col("x") / F.lit(tile)).cast("int").alias("tile_x"),
        F.floor(F.col("y") / F.lit(tile)).cast("int").alias("tile_y"),
    ).agg(F.count(F.lit(1)).alias("count"))


ACTIVITY_HEATMAP_SQL = f"""SELECT CAST(floor(x / 10) AS INTEGER) AS tile_x, CAST(floor(y / 10) AS INTEGER) AS tile_y,
       count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p WHERE x IS NOT NULL GROUP BY 1, 2"""


#: Zoom levels of the heat map: tiles are 1, 2, 4, ... pixels wide, the last as wide as the whole canvas.
ZOOM_LEVELS = 12


def heatmap_zoom_levels(placements: DataFrame, levels: int = ZOOM_LEVELS) -> DataFrame:
    """Lines per tile at every zoom level: a tile of level ``n`` is ``2 ** n`` pixels wide and high.

    The log is read and shuffled once, for the counts per pixel; all levels come from those.
    Any strict ``x,y`` counts, even off the canvas.  Tiles without a line have no row.
    """
    pixels = count_by(with_pixel(placements).where(F.col("x").isNotNull()), PIXEL_KEYS)
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    tiles = pixels.select(level, "x", "y", "count").select(
        "level", F.expr("shiftright(x, level)").alias("tile_x"), F.expr("shiftright(y, level)").alias("tile_y"), "count")
    return tiles.groupBy("level", "tile_x", "tile_y").agg(F.sum("count").alias("count"))


HEATMAP_ZOOM_LEVELS_SQL = f"""SELECT CAST(level AS INTEGER) AS level, CAST(x // (1 << level) AS INTEGER) AS tile_x,
       CAST(y // (1 << level) AS INTEGER) AS tile_y, count(*) AS count
FROM ({PREPARED_PLACEMENTS}) AS p, range({ZOOM_LEVELS}) AS l(level) WHERE x IS NOT NULL GROUP BY 1, 2, 3"""


def repeated_artwork(placements: DataFrame, size: int = 4, min_colors: int = 3) -> DataFrame:
    """Square blocks of the final canvas that show the same picture in several places.

    One row for each such place: its upper left pixel, how many places show the picture, and the
    first of them (by x, then y).  Only blocks with every pixel painted and at least ``min_colors``
    colours count, so that plain areas match nothing.  Blocks may start at any pixel and overlap: a
    larger copy appears as neighbouring rows.

    A block's rows of pixels are gathered along x first, then the rows along y, so each pixel
    is looked at ``2 * size`` times instead of ``size * size`` times.  Places are counted,
    never paired.
    """
    final = canvas_state_at(placements).select("x", "y", F.col("pixel_color").alias("color"))
    along_x = Window.partitionBy("y").orderBy("x").rangeBetween(0, size - 1)
    along_y = Window.partitionBy("x").orderBy("y").rangeBetween(0, size - 1)
    rows = final.select("x", "y", F.collect_list("color").over(along_x).alias("row")).where(F.size("row") == size)
    blocks = rows.select("x", "y", F.collect_list("row").over(along_y).alias("picture")).where(
        (F.size("picture") == size) & (F.size(F.array_distinct(F.flatten("picture"))) >= min_colors))
    pictures = blocks.select("x", "y", F.sha2(F.to_json("picture"), 256).alias("picture"))
    repeated = pictures.groupBy("picture").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("x", "y")).alias("first")).where(
        F.col("places") > 1)
    return pictures.join(repeated, "picture").select(
        "x", "y", "places", F.col("first.x").alias("first_x"), F.col("first.y").alias("first_y"))


REPEATED_ARTWORK_SQL = f"""WITH final AS ({FINAL_CANVAS_SQL}), blocks AS (
  SELECT a.x, a.y, list(b.pixel_color ORDER BY b.y, b.x) AS picture
  FROM final AS a JOIN (SELECT *, x - dx AS left_x, y - dy AS top_y FROM final, range(4) AS i(dx), range(4) AS j(dy)) AS b
    ON b.left_x = a.x AND b.top_y = a.y
  GROUP BY a.x, a.y HAVING count(*) = 16 AND count(DISTINCT b.pixel_color) >= 3)
SELECT x, y, places, first.x AS first_x, first.y AS first_y FROM (
  SELECT x, y, count(*) OVER (PARTITION BY picture) AS places,
         min({{'x': x, 'y': y}}) OVER (PARTITION BY picture) AS first FROM blocks) AS p WHERE places > 1"""


def top_pixels_per_day(placements: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date, the ``k`` pixels with most lines (ties by x, then y)."""
    lines = prepared(placements).where(F.col("ts").isNotNull() & F.col("x").isNotNull())
    counts = count_by(lines, ["date", "x", "y"])
    top = top_k_per_group(counts, ["date"], [F.col("count").desc(), F.col("x").asc(), F.col("y").asc()], k)
    return top.select("date", "position", "x", "y", "count")


TOP_PIXELS_PER_DAY_SQL = f"""SELECT date, position, x, y, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY count DESC, x, y) AS INTEGER) AS position
  FROM (SELECT date, x, y, count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p
        WHERE ts IS NOT NULL AND x IS NOT NULL GROUP BY 1, 2, 3) AS c) AS r WHERE position <= 10"""


def moderator_rectangles(placements: DataFrame) -> DataFrame:
    """Lines whose coordinate is a rectangle ``x0,y0,x1,y1``, with the area it covers."""
    x0, y0, x1, y1 = rectangle_parts("coordinate")
    rect = placements.select("timestamp", "user_id", "pixel_color", x0.alias("x0"), y0.alias("y0"),
                             x1.alias("x1"), y1.alias("y1")).where(F.col("x0").isNotNull())
    wide, high = (F.abs(F.col(b).cast("long") - F.col(a)) + 1 for a, b in (("x0", "x1"), ("y0", "y1")))
    area = wide * high
    return rect.withColumn("area", area)


MODERATOR_RECTANGLES_SQL = r"""SELECT "timestamp", user_id, pixel_color, x0, y0, x1, y1,
       CAST(abs(x1 - x0) + 1 AS BIGINT) * CAST(abs(y1 - y0) + 1 AS BIGINT) AS area FROM (
  SELECT *, try_cast(regexp_extract(coordinate, '^(\d+),(\d+),(\d+),(\d+)$', 1) AS INTEGER) AS a,
            try_cast(regexp_extract(coordinate, '^(\d+),(\d+),(\d+),(\d+)$', 2) AS INTEGER) AS b,
            try_cast(regexp_extract(coordinate, '^(\d+),(\d+),(\d+),(\d+)$', 3) AS INTEGER) AS c,
            try_cast(regexp_extract(coordinate, '^(\d+),(\d+),(\d+),(\d+)$', 4) AS INTEGER) AS d
  FROM placements) AS r,
LATERAL (SELECT a AS x0, b AS y0, c AS x1, d AS y1) AS v
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL"""


def run_canvas_state_at(spark: SparkSession, folder: str) -> DataFrame:
    return canvas_state_at(read_placements(spark, folder))


def run_canvas_timelapse(spark: SparkSession, folder: str) -> DataFrame:
    return canvas_timelapse(read_placements(spark, folder))


def run_final_canvas_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return final_canvas_contributors(read_placements(spark, folder))


def run_final_canvas_color_share(spark: SparkSession, folder: str) -> DataFrame:
    return final_canvas_color_share(read_placements(spark, folder))


def run_surviving_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return surviving_pixels(read_placements(spark, folder))


def run_pixel_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pixel_change_counts(read_placements(spark, folder))


def run_contested_zones(spark: SparkSession, folder: str) -> DataFrame:
    return contested_zones(read_placements(spark, folder))


def run_user_overwrite_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return user_overwrite_pairs(read_placements(spark, folder))


def run_activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return activity_heatmap(read_placements(spark, folder))


def run_heatmap_zoom_levels(spark: SparkSession, folder: str) -> DataFrame:
    return heatmap_zoom_levels(read_placements(spark, folder))


def run_repeated_artwork(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_artwork(read_placements(spark, folder))


def run_top_pixels_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return top_pixels_per_day(read_placements(spark, folder))


def run_moderator_rectangles(spark: SparkSession, folder: str) -> DataFrame:
    return moderator_rectangles(read_placements(spark, folder))
