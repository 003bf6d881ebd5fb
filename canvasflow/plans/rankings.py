"""Frequency and ranking queries: colour frequency, most edited pixels, most
active users and the hourly colour rankings with their chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.functions.colors import display_color, series_marker
from canvasflow.functions.ids import packed_id, unpacked_id
from canvasflow.functions.report import report_line
from canvasflow.operators.prepare import with_time
from canvasflow.operators.ranking import count_by, dense_rank_cut, global_top_k
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS
from canvasflow.sources.tables import read_placements


# ---------------------------------------------------------------- frequencies

def color_frequency(placements: DataFrame) -> DataFrame:
    """Lines per exact colour text; all null colours form one group.  No order, no limit."""
    return count_by(placements, ["pixel_color"])


COLOR_FREQUENCY_SQL = "SELECT pixel_color, count(*) AS count FROM placements GROUP BY pixel_color"


def top_by_count(placements: DataFrame, key: str, k: int = 10, with_line: bool = True) -> DataFrame:
    """The ``k`` key values with most lines; ties by key ascending (nulls last), cut through ties."""
    if key == "user_id":  # long ids are sent in fewer bytes
        packed = count_by(placements.select(packed_id(key).alias(key)), [key])
        counts = packed.withColumn(key, unpacked_id(key))
    else:
        counts = count_by(placements, [key])
    top = global_top_k(counts, k, [F.col("count").desc(), F.col(key).asc_nulls_last()])
    cols = ["position", key, "count"]
    if with_line:
        top = top.withColumn("line", report_line(key, "count"))
        cols.append("line")
    return top.select(*cols)


def top_pixels(placements: DataFrame, k: int = 10) -> DataFrame:
    """Most edited coordinates, counted on the text as written, with report lines."""
    return top_by_count(placements, "coordinate", k)


def top_users(placements: DataFrame, k: int = 10) -> DataFrame:
    """Most active user ids, with report lines."""
    return top_by_count(placements, "user_id", k)


def _top_report_sql(key: str, k: int = 10) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, {key} ASC NULLS LAST) AS INTEGER) AS position,
       {key}, count, {key} || ',' || CAST(count AS VARCHAR) AS line
FROM (SELECT {key}, count(*) AS count FROM placements GROUP BY {key}) AS c
ORDER BY count DESC, {key} ASC NULLS LAST LIMIT {k}"""


def _top_sql(key: str, k: int = 10) -> str:
    return f"""SELECT {key}, count FROM (SELECT {key}, count(*) AS count FROM placements GROUP BY {key}) AS c
ORDER BY count DESC, {key} ASC NULLS LAST LIMIT {k}"""


COLOR_FREQUENCY_AS_COLOR_SQL = "SELECT pixel_color AS color, count(*) AS count FROM placements GROUP BY pixel_color"
TOP_PIXELS_SQL = _top_sql("coordinate")
TOP_USERS_SQL = _top_sql("user_id")
TOP_PIXELS_REPORT_SQL = _top_report_sql("coordinate")
TOP_USERS_REPORT_SQL = _top_report_sql("user_id")


def user_equivalent_hours(placements: DataFrame, k: int = 5, cooldown_minutes: float = 5.0) -> DataFrame:
    """Top ``k`` users with their placements as hours of play at one placement per cooldown."""
    users = placements.where(F.col("user_id").isNotNull())
    top = top_by_count(users, "user_id", k, with_line=False)
    hours = F.round(F.col("count") * F.lit(float(cooldown_minutes)) / F.lit(60.0), 2)
    return top.withColumn("hours", hours.cast("double"))


USER_EQUIVALENT_HOURS_SQL = """SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id ASC) AS INTEGER) AS position,
       user_id, count, CAST(round(count * 5.0 / 60.0, 2) AS DOUBLE) AS hours
FROM (SELECT user_id, count(*) AS count FROM placements WHERE user_id IS NOT NULL GROUP BY user_id) AS c
ORDER BY count DESC, user_id ASC LIMIT 5"""


# ------------------------------------------------------------ hourly rankings

def hourly_color_counts(placements: DataFrame, keep_untimed: bool = False) -> DataFrame:
    """Lines per (UTC date, day, hour, exact colour); the null colour is a group.

    With ``keep_untimed`` the lines without a valid time form one null bucket;
    otherwise they are filtered right after the scan.
    """
    lines = with_time(placements)
    if not keep_untimed:
        lines = lines.where(F.col("ts").isNotNull())
    return count_by(lines, ["date", "day", "hour", "pixel_color"])


def color_rank_per_hour(placements: DataFrame) -> DataFrame:
    """Every colour's count and dense rank (1 = most lines) within each UTC hour, no cut."""
    counts = hourly_color_counts(placements)
    ranked = dense_rank_cut(counts, ["date", "hour"], [F.col("count").desc()], None)
    return ranked.select("date", "hour", "pixel_color", "count", "rank")


COLOR_RANK_PER_HOUR_SQL = f"""SELECT date, hour, pixel_color, count,
       CAST(dense_rank() OVER (PARTITION BY date, hour ORDER BY count DESC) AS INTEGER) AS rank
FROM (SELECT date, hour, pixel_color, count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p
      WHERE ts IS NOT NULL GROUP BY date, hour, pixel_color) AS c"""


def top_colors_per_hour(placements: DataFrame, k: int = 10, drop_null_buckets: bool = True) -> DataFrame:
    """Per UTC hour, the colours holding the ``k`` highest distinct counts (ties kept).

    Ranks are taken with the null colour (and, for the export, the null time
    bucket) taking part; nulls are dropped only after the cut, so a null colour
    can use up a rank.  When the null buckets are dropped anyway, the untimed
    lines are filtered before the aggregate: the null time bucket ranks in its
    own partition and cannot affect any other hour.
    """
    counts = hourly_color_counts(placements, keep_untimed=not drop_null_buckets)
    ranked = dense_rank_cut(counts, ["date", "hour"], [F.col("count").desc()], k)
    out = ranked.select("date", "day", "hour", "pixel_color", "count")
    if drop_null_buckets:
        out = out.where(F.col("pixel_color").isNotNull())
    return out


def _top_colors_sql(k: int, keep_null_buckets: bool) -> str:
    where_time = "" if keep_null_buckets else "WHERE ts IS NOT NULL"
    where_out = "" if keep_null_buckets else "AND pixel_color IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL"
    return f"""SELECT date, day, hour, pixel_color, count FROM (
  SELECT *, dense_rank() OVER (PARTITION BY date, hour ORDER BY count DESC) AS rank
  FROM (SELECT date, day, hour, pixel_color, count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p
        {where_time} GROUP BY date, day, hour, pixel_color) AS c) AS r
WHERE rank <= {k} {where_out}"""


TOP_COLORS_PER_HOUR_SQL = _top_colors_sql(10, keep_null_buckets=False)
TOP_COLORS_PER_HOUR_K2_SQL = _top_colors_sql(2, keep_null_buckets=False)
TOP_COLORS_PER_HOUR_EXPORT_SQL = _top_colors_sql(10, keep_null_buckets=True)

def export_order() -> list:
    """Row order of the exported table: date, hour, count descending, colour."""
    return [F.col("date").asc(), F.col("hour").asc(), F.col("count").desc(), F.col("pixel_color").asc()]


def top_colors_per_hour_export(placements: DataFrame, k: int = 10) -> DataFrame:
    """The hourly top-k before null buckets are removed (the untimed bucket ranks too)."""
    return top_colors_per_hour(placements, k, drop_null_buckets=False)


def color_time_series(placements: DataFrame, k: int = 10, skip_days: tuple[int, ...] = (1,),
                      skip_hours: tuple[int, ...] = (12,), origin=None) -> DataFrame:
    """The hourly top-k as one sparse series per colour on a continuous hour axis.

    ``origin`` defaults to the first day of the month of the earliest valid
    time, read off the ranked rows in the same plan (no second scan).
    ``day_number`` counts days from the origin starting at 1; whole days in
    ``skip_days`` and hours in ``skip_hours`` are left out.  A colour outside an
    hour's top k has no point there (the series is sparse).
    """
    ranked = dense_rank_cut(hourly_color_counts(placements), ["date", "hour"], [F.col("count").desc()], k)
    if origin is None:
        # Every hour with a valid line keeps its rank-1 rows, so the earliest date among
        # the ranked rows (before null colours go) is the earliest valid date.  The
        # window spans the ranked rows only: at most k rows (plus ties) per hour.
        origin_col = F.trunc(F.min("date").over(Window.partitionBy()), "month")
    else:
        origin_col = F.lit(origin).cast("date")
    day_number = F.datediff(F.col("date"), origin_col) + F.lit(1)
    series = ranked.withColumn("day_number", day_number).where(F.col("pixel_color").isNotNull())
    if skip_days:
        series = series.where(~F.col("day_number").isin(*skip_days))
    if skip_hours:
        series = series.where(~F.col("hour").isin(*skip_hours))
    return series.select(
        "pixel_color",
        ((F.col("day_number") - 1) * 24 + F.col("hour")).cast("int").alias("hour_index"),
        "count",
        display_color("pixel_color").alias("display_color"),
        series_marker("pixel_color").alias("marker"),
    )


def _series_sql() -> str:
    return f"""WITH timed AS (SELECT * FROM ({PREPARED_PLACEMENTS}) AS p WHERE ts IS NOT NULL),
origin AS (SELECT date_trunc('month', min(date))::DATE AS o FROM timed),
top AS ({_top_colors_sql(10, keep_null_buckets=False)}),
series AS (SELECT top.*, CAST(date - origin.o AS INTEGER) + 1 AS day_number FROM top, origin)
SELECT pixel_color, CAST((day_number - 1) * 24 + hour AS INTEGER) AS hour_index, count,
       CASE WHEN pixel_color = '#FFFFFF' THEN '#F8CFC8' ELSE pixel_color END AS display_color,
       CASE WHEN pixel_color = '#FFFFFF' THEN '*' ELSE 'o' END AS marker
FROM series WHERE day_number <> 1 AND hour <> 12"""


COLOR_TIME_SERIES_SQL = _series_sql()


def color_series_nested(placements: DataFrame, **kwargs) -> DataFrame:
    """Each colour's (hour_index, count) points gathered into one list sorted by hour_index.

    A list holds at most one point per hour of the event, so its size is bounded
    by the event length, not by the data volume.
    """
    series = color_time_series(placements, **kwargs)
    return series.groupBy("pixel_color").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("hour_index").cast("int").alias("hour_index"),
            F.col("count").cast("long").alias("count")))).alias("points"))


# ------------------------------------------------------------------ entry points

def run_color_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return color_frequency(read_placements(spark, folder)).withColumnRenamed("pixel_color", "color")


def run_top_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return top_pixels(read_placements(spark, folder)).select("coordinate", "count")


def run_top_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_users(read_placements(spark, folder)).select("user_id", "count")


def run_top_pixels_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_pixels(read_placements(spark, folder))


def run_top_users_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_users(read_placements(spark, folder))


def run_user_equivalent_hours(spark: SparkSession, folder: str) -> DataFrame:
    return user_equivalent_hours(read_placements(spark, folder))


def run_color_rank_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return color_rank_per_hour(read_placements(spark, folder))


def run_top_colors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return top_colors_per_hour(read_placements(spark, folder))


def run_rank_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly ranking with a tight cut (k = 2), where the cut visibly removes rows."""
    return top_colors_per_hour(read_placements(spark, folder), k=2)


def run_top_colors_per_hour_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return top_colors_per_hour_export(read_placements(spark, folder))


def run_color_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return color_time_series(read_placements(spark, folder))


def run_color_series_nested(spark: SparkSession, folder: str) -> DataFrame:
    return color_series_nested(read_placements(spark, folder))
