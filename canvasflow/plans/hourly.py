"""Activity over time: hourly buckets, daily 24-hour profiles, peaks, a
gap-free timeline, finer intervals and sliding windows.

Everything is aggregated before any reshaping: grids and zero-fills operate on
one row per hour (or per date), whose count is bounded by the event's length,
never by the number of placements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.functions.coords import pixel_x, pixel_y
from canvasflow.functions.time import (
    MICROS_PER_SECOND,
    date_label,
    floor_micros,
    floor_to_seconds,
    hour_start,
    utc_date,
    utc_hour,
)
from canvasflow.operators.prepare import timed, with_time
from canvasflow.operators.ranking import count_by, dense_rank_cut
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS
from canvasflow.sources.tables import read_placements

TIMED = f"(SELECT * FROM ({PREPARED_PLACEMENTS}) AS p WHERE ts IS NOT NULL)"


def hourly_activity(placements: DataFrame) -> DataFrame:
    """Lines per UTC (date, hour), the earliest time of each bucket cut to the second,
    and one all-null bucket for lines without a valid time.  Counts sum to all lines."""
    lines = with_time(placements)
    return lines.groupBy("date", "day", "hour").agg(
        floor_to_seconds(F.min("ts")).alias("first_ts"),
        F.count(F.lit(1)).alias("activity_count"),
    )


HOURLY_ACTIVITY_SQL = f"""SELECT date, day, hour, date_trunc('second', min(ts)) AS first_ts, count(*) AS activity_count
FROM ({PREPARED_PLACEMENTS}) AS p GROUP BY date, day, hour"""


def daily_hour_profile(placements: DataFrame) -> DataFrame:
    """For each date with data, exactly 24 rows (hours 0-23), zero-filled, with a ``yyyy/MM/dd`` label.

    Join-free: each date's at most 24 hourly counts are gathered into a map and
    read back for every hour of ``sequence(0, 23)``.
    """
    hourly = count_by(timed(placements), ["date", "hour"], "n")
    per_date = hourly.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    grid = per_date.select("date", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.select(
        "date",
        date_label("date").alias("label"),
        F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0)).cast("long").alias("activity_count"),
    )


DAILY_HOUR_PROFILE_SQL = f"""WITH hourly AS (SELECT date, hour, count(*) AS n FROM {TIMED} AS t GROUP BY date, hour),
grid AS (SELECT d.date, CAST(h.hour AS INTEGER) AS hour FROM (SELECT DISTINCT date FROM hourly) AS d,
         (SELECT unnest(range(0, 24)) AS hour) AS h)
SELECT grid.date, strftime(grid.date, '%Y/%m/%d') AS label, grid.hour,
       CAST(coalesce(hourly.n, 0) AS BIGINT) AS activity_count
FROM grid LEFT JOIN hourly ON grid.date = hourly.date AND grid.hour = hourly.hour"""

WHITE_ONLY = "(SELECT * FROM placements WHERE pixel_color = '#FFFFFF')"
DAILY_HOUR_PROFILE_WHITE_SQL = DAILY_HOUR_PROFILE_SQL.replace("FROM placements", f"FROM {WHITE_ONLY} AS placements")


def peak_hours_per_day(placements: DataFrame, k: int = 1) -> DataFrame:
    """Each date's busiest hour(s): dense rank of the hourly count within the date, ranks <= k."""
    hourly = count_by(timed(placements), ["date", "hour"], "activity_count")
    top = dense_rank_cut(hourly, ["date"], [F.col("activity_count").desc()], k)
    return top.select("date", "hour", "activity_count")


PEAK_HOURS_PER_DAY_SQL = f"""SELECT date, hour, activity_count FROM (
  SELECT *, dense_rank() OVER (PARTITION BY date ORDER BY activity_count DESC) AS r
  FROM (SELECT date, hour, count(*) AS activity_count FROM {TIMED} AS t GROUP BY date, hour) AS h) AS x
WHERE r <= 1"""


def _gap_free_hours(counts: DataFrame, value: str) -> DataFrame:
    """``counts`` (hour_start, value) completed with 0 for every hour between its first and last."""
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour_start").over(Window.orderBy("hour_start"))  # one row for each active hour
    until = F.coalesce(following - hour, F.col("hour_start"))
    filled = counts.withColumn("_until", until).select(
        F.posexplode(F.sequence("hour_start", "_until", hour)).alias("_at", "hour_start"), value)
    return filled.select("hour_start", F.when(F.col("_at") == 0, F.col(value)).otherwise(0).cast("long").alias(value))


def activity_timeline(placements: DataFrame) -> DataFrame:
    """One row per hour from the first active hour to the last, zero-filled."""
    counts = timed(placements).groupBy(hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("activity_count"))
    return _gap_free_hours(counts, "activity_count")


ACTIVITY_TIMELINE_SQL = f"""WITH h AS (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n FROM {TIMED} AS t GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h)
SELECT g.hour_start, CAST(coalesce(h.n, 0) AS BIGINT) AS activity_count FROM g LEFT JOIN h USING (hour_start)"""


def activity_by_interval(placements: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Lines per fixed interval [start, start + width), starts aligned to the epoch."""
    start = F.timestamp_micros(floor_micros("ts", width_minutes * 60 * MICROS_PER_SECOND))
    return timed(placements).groupBy(start.alias("interval_start")).agg(
        F.count(F.lit(1)).alias("placements"))


ACTIVITY_BY_INTERVAL_SQL = f"""SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS interval_start,
       count(*) AS placements FROM {TIMED} AS t GROUP BY 1"""


def rolling_hour_activity(placements: DataFrame, length_minutes: int = 60, slide_minutes: int = 10) -> DataFrame:
    """Lines and distinct users in sliding windows [start, start + length), starts every ``slide``.

    Lines are counted by slide-sized slots first, and slots fanned out to the
    ``length / slide`` windows they belong to.  For the users, every line is sent
    once to the task of its user, which fans out bare slots: no user id is sent
    once per window.
    """
    if length_minutes % slide_minutes:
        raise ValueError("length must be a whole multiple of slide")
    per = length_minutes // slide_minutes
    slide_us = slide_minutes * 60 * MICROS_PER_SECOND
    lines = timed(placements).withColumn("slot", floor_micros("ts", slide_us))
    steps = F.sequence(F.lit(0), F.lit(per - 1))
    window_start = F.timestamp_micros(F.col("slot") - F.col("step").cast("long") * F.lit(slide_us).cast("long"))

    slot_counts = count_by(lines, ["slot"], "n")
    placements_per_window = (
        slot_counts.select("n", F.explode(steps).alias("step"), "slot")
        .groupBy(window_start.alias("window_start")).agg(F.sum("n").alias("placements")))

    # A user counts once in each window: a slot adds the windows that the user's slot before is not in.
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    slot_users = (lines.where(F.col("user_id").isNotNull()).select("user_id", "slot").repartition("user_id")
                  .withColumn("before", F.lag("slot").over(by_slot)).where(~F.col("slot").eqNullSafe(F.col("before"))))
    new = F.least(F.lit(per), F.coalesce((F.col("slot") - F.col("before")) / F.lit(slide_us), F.lit(per))).cast("int")
    users_per_window = (
        slot_users.select("slot", F.explode(F.sequence(F.lit(0), new - 1)).alias("step"))
        .groupBy(window_start.alias("window_start")).agg(F.count(F.lit(1)).alias("users")))

    return (
        placements_per_window.join(users_per_window, "window_start", "left")
        .select("window_start",
                (F.col("window_start") + F.expr(f"INTERVAL {length_minutes} MINUTES")).alias("window_end"),
                F.col("placements").cast("long").alias("placements"),
                F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


ROLLING_HOUR_ACTIVITY_SQL = f"""WITH t AS (SELECT ts, user_id, time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMP '1970-01-01') AS slot FROM {TIMED} AS q),
w AS (SELECT slot - s.step * INTERVAL 10 MINUTE AS window_start, user_id FROM t, (SELECT unnest(range(0, 6)) AS step) AS s)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS placements,
       count(DISTINCT user_id) AS users FROM w GROUP BY window_start"""


def distinct_users_per_hour(placements: DataFrame) -> DataFrame:
    """Lines and exact distinct non-null user ids per UTC hour."""
    return timed(placements).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("user_id").alias("users"))


DISTINCT_USERS_PER_HOUR_SQL = f"""SELECT date, hour, count(*) AS placements, count(DISTINCT user_id) AS users
FROM {TIMED} AS t GROUP BY date, hour"""


def approx_distinct_users_per_hour(placements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines per hour and a HyperLogLog++ estimate of its distinct users (capped at the lines)."""
    agg = timed(placements).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("placements"),
        F.approx_count_distinct("user_id", rsd).alias("estimate"))
    return agg.select("date", "hour", "placements",
                      F.least(F.col("estimate"), F.col("placements")).cast("double").alias("users_estimate"))


def hourly_distinct_pixels(placements: DataFrame) -> DataFrame:
    """Distinct pixels per UTC hour, and how many of them were first touched in that hour.

    Each pixel's first hour comes from one grouped ``min``; the two per-hour
    aggregates are joined on (date, hour), both of which are small.
    """
    lines = timed(placements).withColumn("x", pixel_x("coordinate")).withColumn("y", pixel_y("coordinate")) \
        .where(F.col("x").isNotNull())
    per_hour = lines.select("date", "hour", "x", "y").distinct().groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("pixels"))
    first = lines.groupBy("x", "y").agg(F.min("ts").alias("first_ts"))
    new = first.select(utc_date("first_ts").alias("date"), utc_hour("first_ts").alias("hour")).groupBy("date", "hour").agg(F.count(F.lit(1)).alias("new_pixels"))
    return per_hour.join(new, ["date", "hour"], "left").select(
        "date", "hour", "pixels", F.coalesce("new_pixels", F.lit(0)).cast("long").alias("new_pixels"))


HOURLY_DISTINCT_PIXELS_SQL = f"""WITH t AS (SELECT * FROM {TIMED} AS q WHERE x IS NOT NULL),
ph AS (SELECT date, hour, count(DISTINCT (x, y)) AS pixels FROM t GROUP BY date, hour),
f AS (SELECT x, y, min(ts) AS f FROM t GROUP BY x, y),
nh AS (SELECT CAST(f AS DATE) AS date, CAST(hour(f) AS INTEGER) AS hour, count(*) AS new_pixels FROM f GROUP BY 1, 2)
SELECT ph.date, ph.hour, ph.pixels, CAST(coalesce(nh.new_pixels, 0) AS BIGINT) AS new_pixels
FROM ph LEFT JOIN nh ON ph.date = nh.date AND ph.hour = nh.hour"""


def run_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_activity(read_placements(spark, folder))


def run_daily_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return daily_hour_profile(read_placements(spark, folder))


def run_peak_hours_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return peak_hours_per_day(read_placements(spark, folder))


def run_activity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return activity_timeline(read_placements(spark, folder))


def run_activity_by_interval(spark: SparkSession, folder: str) -> DataFrame:
    return activity_by_interval(read_placements(spark, folder))


def run_rolling_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_hour_activity(read_placements(spark, folder))


def run_distinct_users_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_users_per_hour(read_placements(spark, folder))


def run_approx_distinct_users_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_per_hour(read_placements(spark, folder))


def run_hourly_distinct_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_distinct_pixels(read_placements(spark, folder))
