"""Per-user timing: cooldown breaks and play sessions.

Both need each user's lines in time order.  Scripted accounts are the heaviest
users, so the ordered scans go through ``with_previous`` / ``with_running_max``,
which cut heavy users into time buckets instead of loading one user into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.operators.ordered import find_heavy_keys, with_previous, with_running_max
from canvasflow.operators.prepare import timed
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS
from canvasflow.sources.tables import read_placements

USER_LINE_ORDER = ["ts", "coordinate", "pixel_color"]


def _gap_seconds() -> F.Column:
    return (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)


def _user_keys(placements: DataFrame) -> DataFrame:
    """Named users of every line: the narrow input for finding heavy users."""
    return placements.select("user_id").where(F.col("user_id").isNotNull())


def user_gaps(placements: DataFrame, **split) -> DataFrame:
    """Distinct timed lines of named users with ``prev_ts``: the user's previous line's time.

    Lines equal in all four text columns are one placement delivered twice and
    count once.  They need no separate shuffle to be removed: ordered per user
    by time, coordinate, colour and then the time text, copies sit next to each
    other, so a line equal to its predecessor is dropped; a copy has the same
    time as its original, so the next line's gap is unchanged.
    """
    lines = timed(placements).where(F.col("user_id").isNotNull())
    carry = ["ts", "coordinate", "pixel_color", "timestamp"]
    ordered = with_previous(lines, ["user_id"], [*USER_LINE_ORDER, "timestamp"], carry,
                            heavy_source=_user_keys(placements), **split)
    copy = (F.col("prev_timestamp").eqNullSafe(F.col("timestamp"))
            & F.col("prev_coordinate").eqNullSafe(F.col("coordinate"))
            & F.col("prev_pixel_color").eqNullSafe(F.col("pixel_color")))
    return ordered.where(~copy).withColumn("gap_seconds", _gap_seconds())


def cooldown_violations(placements: DataFrame, cooldown_seconds: float = 300.0, **split) -> DataFrame:
    """Each line placed less than ``cooldown_seconds`` after the same user's previous line."""
    gaps = user_gaps(placements, **split)
    return gaps.where(F.col("gap_seconds") < F.lit(float(cooldown_seconds))).select(
        "user_id", "prev_ts", "ts", F.col("gap_seconds").cast("double"), "coordinate", "pixel_color")


_DISTINCT_TIMED_USERS = f"""(SELECT * FROM ({PREPARED_PLACEMENTS.replace('FROM placements', 'FROM (SELECT DISTINCT * FROM placements) AS d')}) AS p
  WHERE ts IS NOT NULL AND user_id IS NOT NULL)"""
_USER_GAPS_SQL = f"""SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds FROM (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, coordinate ASC NULLS FIRST,
                          pixel_color ASC NULLS FIRST) AS prev_ts FROM {_DISTINCT_TIMED_USERS} AS q) AS g"""

COOLDOWN_VIOLATIONS_SQL = f"""SELECT user_id, prev_ts, ts, CAST(gap_seconds AS DOUBLE) AS gap_seconds, coordinate, pixel_color
FROM ({_USER_GAPS_SQL}) AS g WHERE gap_seconds < 300"""


def cooldown_violation_summary(placements: DataFrame, cooldown_seconds: float = 300.0, **split) -> DataFrame:
    """Per user with a break: distinct timed lines, breaks, and the smallest gap between lines."""
    gaps = user_gaps(placements, **split)
    per_user = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_if(F.col("gap_seconds") < F.lit(float(cooldown_seconds))).alias("violations"),
        F.min("gap_seconds").cast("double").alias("min_gap_seconds"))
    return per_user.where(F.col("violations") > 0)


COOLDOWN_VIOLATION_SUMMARY_SQL = f"""SELECT user_id, count(*) AS placements, count(*) FILTER (WHERE gap_seconds < 300) AS violations,
       CAST(min(gap_seconds) AS DOUBLE) AS min_gap_seconds FROM ({_USER_GAPS_SQL}) AS g
GROUP BY user_id HAVING count(*) FILTER (WHERE gap_seconds < 300) > 0"""


def user_sessions(placements: DataFrame, gap_minutes: float = 30.0, **split) -> DataFrame:
    """Sessions per user: a new one starts at the first line and after every idle gap longer than ``gap``.

    A line starts a session when the user's previous line is more than ``gap``
    earlier; each line then belongs to the latest start at or before it (a
    running maximum).  Repeated lines all count.
    """
    lines = timed(placements).where(F.col("user_id").isNotNull())
    heavy = find_heavy_keys(_user_keys(placements), ["user_id"],
                            **{k: v for k, v in split.items() if k in ("heavy_rows", "max_heavy_keys")})
    prev = with_previous(lines, ["user_id"], ["ts"], ["ts"], heavy=heavy, **split)
    gap_us = int(gap_minutes * 60 * 1_000_000)
    starts = F.col("prev_ts").isNull() | ((F.unix_micros("ts") - F.unix_micros("prev_ts")) > F.lit(gap_us))
    flagged = prev.withColumn("start_ts", F.when(starts, F.col("ts")))
    assigned = with_running_max(flagged, ["user_id"], ["ts"], "start_ts", "session_start", heavy=heavy, **split)
    return assigned.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("placements"),
        F.count_distinct("coordinate").alias("pixels"))


USER_SESSIONS_SQL = f"""WITH l AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev_ts
                         FROM ({PREPARED_PLACEMENTS}) AS p WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ts, prev_ts NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS placements,
       count(DISTINCT coordinate) AS pixels FROM s GROUP BY user_id, sid"""


def run_cooldown_violations(spark: SparkSession, folder: str) -> DataFrame:
    return cooldown_violations(read_placements(spark, folder))


def run_cooldown_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cooldown_violation_summary(read_placements(spark, folder))


def run_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return user_sessions(read_placements(spark, folder))
