"""Choosing how the hourly jobs read time: the pattern of the log, and how long a live count waits for late lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.functions.time import MICROS_PER_HOUR, floor_micros, parse_with_pattern
from canvasflow.operators.prepare import timed
from canvasflow.plans.sqlparts import TS_SQL
from canvasflow.sources.tables import read_live_placements, read_placements

TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss.SSS z", "yyyy-MM-dd HH:mm:ss z", "yyyy/MM/dd HH:mm:ss",
                 "yyyy-MM-dd'T'HH:mm:ss.SSSX")
ALLOWANCES_MINUTES = (0, 10, 60, 120, 360, 1440)


def time_pattern_report(placements: DataFrame, patterns: Sequence[str] = TIME_PATTERNS) -> DataFrame:
    """Lines that each time pattern reads, with their first and last instant; a null pattern for the rest."""
    read = placements.select(*[parse_with_pattern("timestamp", p).alias(f"t{i}") for i, p in enumerate(patterns)])
    unread = F.coalesce(*[F.col(c) for c in read.columns]).isNull()
    nothing = F.lit(None).cast("timestamp")
    rows = [F.struct(F.lit(p).alias("pattern"), F.count(f"t{i}").alias("lines"), F.min(f"t{i}").alias("first_ts"),
                     F.max(f"t{i}").alias("last_ts")) for i, p in enumerate(patterns)]
    rows.append(F.struct(F.lit(None).cast("string").alias("pattern"), F.count_if(unread).alias("lines"),
                         nothing.alias("first_ts"), nothing.alias("last_ts")))
    return read.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def lateness_allowance_report(live: DataFrame, allowances: Sequence[int] = ALLOWANCES_MINUTES) -> DataFrame:
    """For each allowance in minutes: lines counted, lines dropped as too late, and hours that lose a line.

    A line is too late when it is received at or after the end of its UTC hour plus the allowance.
    """
    hour_end = floor_micros("ts", MICROS_PER_HOUR) + MICROS_PER_HOUR
    late = timed(live).select(hour_end.alias("hour_end"), (F.unix_micros("received_at") - hour_end).alias("late_us"))
    per_hour = late.groupBy("hour_end").agg(F.count(F.lit(1)).alias("lines"), *[
        F.count_if(F.col("late_us") >= F.lit(minutes * 60_000_000)).alias(f"late{i}")
        for i, minutes in enumerate(allowances)])
    rows = [F.struct(F.lit(minutes).alias("allowance_minutes"),
                     F.coalesce(F.sum(F.col("lines") - F.col(f"late{i}")), F.lit(0)).cast("long").alias("counted"),
                     F.coalesce(F.sum(f"late{i}"), F.lit(0)).cast("long").alias("dropped"),
                     F.count_if(F.col(f"late{i}") > 0).alias("hours_short")) for i, minutes in enumerate(allowances)]
    return per_hour.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


LATENESS_ALLOWANCE_SQL = f"""WITH late AS (SELECT date_trunc('hour', ts) AS hour, received_at AT TIME ZONE 'UTC' AS received
  FROM (SELECT *, {TS_SQL} AS ts FROM live_placements) AS t WHERE ts IS NOT NULL),
judged AS (SELECT allowance_minutes, hour, received >= hour + INTERVAL 1 HOUR + allowance_minutes * INTERVAL 1 MINUTE AS dropped
  FROM late, (VALUES (0), (10), (60), (120), (360), (1440)) AS a(allowance_minutes))
SELECT allowance_minutes, count(*) FILTER (NOT dropped) AS counted, count(*) FILTER (dropped) AS dropped,
       count(DISTINCT hour) FILTER (dropped) AS hours_short FROM judged GROUP BY allowance_minutes"""


def run_time_pattern_report(spark: SparkSession, folder: str) -> DataFrame:
    return time_pattern_report(read_placements(spark, folder))


def run_lateness_allowance_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_allowance_report(read_live_placements(spark, folder))
