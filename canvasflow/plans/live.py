"""Loading the log as it is received live: one clean table of placements, and hourly reports kept up to date.

Both jobs may be stopped at any point and run again: a second run of the same lines changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from canvasflow.functions.time import MICROS_PER_HOUR, parse_placement_time, utc_instant
from canvasflow.operators.prepare import timed, with_time
from canvasflow.plans.sqlparts import TS_SQL
from canvasflow.session import scratch_path
from canvasflow.sources.sinks import write_parquet
from canvasflow.sources.schemas import RAW_COLUMNS
from canvasflow.streaming.tables import PartedTable

_LINE = [StructField("delivery_id", LongType()), StructField("received_at", TimestampType())]
_TEXTS = [StructField(c, StringType()) for c in RAW_COLUMNS]
LINES_SCHEMA = StructType([*_LINE, *_TEXTS])
PLACEMENTS_SCHEMA = StructType([*_LINE, StructField("ts", TimestampType()), *_TEXTS[1:], StructField("copies", LongType())])


#: An hour's lines are dealt out to so many tasks by their texts.
SLICES = 8


def _hour_of(ts: Column) -> Column:
    """The hours since the epoch, or ``none`` without a time."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("string"), F.lit("none"))


class LivePlacements:
    """Placements received live, at ``path``: each once, however often its line came.

    ``lines`` holds every line received, by its delivery number, and is what makes repeated
    batches harmless.  ``clean`` and ``quarantine`` are made from it: one row per placement, with
    the least delivery number of its equal lines and their number; those whose time lies after their
    receipt are quarantined.  All three are divided by the hour of the placement's time, which equal
    lines share, so a batch rewrites only the hours that it touches.

    Lines are sent once for each batch: to the task of their hour and texts, where copies are found,
    equal lines are merged and all three tables are written.
    """

    def __init__(self, path: str) -> None:
        self.lines = PartedTable(f"{path}/lines", LINES_SCHEMA, _hour_of(parse_placement_time("timestamp")))
        self.clean = PartedTable(f"{path}/clean", PLACEMENTS_SCHEMA, _hour_of(F.col("ts")))
        self.quarantine = PartedTable(f"{path}/quarantine", PLACEMENTS_SCHEMA, _hour_of(F.col("ts")))

    def load(self, batch: DataFrame) -> None:
        """Merges a batch of lines; batches may come in any order, overlap and be loaded again."""
        spark = batch.sparkSession
        number = 1 + max(0, *(t.last_batch(spark) for t in (self.lines, self.clean, self.quarantine)))
        batch = batch.select(*LINES_SCHEMA.names)
        touched = self.lines.parts_of(batch)
        known = self.lines.read(spark, number, touched).unionByName(batch)
        place = {"_hour": self.lines.part, "_slice": F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(SLICES))}
        lines = known.withColumns(place).repartition(*place).dropDuplicates([*place, "delivery_id"]).persist()
        placements = merged_lines(lines, [*place]).persist()
        late = F.coalesce(F.col("ts") > F.col("received_at"), F.lit(False))
        try:
            self.lines.write(lines, number, touched, True)
            self.quarantine.write(placements.where(late), number, touched, True)
            self.clean.write(placements.where(~late), number, touched, True)
        finally:
            placements.unpersist()
            lines.unpersist()


def merged_lines(lines: DataFrame, place: Sequence[str] = ()) -> DataFrame:
    """One row per placement: lines with equal texts, under the least delivery number.

    ``place`` names columns that follow from the texts and say which task holds a line.
    """
    first = F.min(F.struct("delivery_id", "received_at")).alias("first")
    return with_time(lines.groupBy(*place, *RAW_COLUMNS).agg(first, F.count("*").alias("copies"))).select(
        "first.delivery_id", "first.received_at", "ts", "user_id", "pixel_color", "coordinate", "copies")


MERGED_LIVE_SQL = f"""SELECT delivery_id, received_at, ts, user_id, pixel_color, coordinate, copies FROM (
  SELECT min(delivery_id) AS delivery_id, arg_min(received_at, delivery_id) AT TIME ZONE 'UTC' AS received_at, {TS_SQL} AS ts, user_id,
         pixel_color, coordinate, count(*) AS copies
  FROM live_placements GROUP BY "timestamp", user_id, pixel_color, coordinate) AS m
WHERE ts IS NULL OR ts <= received_at"""


DAY_REPORT_SCHEMA = StructType([StructField("hour", IntegerType()), StructField("placements", LongType()),
                                StructField("counted_until", TimestampType()), StructField("date", DateType())])


def update_day_reports(lines: DataFrame, path: str, received_until: str | dt.datetime) -> DataFrame:
    """Adds the lines received before ``received_until`` to the hourly reports at ``path``, one output per UTC date.

    Every date's output says up to which receipt its lines are counted, so lines that an earlier run
    has counted are left out, and ``lines`` may be the whole log.  Only dates with further lines are
    written.  Returns (date, before, after, hours_changed) for these.
    """
    spark = lines.sparkSession
    # The first run starts from an empty report.
    spark.createDataFrame([], DAY_REPORT_SCHEMA).write.mode("ignore").partitionBy("date").parquet(path)
    published = spark.read.schema(DAY_REPORT_SCHEMA).parquet(path)
    counted = published.groupBy("date").agg(F.max("counted_until").alias("since"))
    received = timed(lines).where(F.col("received_at") < utc_instant(received_until)).select("date", "hour", "received_at")
    further = received.join(counted, "date", "left").where(F.col("since").isNull() | (F.col("received_at") >= F.col("since")))
    added = further.groupBy("date", "hour").agg(F.count("*").alias("added"))
    hours = added.select("date").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    fresh = (hours.join(added, ["date", "hour"], "left").join(published, ["date", "hour"], "left")
             .select("date", "hour", F.coalesce("placements", F.lit(0)).alias("before"), F.coalesce("added", F.lit(0)).alias("added")))
    staged = scratch_path(spark, "day-reports")
    write_parquet(fresh, staged)  # the reports are read and replaced
    fresh = spark.read.schema(fresh.schema).parquet(staged)
    report = fresh.select("hour", (F.col("before") + F.col("added")).alias("placements"),
                          utc_instant(received_until).alias("counted_until"), "date")
    (report.repartition("date").sortWithinPartitions("date", "hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    return fresh.groupBy("date").agg(
        F.sum("before").alias("before"), F.sum(F.col("before") + F.col("added")).alias("after"),
        F.count_if(F.col("added") > 0).cast("int").alias("hours_changed"))


DAY_REPORT_CHANGES_SQL = f"""WITH lines AS (SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour,
    received_at AT TIME ZONE 'UTC' >= TIMESTAMP '2025-09-14 06:00:00' AS added
  FROM (SELECT *, {TS_SQL} AS ts FROM live_placements) AS t WHERE ts IS NOT NULL)
SELECT date, count(*) FILTER (NOT added) AS before, count(*) AS after, CAST(count(DISTINCT hour) FILTER (added) AS INTEGER) AS hours_changed
FROM lines GROUP BY date HAVING bool_or(added)"""
