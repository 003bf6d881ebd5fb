"""The log as a table of numbers, with a lookup table for the user hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.functions.colors import HEX_COLOR_PATTERN
from canvasflow.operators.prepare import prepared
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS
from canvasflow.session import scratch_path
from canvasflow.sources.sinks import write_parquet
from canvasflow.sources.tables import read_placements


def numbered_users(placements: DataFrame) -> DataFrame:
    """(user_no, user_id): the distinct users numbered from 1 in the order of their text.

    Users are range-sorted and numbered within each range; one count for each
    range, a small table, then shifts the numbers.  The sorted ranges are stored
    first, so both steps see the same ones.
    """
    spark = placements.sparkSession
    users = placements.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    ranges = users.repartitionByRange("user_id").sortWithinPartitions("user_id").select(
        "user_id", F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at"))
    path = scratch_path(spark, "user-ranges")
    write_parquet(ranges, path)
    stored = spark.read.schema(ranges.schema).parquet(path)
    before = F.sum("n").over(Window.partitionBy().orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = stored.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(shifts), "range").select(
        (F.col("before") + F.col("at") + 1).alias("user_no"), "user_id")


def compact_placements(placements: DataFrame, users: DataFrame) -> DataFrame:
    """Every line as (ts, user_no, rgb, x, y); what cannot be read is null."""
    rgb = F.when(F.col("pixel_color").rlike(HEX_COLOR_PATTERN),
                 F.conv(F.substring("pixel_color", 2, 6), 16, 10).cast("int"))
    lines = prepared(placements).select("ts", "user_id", rgb.alias("rgb"), "x", "y")
    return lines.join(users, "user_id", "left").select("ts", "user_no", "rgb", "x", "y")


COMPACT_PLACEMENTS_SQL = f"""SELECT p.ts, u.user_no,
       CASE WHEN regexp_full_match(p.pixel_color, '#[0-9A-Fa-f]{{6}}')
            THEN CAST('0x' || substr(p.pixel_color, 2) AS INTEGER) END AS rgb, p.x, p.y
FROM ({PREPARED_PLACEMENTS}) AS p LEFT JOIN (
  SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_no
  FROM (SELECT DISTINCT user_id FROM placements WHERE user_id IS NOT NULL) AS d) AS u ON p.user_id = u.user_id"""


def compact_job(placements: DataFrame, output_path: str) -> DataFrame:
    """Writes ``output/users`` and ``output/placements``, replacing both; returns the latter as written."""
    spark = placements.sparkSession
    users = numbered_users(placements)
    write_parquet(users, f"{output_path}/users")
    compact = compact_placements(placements, spark.read.schema(users.schema).parquet(f"{output_path}/users"))
    write_parquet(compact, f"{output_path}/placements")
    return spark.read.schema(compact.schema).parquet(f"{output_path}/placements")


def run_compact_placements(spark: SparkSession, folder: str) -> DataFrame:
    return compact_job(read_placements(spark, folder), scratch_path(spark, "compact"))
