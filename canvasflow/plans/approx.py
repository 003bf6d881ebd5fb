"""Sketch-based estimates and sampling, for cheap answers on very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.functions.coords import pixel_x, pixel_y
from canvasflow.functions.time import hour_start, utc_instant
from canvasflow.operators.prepare import timed
from canvasflow.operators.ranking import count_by
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS
from canvasflow.sources.schemas import RAW_COLUMNS
from canvasflow.sources.tables import read_placements


def _pixel_key():
    """One long per strict ``x,y`` pixel (null otherwise), cheap to hash."""
    x, y = pixel_x("coordinate"), pixel_y("coordinate")
    return F.when(x.isNotNull(), x.cast("long") * F.lit(4294967296) + y.cast("long"))


def approx_distinct_users_total(placements: DataFrame, rsd: float = 0.004) -> DataFrame:
    """One row: exact lines, and HyperLogLog++ estimates of distinct users and pixels."""
    return placements.agg(
        F.count(F.lit(1)).alias("placements"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.approx_count_distinct(_pixel_key(), rsd).cast("double").alias("pixels_estimate"))


#: Coordinates that the frequent-items sketch tracks: estimates are off by far less than one line in 10,000.
TRACKED = 100_000


def approx_heavy_pixels(placements: DataFrame, share: float = 0.01) -> DataFrame:
    """Coordinates (as written) holding at least ``share`` of all lines, with estimated counts.

    One pass with a frequent-items sketch per task, whose size does not depend on the log.
    Coordinates with less than ``share`` may appear, those below three quarters of it never do.
    """
    most = int(2 / share)
    sketch = F.expr(f"approx_top_k(coordinate, {most}, {TRACKED}) FILTER (WHERE coordinate IS NOT NULL)")
    found = placements.agg(F.count(F.lit(1)).alias("lines"), sketch.alias("top")).select("lines", F.inline("top"))
    return found.where(F.col("count") >= F.col("lines") * F.lit(share * 0.8)).select(
        F.col("item").alias("coordinate"), F.col("count").cast("double").alias("count_estimate"))


#: Sketches of users have two to the power of so many registers: estimates are off by about 1%.
USER_SKETCH_BITS = 14


def user_sketches(placements: DataFrame) -> DataFrame:
    """(hour_start, users): a sketch of each UTC hour's distinct users, a few KB whatever their number.

    Sketches can be stored and merged, so the users of any span of hours are known without
    the log: see ``users_between`` and ``rolling_active_users``.  New hours are added as rows.
    """
    return timed(placements).groupBy(hour_start("ts").alias("hour_start")).agg(
        F.hll_sketch_agg("user_id", F.lit(USER_SKETCH_BITS)).alias("users"))


#: The exact numbers that ``rolling_active_users`` estimates.
ROLLING_ACTIVE_USERS_SQL = f"""WITH seen AS (SELECT DISTINCT date_trunc('hour', ts) AS hour_start, user_id
              FROM ({PREPARED_PLACEMENTS}) AS p WHERE ts IS NOT NULL)
SELECT h.hour_start, count(DISTINCT s.user_id) AS users
FROM (SELECT DISTINCT hour_start FROM seen) AS h JOIN seen AS s
  ON s.hour_start <= h.hour_start AND s.hour_start > h.hour_start - INTERVAL 24 HOUR GROUP BY 1"""


def users_between(sketches: DataFrame, start, end) -> DataFrame:
    """One row: the estimated number of distinct users in the hours from ``start`` up to, but without, ``end``."""
    hours = sketches.where((F.col("hour_start") >= utc_instant(start)) & (F.col("hour_start") < utc_instant(end)))
    return hours.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users_estimate"))


def rolling_active_users(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """For every hour with lines, the estimated distinct users of the ``hours`` hours that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("later")
    spans = sketches.select("hour_start", "users", later).select(
        (F.col("hour_start") + F.expr("make_interval(0, 0, 0, 0, later)")).alias("hour_start"), "users", "later")
    merged = spans.groupBy("hour_start").agg(F.min("later").alias("nearest"), F.hll_union_agg("users").alias("users"))
    return merged.where("nearest = 0").select("hour_start", F.hll_sketch_estimate("users").alias("users_estimate"))


def approx_user_activity_quantiles(placements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact number of users and approximate p50, p90, p99 of lines per user (actual user counts)."""
    per_user = count_by(placements.where(F.col("user_id").isNotNull()), ["user_id"], "n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    agg = per_user.agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
    return agg.select("users", *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def placement_sample_by_day(placements: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of timed lines with the same expected ``fraction`` on every UTC day.

    Each line is kept when a seeded hash of its four text columns falls below the
    fraction, so the choice does not depend on partitioning or order and reruns
    return the same lines; every day is sampled at the same rate.
    """
    resolution = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *RAW_COLUMNS), F.lit(resolution))
    return timed(placements).where(h < F.lit(int(round(fraction * resolution)))).select(*RAW_COLUMNS, "ts", "date")


def run_approx_distinct_users_total(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_total(read_placements(spark, folder))


def run_approx_heavy_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_pixels(read_placements(spark, folder))


def run_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_active_users(user_sketches(read_placements(spark, folder)))


def run_approx_user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_user_activity_quantiles(read_placements(spark, folder))


def run_placement_sample_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return placement_sample_by_day(read_placements(spark, folder))
