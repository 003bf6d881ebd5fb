"""The building blocks of the reports, each applied to the whole log on its own.

These expose single steps (parsing, bucketing, sorting, filling, decoding) as
queries, so each can be inspected and checked separately from the reports
that combine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.functions.colors import display_color, hex_to_rgb, series_marker
from canvasflow.functions.report import report_line
from canvasflow.functions.time import date_label, floor_to_seconds, utc_date, utc_day, utc_hour
from canvasflow.operators.prepare import timed, with_time
from canvasflow.operators.ranking import count_by, dense_rank_cut, global_top_k
from canvasflow.plans.hourly import daily_hour_profile, hourly_activity
from canvasflow.plans.rankings import color_time_series, export_order, hourly_color_counts, top_colors_per_hour
from canvasflow.plans.sqlparts import PREPARED_PLACEMENTS, TS_SQL
from canvasflow.sources.tables import read_placements

TIMED = f"(SELECT * FROM ({PREPARED_PLACEMENTS}) AS p WHERE ts IS NOT NULL)"


def parse_timestamp(placements: DataFrame) -> DataFrame:
    """Every line's time text and the instant it denotes (null when not a valid time)."""
    return with_time(placements).select("timestamp", "ts")


PARSE_TIMESTAMP_SQL = f'SELECT "timestamp", {TS_SQL} AS ts FROM placements'


def truncate_to_second(placements: DataFrame) -> DataFrame:
    """Valid times cut to the whole second."""
    return timed(placements).select("ts", floor_to_seconds("ts").alias("second"))


TRUNCATE_TO_SECOND_SQL = f"SELECT ts, date_trunc('second', ts) AS second FROM {TIMED} AS t"


def derive_time_columns(placements: DataFrame) -> DataFrame:
    """The log with its parsed time and UTC date, day of month and hour."""
    return with_time(placements).select("timestamp", "user_id", "pixel_color", "coordinate",
                                        "ts", "date", "day", "hour")


DERIVE_TIME_COLUMNS_SQL = f"""SELECT "timestamp", user_id, pixel_color, coordinate, ts, date, day, hour
FROM ({PREPARED_PLACEMENTS}) AS p"""


def extract_hour(placements: DataFrame) -> DataFrame:
    return timed(placements).select("ts", utc_hour("ts").alias("hour"))


EXTRACT_HOUR_SQL = f"SELECT ts, hour FROM {TIMED} AS t"


def extract_day(placements: DataFrame) -> DataFrame:
    return timed(placements).select("ts", utc_date("ts").alias("date"), utc_day("ts").alias("day"))


EXTRACT_DAY_SQL = f"SELECT ts, date, day FROM {TIMED} AS t"


def normalize_to_utc(placements: DataFrame) -> DataFrame:
    """Lines written with a numeric offset, with the UTC date and hour they fall in."""
    lines = timed(placements).where(~F.col("timestamp").endswith(" UTC"))
    return lines.select("timestamp", "ts", "date", "hour")


NORMALIZE_TO_UTC_SQL = f"""SELECT "timestamp", ts, date, hour FROM {TIMED} AS t WHERE "timestamp" NOT LIKE '% UTC'"""


def date_labels(placements: DataFrame) -> DataFrame:
    """Every UTC date with data and its ``yyyy/MM/dd`` label."""
    return timed(placements).select("date").distinct().select("date", date_label("date").alias("label"))


DATE_LABEL_SQL = f"SELECT DISTINCT date, strftime(date, '%Y/%m/%d') AS label FROM {TIMED} AS t"


def distinct_days(placements: DataFrame) -> DataFrame:
    """The UTC dates holding at least one valid time."""
    return timed(placements).select("date").distinct()


DISTINCT_DAYS_SQL = f"SELECT DISTINCT date FROM {TIMED} AS t"


def hour_index(placements: DataFrame) -> DataFrame:
    """Each timed line's hours since the start of the month of the earliest valid time."""
    origin = F.trunc(timed(placements).agg(F.min("date")).scalar(), "month")
    lines = timed(placements).select("ts", "date", "hour")
    return lines.select("ts", (F.datediff("date", origin) * 24 + F.col("hour")).cast("int").alias("hour_index"))


HOUR_INDEX_SQL = f"""SELECT ts, CAST((date - (SELECT date_trunc('month', min(date))::DATE FROM {TIMED} AS q)) * 24 + hour AS INTEGER)
  AS hour_index FROM {TIMED} AS t"""


def format_report_line(placements: DataFrame) -> DataFrame:
    """``coordinate,count`` lines for every coordinate value (null line for the null coordinate)."""
    counts = count_by(placements, ["coordinate"])
    return counts.select("coordinate", "count", report_line("coordinate", "count").alias("line"))


FORMAT_REPORT_LINE_SQL = """SELECT coordinate, count(*) AS count, coordinate || ',' || CAST(count(*) AS VARCHAR) AS line
FROM placements GROUP BY coordinate"""


def hex_to_rgb_values(placements: DataFrame) -> DataFrame:
    """Each distinct colour text and its red, green and blue fractions."""
    colors = placements.where(F.col("pixel_color").isNotNull()).select("pixel_color").distinct()
    r, g, b = hex_to_rgb("pixel_color")
    return colors.select("pixel_color", r.alias("r"), g.alias("g"), b.alias("b"))


def series_style(placements: DataFrame) -> DataFrame:
    """Each distinct colour text with the colour and marker its chart series is drawn with."""
    colors = placements.where(F.col("pixel_color").isNotNull()).select("pixel_color").distinct()
    return colors.select("pixel_color", display_color("pixel_color").alias("display_color"),
                         series_marker("pixel_color").alias("marker"))


SERIES_STYLE_SQL = """SELECT DISTINCT pixel_color,
  CASE WHEN pixel_color = '#FFFFFF' THEN '#F8CFC8' ELSE pixel_color END AS display_color,
  CASE WHEN pixel_color = '#FFFFFF' THEN '*' ELSE 'o' END AS marker FROM placements WHERE pixel_color IS NOT NULL"""


def hour_sequence(placements: DataFrame) -> DataFrame:
    """Hours 0-23 for every date with data."""
    return distinct_days(placements).select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


HOUR_SEQUENCE_SQL = f"""SELECT d.date, CAST(h.hour AS INTEGER) AS hour FROM (SELECT DISTINCT date FROM {TIMED} AS t) AS d,
  (SELECT unnest(range(0, 24)) AS hour) AS h"""


def alias_key(placements: DataFrame) -> DataFrame:
    """The colour, coordinate and user columns under the short names of the reports."""
    return placements.select(F.col("pixel_color").alias("color"), F.col("coordinate").alias("cord"),
                             F.col("user_id").alias("id"))


ALIAS_KEY_SQL = "SELECT pixel_color AS color, coordinate AS cord, user_id AS id FROM placements"


def select_drop_columns(placements: DataFrame) -> DataFrame:
    """The log without its time text."""
    return placements.drop("timestamp")


SELECT_DROP_COLUMNS_SQL = "SELECT user_id, pixel_color, coordinate FROM placements"


def drop_null_buckets(placements: DataFrame) -> DataFrame:
    """Hourly colour counts with the untimed bucket and the null colour removed."""
    counts = hourly_color_counts(placements, keep_untimed=True)
    return counts.where(F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("pixel_color").isNotNull())


DROP_NULL_BUCKETS_SQL = f"""SELECT date, day, hour, pixel_color, count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p
WHERE date IS NOT NULL AND hour IS NOT NULL AND pixel_color IS NOT NULL GROUP BY 1, 2, 3, 4"""


def exclude_buckets(placements: DataFrame) -> DataFrame:
    """The hourly top colours without the first day of the month axis and without noon."""
    return color_time_series(placements)


def day_slice(placements: DataFrame, date=None) -> DataFrame:
    """One day's 24 hourly counts; by default the first date with data."""
    profile = daily_hour_profile(placements)
    if date is None:
        first = timed(placements).agg(F.min("date")).scalar()
        return profile.where(F.col("date") == first).select("hour", "activity_count")
    return profile.where(F.col("date") == F.lit(date).cast("date")).select("hour", "activity_count")


DAY_SLICE_SQL = f"""WITH h AS (SELECT hour, count(*) AS n FROM {TIMED} AS t WHERE date = (SELECT min(date) FROM {TIMED} AS q)
GROUP BY hour) SELECT CAST(g.hour AS INTEGER) AS hour, CAST(coalesce(h.n, 0) AS BIGINT) AS activity_count
FROM (SELECT unnest(range(0, 24)) AS hour) AS g LEFT JOIN h ON g.hour = h.hour"""


def fill_missing_hours(placements: DataFrame) -> DataFrame:
    """Every date with data completed to 24 hourly counts (0 where empty)."""
    return daily_hour_profile(placements).select("date", "hour", "activity_count")


def count_by_key(placements: DataFrame) -> DataFrame:
    """Lines per user id, the null id included."""
    return count_by(placements, ["user_id"])


COUNT_BY_KEY_SQL = "SELECT user_id, count(*) AS count FROM placements GROUP BY user_id"


def count_by_keys(placements: DataFrame) -> DataFrame:
    """Lines per (date, hour, colour), untimed lines in a null bucket."""
    return hourly_color_counts(placements, keep_untimed=True)


COUNT_BY_KEYS_SQL = f"""SELECT date, day, hour, pixel_color, count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p
GROUP BY 1, 2, 3, 4"""


def bucket_first_timestamp(placements: DataFrame) -> DataFrame:
    """The earliest time of each (date, hour) bucket, cut to the second."""
    return hourly_activity(placements).select("date", "hour", "first_ts")


BUCKET_FIRST_TIMESTAMP_SQL = f"""SELECT date, hour, date_trunc('second', min(ts)) AS first_ts
FROM ({PREPARED_PLACEMENTS}) AS p GROUP BY date, day, hour"""


def collect_series(placements: DataFrame) -> DataFrame:
    """The chart series flattened to (colour, position in its series, hour index, count)."""
    from canvasflow.plans.rankings import color_series_nested
    nested = color_series_nested(placements)
    return nested.select("pixel_color", F.posexplode("points").alias("position", "point")).select(
        "pixel_color", (F.col("position") + 1).cast("int").alias("position"),
        F.col("point.hour_index").alias("hour_index"), F.col("point.count").alias("count"))


def dense_rank_in_hour(placements: DataFrame) -> DataFrame:
    """Every (date, hour, colour) count with its dense rank in the hour, untimed bucket included."""
    counts = hourly_color_counts(placements, keep_untimed=True)
    return dense_rank_cut(counts, ["date", "hour"], [F.col("count").desc()], None).select(
        "date", "hour", "pixel_color", "count", "rank")


DENSE_RANK_IN_HOUR_SQL = f"""SELECT date, hour, pixel_color, count,
  CAST(dense_rank() OVER (PARTITION BY date, hour ORDER BY count DESC) AS INTEGER) AS rank
FROM (SELECT date, hour, pixel_color, count(*) AS count FROM ({PREPARED_PLACEMENTS}) AS p GROUP BY 1, 2, 3) AS c"""


def global_top_k_colors(placements: DataFrame, k: int = 10) -> DataFrame:
    """The k most used colours, ties by colour text ascending (null last), positions 1..k."""
    counts = count_by(placements, ["pixel_color"])
    return global_top_k(counts, k, [F.col("count").desc(), F.col("pixel_color").asc_nulls_last()]).select(
        "position", "pixel_color", "count")


GLOBAL_TOP_K_SQL = """SELECT CAST(row_number() OVER (ORDER BY count DESC, pixel_color ASC NULLS LAST) AS INTEGER) AS position,
  pixel_color, count FROM (SELECT pixel_color, count(*) AS count FROM placements GROUP BY 1) AS c
ORDER BY count DESC, pixel_color ASC NULLS LAST LIMIT 10"""


def sort_chronological(placements: DataFrame) -> DataFrame:
    """Hourly activity in time order, the untimed bucket first."""
    return hourly_activity(placements).orderBy(F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())


def sort_mixed_direction(placements: DataFrame) -> DataFrame:
    """The hourly top colours ordered by date, hour, count descending and colour."""
    return top_colors_per_hour(placements).orderBy(*export_order())


def run_parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return parse_timestamp(read_placements(spark, folder))


def run_truncate_to_second(spark: SparkSession, folder: str) -> DataFrame:
    return truncate_to_second(read_placements(spark, folder))


def run_derive_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    return derive_time_columns(read_placements(spark, folder))


def run_extract_hour(spark: SparkSession, folder: str) -> DataFrame:
    return extract_hour(read_placements(spark, folder))


def run_extract_day(spark: SparkSession, folder: str) -> DataFrame:
    return extract_day(read_placements(spark, folder))


def run_normalize_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_to_utc(read_placements(spark, folder))


def run_date_label(spark: SparkSession, folder: str) -> DataFrame:
    return date_labels(read_placements(spark, folder))


def run_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_days(read_placements(spark, folder))


def run_hour_index(spark: SparkSession, folder: str) -> DataFrame:
    return hour_index(read_placements(spark, folder))


def run_format_report_line(spark: SparkSession, folder: str) -> DataFrame:
    return format_report_line(read_placements(spark, folder))


def run_hex_to_rgb(spark: SparkSession, folder: str) -> DataFrame:
    return hex_to_rgb_values(read_placements(spark, folder))


def run_series_style(spark: SparkSession, folder: str) -> DataFrame:
    return series_style(read_placements(spark, folder))


def run_hour_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return hour_sequence(read_placements(spark, folder))


def run_alias_key(spark: SparkSession, folder: str) -> DataFrame:
    return alias_key(read_placements(spark, folder))


def run_select_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    return select_drop_columns(read_placements(spark, folder))


def run_drop_null_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return drop_null_buckets(read_placements(spark, folder))


def run_exclude_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return exclude_buckets(read_placements(spark, folder))


def run_day_slice(spark: SparkSession, folder: str) -> DataFrame:
    return day_slice(read_placements(spark, folder))


def run_fill_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing_hours(read_placements(spark, folder))


def run_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_key(read_placements(spark, folder))


def run_count_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_keys(read_placements(spark, folder))


def run_bucket_first_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_first_timestamp(read_placements(spark, folder))


def run_collect_series(spark: SparkSession, folder: str) -> DataFrame:
    return collect_series(read_placements(spark, folder))


def run_dense_rank_in_hour(spark: SparkSession, folder: str) -> DataFrame:
    return dense_rank_in_hour(read_placements(spark, folder))


def run_global_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return global_top_k_colors(read_placements(spark, folder))


def run_sort_chronological(spark: SparkSession, folder: str) -> DataFrame:
    return sort_chronological(read_placements(spark, folder))


def run_sort_mixed_direction(spark: SparkSession, folder: str) -> DataFrame:
    return sort_mixed_direction(read_placements(spark, folder))
