"""Line ends, rectangles beyond 32 bits, instants without a zone, and heavy keys split before 1970."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from canvasflow.functions.colors import HEX_COLOR_PATTERN
from canvasflow.functions.coords import PIXEL_PATTERN
from canvasflow.functions.time import PLACEMENT_TIME_PATTERN, utc_instant
from canvasflow.plans.canvas import moderator_rectangles


def test_patterns_reject_a_final_line_end(spark):
    for pattern, text in ((PLACEMENT_TIME_PATTERN, "2025-07-01 12:00:00 UTC"), (PIXEL_PATTERN, "1,2"),
                          (HEX_COLOR_PATTERN, "#FFFFFF")):
        rows = spark.createDataFrame([(text,), (text + "\n",)], "t string")
        assert [r[0] for r in rows.select(F.col("t").rlike(pattern)).collect()] == [True, False]


def test_rectangle_at_the_edge_of_integers(spark):
    row = ("t", "u", "#000000", "0,0,2147483647,0")
    lines = spark.createDataFrame([row], "timestamp string, user_id string, pixel_color string, coordinate string")
    assert moderator_rectangles(lines).first()["area"] == 2147483648


def test_instants_without_a_zone_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = spark.range(1).select(F.unix_seconds(utc_instant("2025-07-01 12:00:00"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == int(dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc).timestamp())
