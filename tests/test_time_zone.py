"""Results are bucketed in UTC whatever the session time zone is."""

import pytest

from canvasflow.plans import hourly as h
from canvasflow.plans import rankings as r
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("run,sql", [
    (h.run_hourly_activity, h.HOURLY_ACTIVITY_SQL),
    (h.run_daily_hour_profile, h.DAILY_HOUR_PROFILE_SQL),
    (h.run_activity_timeline, h.ACTIVITY_TIMELINE_SQL),
    (r.run_color_time_series, r.COLOR_TIME_SERIES_SQL),
], ids=["hourly", "profile", "timeline", "series"])
def test_other_session_zone(spark, small, run, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = run(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(spark.createDataFrame(rows), duck_rows(small, sql))
