"""Hourly, colour and user queries against their reference SQL at the 0.01 scale."""

import pytest
from canvasflow.plans import hourly as h


def test_daily_profile_has_24_hours_per_date(spark, small):
    df = h.run_daily_hour_profile(spark, small)
    per_date = {r["date"]: r["n"] for r in df.groupBy("date").count().withColumnRenamed("count", "n").collect()}
    assert per_date and set(per_date.values()) == {24}


def test_approx_users_within_five_percent(spark, small):
    exact = {(r.date, r.hour): r.users for r in h.run_distinct_users_per_hour(spark, small).collect()}
    approx = h.run_approx_distinct_users_per_hour(spark, small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.date, r.hour)]
        assert abs(r.users_estimate - e) <= 0.05 * e
        assert 0 <= r.users_estimate <= r.placements
