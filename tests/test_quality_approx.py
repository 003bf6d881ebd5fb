"""Validation, duplicates, ingest and the sketch-based estimates."""

import pytest
from pyspark.sql import functions as F

from canvasflow.operators.prepare import timed
from canvasflow.plans import approx as ap
from tests.conftest import duck_rows


def test_distinct_totals_within_two_percent(spark, small):
    row = ap.run_approx_distinct_users_total(spark, small).first()
    users, pixels, lines = duck_rows(small, r"""SELECT count(DISTINCT user_id),
        count(DISTINCT CASE WHEN regexp_full_match(coordinate, '\d+,\d+') THEN coordinate END), count(*) FROM placements""")[0]
    assert row.placements == lines
    assert abs(row.users_estimate - users) <= 0.02 * users
    assert abs(row.pixels_estimate - pixels) <= 0.02 * pixels


def test_heavy_pixels(spark, small):
    got = {r.coordinate: r.count_estimate for r in ap.run_approx_heavy_pixels(spark, small).collect()}
    rows = duck_rows(small, """SELECT coordinate, count(*) AS n, (SELECT count(*) FROM placements) AS total
                               FROM placements WHERE coordinate IS NOT NULL GROUP BY coordinate""")
    for coord, n, total in rows:
        if n >= 0.01 * total:
            assert coord in got and abs(got[coord] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert coord not in got
    assert got


def test_quantiles_rank_error(spark, small):
    row = ap.run_approx_user_activity_quantiles(spark, small).first()
    counts = sorted(r[0] for r in duck_rows(small, "SELECT count(*) FROM placements WHERE user_id IS NOT NULL GROUP BY user_id"))
    n = len(counts)
    assert row.users == n
    for q_, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - q_ * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_even(spark, small):
    a = ap.placement_sample_by_day(ap.read_placements(spark, small), fraction=0.2)
    b = ap.placement_sample_by_day(ap.read_placements(spark, small).repartition(7), fraction=0.2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sampled = {r.date: r["count"] for r in a.groupBy("date").count().collect()}
    from canvasflow.operators.prepare import timed
    totals = {r.date: r["count"] for r in timed(ap.read_placements(spark, small)).groupBy("date").count().collect()}
    assert set(sampled) <= set(totals)
    for d, n in totals.items():
        if n >= 2000:
            assert abs(sampled.get(d, 0) / n - 0.2) < 0.03


def test_user_sketches_answer_any_span_of_hours(spark, small, tmp_path):
    """Stored in two parts, as a log that grows; estimates stay within 5% of the exact numbers."""
    raw = ap.read_placements(spark, small)
    sketches = ap.user_sketches(raw)
    noon = F.lit("2025-07-01 12:00:00").cast("timestamp")
    sketches.where(F.col("hour_start") < noon).write.parquet(str(tmp_path / "users"))
    sketches.where(F.col("hour_start") >= noon).write.mode("append").parquet(str(tmp_path / "users"))
    stored = spark.read.parquet(str(tmp_path / "users"))
    exact = dict(duck_rows(small, ap.ROLLING_ACTIVE_USERS_SQL))
    found = {r.hour_start: r.users_estimate for r in ap.rolling_active_users(stored).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[hour] - users) <= 0.05 * users for hour, users in exact.items())
    start, end = "2025-06-30 05:00:00", "2025-07-02 17:00:00"
    users = timed(raw).where(F.col("ts").between(start, end) & (F.col("ts") < end)).select(F.count_distinct("user_id")).first()[0]
    assert abs(ap.users_between(stored, start, end).first()[0] - users) <= 0.05 * users
    assert ap.users_between(stored, "1999-01-01", "1999-01-02").first()[0] == 0
    assert ap.rolling_active_users(stored.limit(0)).isEmpty()
