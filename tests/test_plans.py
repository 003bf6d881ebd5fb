"""Physical plan checks: the plans have the shape the design relies on at scale."""

from canvasflow.plans import canvas as cv
from canvasflow.plans import hourly as h
from canvasflow.plans import rankings as r
from canvasflow.sources.tables import read_placements


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_fused(spark, small):
    p = plan(r.top_users(read_placements(spark, small)))
    assert "TakeOrderedAndProject" in p


def test_hourly_rank_cut_is_pushed_below_the_shuffle(spark, small):
    p = plan(r.top_colors_per_hour(read_placements(spark, small)))
    assert "WindowGroupLimit" in p


def test_counts_aggregate_before_the_shuffle(spark, small):
    p = plan(r.color_frequency(read_placements(spark, small)))
    assert "partial_count" in p


def test_profile_scans_once(spark, small):
    p = plan(h.daily_hour_profile(read_placements(spark, small)))
    assert p.count("FileScan") == 1


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(r.top_pixels(read_placements(spark, small)))
    assert "ReadSchema: struct<coordinate:string>" in p


def test_last_line_per_pixel_needs_no_window(spark, small):
    p = plan(cv.canvas_state_at(read_placements(spark, small)))
    assert "Window" not in p and "partial_max" in p
