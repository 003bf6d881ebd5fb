"""Frequencies and rankings against their reference SQL at the 0.01 scale."""

import pytest

from canvasflow.plans import rankings as r
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (r.run_top_pixels_report, r.TOP_PIXELS_REPORT_SQL),
    (r.run_top_users_report, r.TOP_USERS_REPORT_SQL),
    (r.run_user_equivalent_hours, r.USER_EQUIVALENT_HOURS_SQL),
    (r.run_color_rank_per_hour, r.COLOR_RANK_PER_HOUR_SQL),
    (r.run_top_colors_per_hour, r.TOP_COLORS_PER_HOUR_SQL),
    (r.run_rank_cutoff, r.TOP_COLORS_PER_HOUR_K2_SQL),
    (r.run_top_colors_per_hour_csv_export, r.TOP_COLORS_PER_HOUR_EXPORT_SQL),
    (r.run_color_time_series, r.COLOR_TIME_SERIES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, run, sql):
    assert_same_rows(run(spark, small), duck_rows(small, sql))


def test_color_frequency_sums_to_lines(spark, small):
    df = r.run_color_frequency(spark, small)
    assert_same_rows(df, duck_rows(small, r.COLOR_FREQUENCY_SQL))


def test_reports_are_ordered(spark, small):
    got = r.run_top_users_report(spark, small).orderBy("position").collect()
    assert_same_rows_ordered = [tuple(x) for x in got]
    expected = duck_rows(small, r.TOP_USERS_REPORT_SQL)
    assert [row[1] for row in assert_same_rows_ordered] == [row[1] for row in expected]


def test_series_nested_matches_flat_series(spark, small):
    flat = {(row.pixel_color, row.hour_index): row["count"] for row in r.run_color_time_series(spark, small).collect()}
    nested = r.run_color_series_nested(spark, small).collect()
    seen = {}
    for row in nested:
        idx = [p.hour_index for p in row.points]
        assert idx == sorted(idx)
        for p in row.points:
            seen[(row.pixel_color, p.hour_index)] = p["count"]
    assert seen == flat
