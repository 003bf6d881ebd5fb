"""Time-lapse, repairs, compact table, lateness and time patterns, against reference SQL and made-up rows."""

import pytest

from canvasflow.functions.time import parse_placement_time, parse_with_pattern
from canvasflow.plans import canvas, compact, regions, timing
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("run, sql", [
    (canvas.run_canvas_timelapse, canvas.CANVAS_TIMELAPSE_SQL),
    (regions.run_drawing_repairs, regions.DRAWING_REPAIRS_SQL),
    (compact.run_compact_placements, compact.COMPACT_PLACEMENTS_SQL),
    (timing.run_lateness_allowance_report, timing.LATENESS_ALLOWANCE_SQL),
])
def test_equals_reference_sql(spark, small, run, sql):
    assert_same_rows(run(spark, small), duck_rows(small, sql))


def test_time_patterns(spark):
    # Made-up times: one or two for each pattern, then texts that none reads.
    texts = ["2022-04-01 12:00:00.5 UTC", "2022-04-01 12:00:00.123 +01:00", "2022-04-01 12:00:00 UTC",
             "2022/04/01 12:00:00", "2022-04-01T12:00:00.25Z", "2022-02-30 12:00:00 UTC", "2022-04-01 12:00:00 UTC\n",
             " 2022/04/01 12:00:00", "", None]
    got = timing.time_pattern_report(spark.createDataFrame([(t,) for t in texts], "timestamp string")).collect()
    assert [(r.pattern, r.lines) for r in got] == [*zip(timing.TIME_PATTERNS, [2, 1, 1, 1]), (None, 5)]
    assert got[0].first_ts.isoformat() == "2022-04-01T11:00:00.123000"
    assert got[4].first_ts is None


def test_the_pattern_of_a_log_can_be_chosen(spark):
    row = spark.createDataFrame([("01.04.2022 12:00:00",)], "t string").select(
        parse_placement_time("t"), parse_placement_time("t", "dd.MM.yyyy HH:mm:ss")).first()
    assert row[0] is None and row[1].isoformat() == "2022-04-01T12:00:00"
    with pytest.raises(ValueError):
        parse_with_pattern("t", "yyyy-MM-dd")
