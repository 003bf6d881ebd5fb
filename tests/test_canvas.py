"""Canvas queries against their reference SQL, and the heavy-key split against the plain window."""

import pytest

from canvasflow.plans import canvas as cv
from canvasflow.sources.schemas import RAW_PLACEMENT_SCHEMA
from canvasflow.sources.tables import read_placements
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (cv.run_canvas_state_at, cv.FINAL_CANVAS_SQL),
    (cv.run_final_canvas_contributors, cv.FINAL_CANVAS_CONTRIBUTORS_SQL),
    (cv.run_final_canvas_color_share, cv.FINAL_CANVAS_COLOR_SHARE_SQL),
    (cv.run_surviving_pixels, cv.SURVIVING_PIXELS_SQL),
    (cv.run_pixel_change_counts, cv.PIXEL_CHANGE_COUNTS_SQL),
    (cv.run_contested_zones, cv.CONTESTED_ZONES_SQL),
    (cv.run_user_overwrite_pairs, cv.USER_OVERWRITE_PAIRS_SQL),
    (cv.run_activity_heatmap, cv.ACTIVITY_HEATMAP_SQL),
    (cv.run_heatmap_zoom_levels, cv.HEATMAP_ZOOM_LEVELS_SQL),
    (cv.run_repeated_artwork, cv.REPEATED_ARTWORK_SQL),
    (cv.run_top_pixels_per_day, cv.TOP_PIXELS_PER_DAY_SQL),
    (cv.run_moderator_rectangles, cv.MODERATOR_RECTANGLES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, small, run, sql):
    assert_same_rows(run(spark, small), duck_rows(small, sql))


def test_split_heavy_pixels_gives_same_changes(spark, small):
    """Every pixel treated as heavy and cut into one-minute buckets: identical change counts."""
    raw = read_placements(spark, small)
    plain = cv.pixel_change_counts(raw)
    split = cv.pixel_change_counts(raw, heavy_rows=1, max_heavy_keys=100_000, split_seconds=60)
    assert_same_rows(split, [tuple(r) for r in plain.collect()])


def test_split_overwrites_match(spark, small):
    raw = read_placements(spark, small)
    split = cv.user_overwrite_pairs(raw, heavy_rows=50, max_heavy_keys=100_000, split_seconds=300)
    assert_same_rows(split, duck_rows(small, cv.USER_OVERWRITE_PAIRS_SQL))


def test_canvas_state_is_monotone(spark, small):
    raw = read_placements(spark, small)
    early = cv.canvas_state_at(raw, "2025-06-30 12:00:00").select("x", "y")
    late = cv.canvas_state_at(raw, "2025-07-01 12:00:00").select("x", "y")
    assert early.subtract(late).count() == 0


def test_repeated_artwork_is_found_wherever_it_was_painted(spark, tmp_path):
    """A made-up picture of 5 x 4 pixels in three places, one of them with a pixel changed; a plain area; an unfinished copy."""
    colors = ["#000000", "#FF4500", "#FFFFFF", "#2450A4"]
    picture = {(x, y): colors[(x * x + 3 * y + x * y) % 4] for x in range(5) for y in range(4)}

    def line(x, y, color, minute=0):
        return (f"2025-07-01 12:{minute:02d}:00 UTC", "u1", color, f"{x},{y}")

    lines = [line(x + left, y + top, c) for left, top in ((3, 2), (40, 0), (20, 30)) for (x, y), c in picture.items()]
    lines += [line(x, y, "#000000") for x in range(100, 110) for y in range(10)]
    lines += [line(x + 60, y, c) for (x, y), c in picture.items() if (x, y) != (2, 2)]
    lines += [line(20, 30, "#00A368", 5), (None, "u1", "#000000", "3,2"), ("2025-07-01 13:00:00 UTC", "u1", None, "3,2")]
    raw = spark.createDataFrame(lines, RAW_PLACEMENT_SCHEMA)
    raw.toPandas().to_parquet(tmp_path / "placements.parquet")
    expected = [(3, 2, 2, 3, 2), (40, 0, 2, 3, 2), (4, 2, 3, 4, 2), (41, 0, 3, 4, 2), (21, 30, 3, 4, 2)]
    assert_same_rows(cv.repeated_artwork(raw), expected)
    assert_same_rows(cv.repeated_artwork(raw), duck_rows(str(tmp_path), cv.REPEATED_ARTWORK_SQL))
    assert cv.repeated_artwork(raw.limit(0)).isEmpty() and cv.heatmap_zoom_levels(raw.limit(0)).isEmpty()
